"""Date and time helpers for timezone-naive timestamps.

All timestamps are `timestamp_ntz`. No helper applies a time zone conversion that could shift a
value, so results do not depend on the session time zone or on daylight saving time.
"""

from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    datediff,
    extract,
    get,
    lit,
    lpad,
    make_dt_interval,
    month,
    raise_error,
    to_timestamp_ntz,
    trunc,
    weekday,
    when,
    year,
)

from tillscope.functions.columns import ColumnOrName, as_column

Period = Literal["week", "month", "quarter"]

PERIODS = ("week", "month", "quarter")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def timestamp_literal(value: date | datetime | None) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def day_interval(days: Column | int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def parse_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a `timestamp_ntz` using `pattern` (ISO by default). Invalid input fails the query."""
    text = as_column(text)
    parsed = (
        to_timestamp_ntz(text, lit(pattern))
        if pattern
        else text.try_cast("timestamp_ntz")
    )
    parse_error = raise_error(concat(lit("Not a timestamp: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def hour_of_day(time: ColumnOrName, from_text: bool = False) -> Column:
    """Extract the hour (0-23) from a timestamp or HH:mm:ss string. Invalid strings return null."""
    time = as_column(time)
    if from_text:
        return when(time.rlike(_TIME_PATTERN), time.substr(1, 2).try_cast("int"))
    return F.hour(time)


def timestamp_at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Combine a date and an hour into a timestamp at the start of that hour."""
    return as_column(day).cast("timestamp_ntz") + make_dt_interval(
        hours=as_column(hour)
    )


def timestamp_at_time(day: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine a date and a strict HH:mm:ss string into a timestamp. Invalid times return null."""
    time = as_column(time)
    hours, minutes, seconds = (
        time.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    since_midnight = make_dt_interval(hours=hours, mins=minutes, secs=seconds)
    return when(
        time.rlike(_TIME_PATTERN), as_column(day).cast("timestamp_ntz") + since_midnight
    )


def period_start(timestamp: ColumnOrName, period: Period) -> Column:
    """Truncate to the first day of the week (Monday), month or quarter."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    return trunc(as_column(timestamp).cast("date"), period)


def month_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(as_column(day), "yyyy-MM")


def month_bucket(timestamp: ColumnOrName, as_text: bool = False) -> Column:
    """Return the first day of the month, or a yyyy-MM string if `as_text` is set."""
    first_day = period_start(timestamp, "month")
    return month_label(first_day) if as_text else first_day


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour as a zero-padded two-digit string."""
    return lpad(as_column(hour).cast("string"), 2, "0")


def weekday_number(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(as_column(timestamp).cast("date"))


def weekday_label(number: ColumnOrName) -> Column:
    """Map a weekday number to its English name."""
    return get(lit(list(WEEKDAYS)), as_column(number))


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the English weekday name of a date or timestamp."""
    return weekday_label(weekday_number(timestamp))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods from start to end, e.g. 23:00 to 01:00 is 0 days."""
    interval = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return extract(lit("DAY"), interval).cast("bigint")


def month_index(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from start to end, e.g. 31 January to 1 February is 1."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def period_index(start: ColumnOrName, end: ColumnOrName, period: Period) -> Column:
    """Count the weeks, months or quarters between two period start dates."""
    if period == "week":
        return (datediff(end, start) / 7).cast("int")
    months = month_index(start, end)
    return months if period == "month" else (months / 3).cast("int")
