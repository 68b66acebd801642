"""Data cleaning steps and report filters. An unset filter keeps every row.

Predicates are applied to untransformed columns so they can be pushed down to the Parquet scan.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when, zeroifnull

from tillscope.errors import require_columns
from tillscope.functions.dates import WEEKDAYS, timestamp_literal, weekday_number


def select_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select the keys and then the features in order, raising an error naming any missing ones."""
    require_columns(df.columns, [*keys, *features], "The batch")
    return df.select(*keys, *features)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the columns is null or NaN."""
    dtypes = dict(df.dtypes)
    for name in columns:
        is_not_null = col(name).isNotNull()
        df = df.filter(
            is_not_null & ~isnan(name)
            if dtypes[name] in ("float", "double")
            else is_not_null
        )
    return df


def filter_positive_sales(lines: DataFrame) -> DataFrame:
    """Keep line items with a positive quantity and price, dropping returns, free items and nulls."""
    return lines.filter((col("quantity") > 0) & (col("unit_price") > 0))


def line_status() -> Column:
    """Return a line item's first validation failure, or 'ok' if it is a valid sale."""
    return (
        when(col("customer_id").isNull(), "no_customer")
        .when(zeroifnull("quantity") <= 0, "bad_quantity")
        .when(zeroifnull("unit_price") <= 0, "bad_price")
        .otherwise("ok")
    )


def filter_equals(df: DataFrame, column: str, value: object = None) -> DataFrame:
    """Keep rows where `column` equals `value`."""
    return df if value is None else df.filter(col(column) == value)


def filter_in(df: DataFrame, column: str, values: Sequence[object] = ()) -> DataFrame:
    """Keep rows where `column` is in `values`."""
    return df.filter(col(column).isin(list(values))) if values else df


def filter_date_range(
    df: DataFrame,
    column: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Keep rows in an inclusive range of whole calendar days. A missing bound is open-ended."""
    if first_day is None and last_day is None:
        return df
    require_columns(df.columns, [column], "The table to filter by day")
    dtype = dict(df.dtypes)[column]
    if first_day is not None:
        df = df.filter(col(column) >= timestamp_literal(first_day).cast(dtype))
    if last_day is not None and last_day < date.max:
        df = df.filter(
            col(column) < timestamp_literal(last_day + timedelta(days=1)).cast(dtype)
        )
    return df


def filter_time_range(
    df: DataFrame,
    column: str,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> DataFrame:
    """Keep rows from `start` to `end`, inclusive. A date bound is treated as midnight."""
    if start is not None:
        df = df.filter(col(column) >= timestamp_literal(start))
    if end is not None:
        df = df.filter(col(column) <= timestamp_literal(end))
    return df


def filter_weekday(df: DataFrame, column: str, weekday: str | None = None) -> DataFrame:
    """Keep rows that fall on one day of the week, given by its English name."""
    if weekday is None:
        return df
    if weekday not in WEEKDAYS:
        raise ValueError(
            f"weekday must be one of {', '.join(WEEKDAYS)}, not {weekday!r}"
        )
    return df.filter(weekday_number(column) == WEEKDAYS.index(weekday))
