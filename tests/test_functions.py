"""Tests for money, date and text column expressions."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.helpers import rows
from tillscope.functions import dates, money
from tillscope.functions.columns import (
    as_column,
    cast_columns,
    full_name,
    hash_fraction,
)


def column(df, expression) -> list:
    return df.select(expression).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("digits", [1, 4, 7, 11])
def test_line_amount_totals_match_decimal_arithmetic(frame, digits):
    rng = random.Random(digits)
    lines = [
        (
            rng.randint(-9999, 9999),
            Decimal(rng.randint(-(10**digits), 10**digits)) / 10_000,
        )
        for _ in range(2000)
    ]
    df = frame(
        [(units, float(price)) for units, price in lines], "units bigint, price double"
    )
    expected = sum(units * price for units, price in lines)
    assert column(df, money.money_total(money.line_amount("units", "price"))) == [
        expected
    ]


def test_sales_and_returns_net_to_zero_with_large_amounts(frame):
    df = frame([(0.1,), (1e15,), (0.2,), (None,), (-1e15,), (-0.3,)], "amount double")
    assert column(df, money.money_total("amount")) == [0]


def test_fixed_point_total_is_exact_beyond_64_bits(spark):
    lines = spark.range(100_000).select(lit(99_999_999_999.9999).alias("amount"))
    assert column(lines, money.money_total("amount")) == [Decimal("9999999999999990")]


def test_line_amount_is_nearest_double_and_never_negative_zero(frame):
    df = frame(
        [(3, 0.1), (-2, 0.0), (None, 1.0), (1, None)], "units bigint, price double"
    )
    actual = column(df, money.line_amount("units", "price"))
    assert list(map(repr, actual)) == ["0.3", "0.0", "None", "None"]


def test_mean_of_equal_amounts_is_identical_across_group_sizes(frame):
    df = frame(
        [(n, 9.99) for n in (1, 3, 7) for _ in range(n)], "customer int, amount double"
    )
    assert (
        rows(df.groupBy("customer").agg(money.money_mean("amount")).drop("customer"))
        == [(9.99,)] * 3
    )


def test_all_null_amounts_return_zero_total_and_null_mean(frame):
    df = frame([(None,)], "amount double")
    assert rows(df.agg(money.money_total("amount"), money.money_mean("amount"))) == [
        (0, None)
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (datetime(2024, 1, 31, 23), datetime(2024, 2, 1, 1), 0),
        (datetime(2024, 1, 1), datetime(2024, 3, 1), 60),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 45), 1),
        (datetime(2024, 3, 9, 3), datetime(2024, 3, 10, 2, 30), 0),
        (None, datetime(2024, 1, 1), None),
    ],
)
def test_elapsed_days_counts_whole_wall_clock_days(frame, start, end, expected):
    df = frame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    assert column(df, dates.elapsed_days("a", "b")) == [expected]


@pytest.mark.parametrize(
    ("period", "first", "later", "start", "index"),
    [
        ("month", date(2024, 1, 31), date(2024, 2, 1), date(2024, 1, 1), 1),
        ("month", date(2022, 11, 1), date(2024, 2, 29), date(2022, 11, 1), 15),
        ("week", date(2023, 1, 1), date(2023, 1, 2), date(2022, 12, 26), 1),
        ("quarter", date(2024, 3, 31), date(2024, 4, 1), date(2024, 1, 1), 1),
    ],
)
def test_periods_align_to_calendar_boundaries(
    frame, period, first, later, start, index
):
    df = frame([(first, later)], "a date, b date")
    a = dates.period_start("a", period)
    b = dates.period_start("b", period)
    assert rows(df.select(a, dates.period_index(a, b, period))) == [(start, index)]


def test_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("a", "fortnight")


def test_malformed_or_invalid_times_parse_to_null(frame):
    texts = [
        "02:30:09",
        "23:59:59",
        "24:00:00",
        "9:05:00",
        "18:05",
        "12:00:00\n",
        "",
        None,
    ]
    df = frame([(date(2024, 3, 10), text) for text in texts], "day date, time string")
    times = [datetime(2024, 3, 10, 2, 30, 9), datetime(2024, 3, 10, 23, 59, 59)]
    assert column(df, dates.hour_of_day("time", from_text=True)) == [2, 23] + [None] * 6
    assert column(df, dates.timestamp_at_time("day", "time")) == times + [None] * 6


def test_malformed_or_invalid_dates_parse_to_null(frame):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "0000-01-01",
        "2024",
        None,
    ]
    df = frame([(text,) for text in texts], "day string")
    assert column(df, dates.parse_date("day")) == [date(2024, 2, 29)] + [None] * 6


def test_parses_timestamps_in_iso_or_custom_format(frame):
    df = frame(
        [("2024-03-10 02:30", "3/10/2024 2:30"), (None, None)], "iso string, us string"
    )
    expected = [datetime(2024, 3, 10, 2, 30), None]
    assert column(df, dates.parse_timestamp("iso")) == expected
    assert column(df, dates.parse_timestamp("us", "M/d/yyyy H:mm")) == expected


def test_parse_timestamp_raises_on_invalid_input(frame):
    with pytest.raises(PySparkException, match="Not a timestamp: soon"):
        frame([("soon",)], "text string").select(
            dates.parse_timestamp("text")
        ).collect()


def test_formats_weekday_month_and_hour_labels(frame):
    df = frame([(datetime(2024, 1, 6, 7, 5),)], "time timestamp_ntz")
    labels = df.select(
        dates.weekday_name("time"),
        dates.month_bucket("time", as_text=True),
        dates.hour_label(dates.hour_of_day("time")),
    )
    assert rows(labels) == [("Saturday", "2024-01", "07")]


def test_full_name_preserves_whitespace_and_propagates_nulls(frame):
    df = frame([(" a", "b"), ("", "b"), ("a", None)], "first string, last string")
    assert column(df, full_name("first", "last")) == [" a b", " b", None]


def test_casts_truncate_toward_zero(frame):
    df = frame([(7, -2.9, True)], "key bigint, mean double, flag boolean")
    types = {"key": "string", "mean": "int", "flag": "int"}
    assert rows(cast_columns(df, types)) == [("7", -2, 1)]


def test_dotted_name_resolves_to_single_column(frame):
    assert column(frame([(1,)], "`a.b` int"), as_column("a.b")) == [1]


def test_hash_fraction_is_uniform_and_deterministic(spark):
    single_partition_rows, multi_partition_rows = (
        rows(spark.range(5000, numPartitions=n).select("id", hash_fraction("id", 42)))
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert all(0 < fraction <= 1 for _, fraction in single_partition_rows)
    assert sum(
        fraction <= 0.2 for _, fraction in single_partition_rows
    ) == pytest.approx(1000, abs=100)
