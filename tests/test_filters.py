"""Tests for data cleaning steps and report filters."""

from datetime import date, datetime

import pytest

from tests.helpers import rows
from tillscope.errors import InputError
from tillscope.operators import filters


def test_cleaning_drops_guests_then_returns_and_zero_price_lines(retail):
    identified_df = filters.drop_missing(retail, ["customer_id"])
    assert identified_df.count() == 8
    assert filters.filter_positive_sales(identified_df).count() == 6


def test_nan_counts_as_missing(frame):
    df = frame([(1.0,), (float("nan"),), (None,)], "value double")
    assert rows(filters.drop_missing(df, ["value"])) == [(1.0,)]


def test_line_status_reports_first_failed_check(frame):
    cases = [
        (None, -1, None, "no_customer"),
        ("a", None, 0.0, "bad_quantity"),
        ("a", 0, 1.0, "bad_quantity"),
        ("a", 1, None, "bad_price"),
        ("a", 1, -1.0, "bad_price"),
        ("", 1, 0.0001, "ok"),
    ]
    df = frame(
        cases, "customer_id string, quantity bigint, unit_price double, expected string"
    )
    assert df.filter(filters.line_status() == df.expected).count() == len(cases)


def test_unset_filters_return_input_unchanged(retail):
    assert filters.filter_equals(retail, "country") is retail
    assert filters.filter_in(retail, "country", []) is retail
    assert filters.filter_date_range(retail, "sold_at") is retail
    assert filters.filter_time_range(retail, "sold_at") is retail
    assert filters.filter_weekday(retail, "sold_at") is retail


def test_values_are_matched_exactly(retail):
    assert filters.filter_equals(retail, "country", "Spain").count() == 4
    assert filters.filter_equals(retail, "country", "").count() == 0
    assert filters.filter_in(retail, "product", ["MUG", "lamp"]).count() == 4


def test_date_range_includes_last_day_but_time_range_ends_at_midnight(retail):
    end_date = date(2024, 5, 5)
    assert filters.filter_date_range(retail, "sold_at", last_day=end_date).count() == 9
    assert filters.filter_time_range(retail, "sold_at", end=end_date).count() == 8
    timestamp = datetime(2024, 5, 5, 15)
    assert (
        filters.filter_time_range(retail, "sold_at", timestamp, timestamp).count() == 1
    )


def test_date_range_outside_data_returns_no_rows(retail):
    assert (
        filters.filter_date_range(retail, "sold_at", date(2030, 1, 1), date.max).count()
        == 0
    )


def test_filters_by_weekday_name(retail):
    assert rows(filters.filter_weekday(retail, "sold_at", "Sunday"), "order_id") == [
        ("1006",)
    ]
    with pytest.raises(ValueError, match="Caturday"):
        filters.filter_weekday(retail, "sold_at", "Caturday")


def test_select_features_preserves_requested_column_order(retail):
    features_df = filters.select_features(
        retail, ["order_id"], ["unit_price", "quantity"]
    )
    assert features_df.columns == ["order_id", "unit_price", "quantity"]
    with pytest.raises(InputError, match="tenure"):
        filters.select_features(retail, ["order_id"], ["tenure"])
