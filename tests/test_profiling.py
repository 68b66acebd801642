"""Tests for previews, column profiles and feature defaults."""

from datetime import date, datetime

from tests.helpers import rows
from tillscope.operators import profiling


def test_preview_sorts_nulls_last_and_keeps_duplicates(frame):
    df = frame([(None,), ("b",), ("B",), ("B",)], "name string")
    assert rows(profiling.preview(df, ["name"], 3)) == [(1, "B"), (2, "B"), (3, "b")]


def test_distinct_values_supports_mixed_column_types(frame):
    df = frame([("", 1), ("a", 1), (None, 2), ("a", None)], "name string, size int")
    assert rows(profiling.distinct_values(df, ["name", "size"])) == [
        ("name", ""),
        ("name", "a"),
        ("size", "1"),
        ("size", "2"),
    ]
    assert rows(profiling.distinct_values(df, [])) == []


def test_date_bounds(retail):
    expected = (datetime(2024, 1, 10, 9), datetime(2024, 5, 5, 15))
    assert rows(profiling.date_bounds(retail, "sold_at")) == [expected]


def test_column_profile_lists_all_columns_even_for_empty_input(frame):
    df = frame([("", None), ("NA", 1.0)], "`first.name` string, price double")
    assert rows(profiling.column_profile(df)) == [
        ("first.name", 1, "string", 2, 2),
        ("price", 2, "double", 2, 1),
    ]
    assert rows(profiling.column_profile(df.limit(0)), "row_count") == [(0,), (0,)]


def test_feature_defaults_depend_on_data_type(frame):
    df = frame(
        [
            (3, 10, None, "app", None, date(2024, 1, 9)),
            (2, 1, None, "web", None, date(2024, 3, 1)),
            (1, None, None, None, None, None),
        ],
        "id int, units bigint, price double, channel string, note string, day date",
    )
    assert rows(profiling.feature_defaults(df, df.columns[1:], order_by="id")) == [
        ("channel", None, "web", 2),
        ("day", None, "2024-01-09", 2),
        ("note", None, "Unknown", 0),
        ("price", None, None, None),
        ("units", 5.5, None, None),
    ]
