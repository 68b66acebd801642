"""Tests for revenue, order and top-product metrics against hand-calculated values."""

from datetime import date, datetime

import pytest

from tests.helpers import rows
from tillscope.functions.dates import WEEKDAYS, hour_of_day, month_bucket
from tillscope.operators import sales
from tillscope.plans.retail.lines import filter_clean, filter_identified


@pytest.fixture(scope="module")
def menu(frame):
    """Sample order lines. The last line has no matching menu item."""
    lines = [
        (1, datetime(2024, 1, 1, 11, 30), "Classic", "S", 3, 10.0),
        (1, datetime(2024, 1, 1, 11, 30), "Classic", "L", 1, 20.0),
        (2, datetime(2024, 1, 6, 18, 5), "Veggie", "L", 1, 16.0),
        (3, datetime(2024, 1, 6, 19), None, None, 2, None),
    ]
    schema = (
        "order_id int, sold_at timestamp_ntz, category string, size string, "
        "quantity bigint, unit_price double"
    )
    return sales.with_amount(frame(lines, schema))


def test_average_order_value_is_revenue_per_order_or_zero_when_empty(menu):
    assert rows(sales.order_kpis(menu)) == [(66, 3, 22)]
    assert rows(sales.order_kpis(menu.limit(0))) == [(0, 0, 0)]


def test_revenue_by_drops_null_groups_and_sums_null_amounts_to_zero(menu):
    by_hour = sales.revenue_by(menu, hour_of_day("sold_at"), "hour")
    assert rows(sales.revenue_by(menu, "category", "category")) == [
        ("Classic", 50),
        ("Veggie", 16),
    ]
    assert rows(by_hour) == [(11, 50), (18, 16), (19, 0)]


def test_revenue_by_weekday_lists_all_days_starting_monday(menu):
    week = sales.revenue_by_weekday(menu).collect()
    assert tuple(day.weekday_name for day in week) == WEEKDAYS
    assert [day.revenue for day in week] == [50, None, None, None, None, 16, None]


def test_peak_hours_are_ranked_per_weekday(menu):
    assert rows(sales.peak_hours(menu, hour_of_day("sold_at"))) == [
        ("Monday", 11, 1, 50, 50, 1),
        ("Saturday", 18, 1, 16, 16, 1),
        ("Saturday", 19, 1, 0, 0, 2),
    ]


def test_unit_mix_and_order_aggregates(menu):
    assert rows(sales.unit_mix(menu, "size")) == [("L", 2, 0.4), ("S", 3, 0.6)]
    assert rows(sales.order_sizes(menu)) == [(1, 4), (2, 1), (3, 2)]
    assert rows(sales.order_totals(menu)) == [
        (1, 4, 50, 15),
        (2, 1, 16, 16),
        (3, 2, 0, None),
    ]


def test_each_line_item_counts_as_one_transaction(retail):
    lines = filter_identified(retail)
    assert rows(
        sales.transaction_kpis(lines), "customer_count", "transaction_count"
    ) == [(3, 8)]
    assert rows(sales.transactions_by(lines, "country")) == [
        ("France", 5, 2, 1),
        ("Spain", 3, 1, 2),
    ]


def test_monthly_revenue_and_top_products_on_clean_lines(retail):
    lines = filter_clean(retail)
    assert rows(sales.revenue_by(lines, month_bucket("sold_at"), "month")) == [
        (date(2024, 1, 1), 60),
        (date(2024, 2, 1), 35),
        (date(2024, 5, 1), 60),
    ]
    assert rows(sales.top_products(lines, "quantity", "units", n=2)) == [
        (1, "MUG", 9),
        (2, "LAMP", 3),
    ]
