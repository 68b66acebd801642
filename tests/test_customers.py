"""Tests for customer value, profit, RFM and churn labels against hand-computed values."""

from datetime import date, datetime, timedelta

import pytest

from tests.helpers import rows
from tillscope.operators import customers, profit
from tillscope.operators.sales import top_products
from tillscope.plans.retail.lines import filter_clean, filter_identified

HISTORY_SCHEMA = (
    "customer_id string, order_id string, sold_at timestamp_ntz, amount double"
)


@pytest.fixture(scope="module")
def ledger(frame):
    return frame(
        [
            ("S1", 1, 10, datetime(2024, 1, 1), 100.0, 60.0, 8.0),
            ("S1", 1, 11, datetime(2024, 1, 1), 20.0, 10.0, 2.0),
            ("S2", 1, 10, datetime(2024, 3, 1), 60.0, 30.0, 6.0),
            ("S3", 2, 11, datetime(2024, 1, 1), 180.0, 171.0, 18.0),
        ],
        "order_id string, customer_id int, product int, sold_at timestamp_ntz, "
        "amount double, cost double, tax double",
    )


def test_customer_value_averages_per_line_not_per_order(ledger):
    value_df = customers.customer_value(ledger)
    assert rows(value_df, "customer_id", *customers.VALUE_FEATURES) == [
        (1, 180, 2, 60, 60),
        (2, 180, 1, 180, 0),
    ]
    assert rows(value_df.agg(*customers.value_kpis())) == [(2, 360, 120, 30)]


def test_customer_value_handles_null_amounts_and_dates(frame):
    value_df = customers.customer_value(frame([("a", "1", None, None)], HISTORY_SCHEMA))
    assert rows(value_df) == [("a", 0, 1, None, None, None, None)]


def test_mean_margin_is_not_ratio_of_sums(ledger):
    lines = profit.with_profit(ledger)
    assert rows(lines, "profit", "margin") == [(-9, -5), (8, 40), (24, 40), (32, 32)]
    assert rows(lines.agg(*profit.profit_measures())) == [(360, 55, 26.75, 3)]
    assert rows(top_products(lines, "profit", "profit")) == [(1, 10, 56), (2, 11, -1)]
    assert rows(profit.loss_breakdown(lines, "customer_id", ["product"])) == [
        (2, 11, 1, -9, 1, 9, 1)
    ]


def test_profit_is_exact_and_zero_amount_has_null_margin(frame):
    lines = [(0.3, 0.1, 0.2), (0.0, 1.0, 0.0), (5.0, None, 1.0)]
    df = frame(lines, "amount double, cost double, tax double")
    assert rows(profit.with_profit(df), "profit", "margin") == [
        (-1, None),
        (0, 0),
        (None, None),
    ]


def test_rfm_by_orders_nets_returns_and_counts_credit_notes(retail):
    assert rows(customers.compute_rfm(filter_identified(retail))) == [
        ("001", 94, 2, 50, 94),
        ("002", 63, 3, 0, 116),
        ("003", 0, 2, 75, 75),
    ]


def test_rfm_by_lines_measures_recency_from_day_after_latest_sale(retail):
    rfm_df = customers.compute_rfm(
        filter_clean(retail), count="lines", days_after_latest=1
    )
    assert rows(rfm_df.drop("tenure")) == [
        ("001", 95, 3, 50),
        ("002", 117, 1, 30),
        ("003", 1, 2, 75),
    ]


def test_churn_requires_recency_strictly_above_threshold(retail):
    labelled_df = customers.churn_labels(customers.customer_summary(retail), 63)
    assert rows(labelled_df, "customer_id", "age_days", "recency", "churn") == [
        ("001", 0, 94, 1),
        ("002", 52, 63, 0),
        ("003", 75, 0, 0),
    ]


def test_guest_sale_advances_summary_reference_date(frame):
    lines = [
        ("a", "1", datetime(2024, 1, 1), 1.0),
        (None, "2", datetime(2024, 1, 11), 1.0),
    ]
    summary = customers.customer_summary(frame(lines, HISTORY_SCHEMA))
    assert rows(summary, "customer_id", "recency") == [("a", 10)]


def test_net_spend_and_monthly_activity(retail):
    assert rows(customers.compute_net_spend(retail)) == [
        ("001", 50, 3),
        ("002", 0, 3),
        ("003", 75, 2),
    ]
    assert rows(customers.monthly_active_customers(retail)) == [
        (date(2024, 1, 1), 2),
        (date(2024, 2, 1), 3),
        (date(2024, 3, 1), 1),
        (date(2024, 5, 1), 1),
    ]


def test_snapshot_features_exclude_data_after_cutoff(frame):
    cutoff = datetime(2024, 3, 10, 2, 30)
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    lines = [
        ("stays", "1", cutoff - 5 * day, 10.0),
        ("stays", "2", cutoff, 30.0),
        ("stays", "2", cutoff + 10 * day, 7.0),
        ("leaves", "3", cutoff - 2 * day, None),
        ("leaves", "4", cutoff + 10 * day + second, 99.0),
        ("newcomer", "5", cutoff + second, 1.0),
        ("newcomer", "6", cutoff + 20 * day, 1.0),
    ]
    snapshots = customers.customer_snapshots(
        frame(lines, HISTORY_SCHEMA), [20], horizon_days=10
    )
    assert rows(snapshots.drop("days_back")) == [
        (cutoff, "leaves", 2, 2, 0, 1, 0, 0, 0, 1),
        (cutoff, "stays", 0, 5, 40, 2, 20, 5, 7, 0),
    ]
