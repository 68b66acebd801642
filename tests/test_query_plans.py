"""Tests for the query plan properties that let reports scale to large tables."""

import re
from functools import partial

import pytest

from tests.helpers import physical_plan, get_records_read_per_stage
from tillscope.plans import presets
from tillscope.plans.menu import sales
from tillscope.plans.retail import cohorts, lines, rfm
from tillscope.plans.shop import forecast, profitability, value
from tillscope.sources.catalog import INTERNET_SALES, RETAIL_LINES
from tillscope.sources.tables import read_table


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("report", "conditions"),
    [
        (
            presets.campaign_day_lines,
            ["GreaterThanOrEqual(invoice_date", "LessThan(invoice_date"],
        ),
        (
            presets.campaign_product_lines,
            ["In(description", "In(country", "GreaterThan(quantity,0)"],
        ),
        (
            presets.value_period_clv,
            ["LessThanOrEqual(invoice_date", "IsNotNull(customer_id)"],
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, report, conditions):
    pushed_filters = re.search(
        r"PushedFilters: .*", physical_plan(report(spark, sample_dir))
    )[0]
    assert all(condition in pushed_filters for condition in conditions)


def test_salting_preserves_column_pruning(spark, sample_dir, as_if_large):
    plan = physical_plan(profitability.monthly_profit(spark, sample_dir))
    assert "_salt" in plan
    assert "load_date" not in plan and "first_name" not in plan


def test_salting_preserves_predicate_pushdown(spark, sample_dir, as_if_large):
    recent = profitability.line_profit(spark, sample_dir).filter(
        "order_date >= '2024-01-01'"
    )
    plan = physical_plan(recent)
    assert "_salt" in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(order_date,", plan)


def test_category_filter_is_applied_before_shuffle(spark, sample_dir, as_if_large):
    plan = physical_plan(presets.featured_category_lines(spark, sample_dir))
    assert "EqualTo(category,Garden)" in plan
    assert "order_id" in re.findall(r"Left keys .*", plan)[-1]


def test_histogram_shuffles_by_bin_instead_of_value(spark, sample_dir):
    plan = physical_plan(profitability.profit_margin_histogram(spark, sample_dir))
    assert "ExistingRDD" not in plan
    assert not any(
        "value" in keys for keys in re.findall(r"hashpartitioning\(.*", plan)
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (profitability.line_profit, 0),
        (profitability.monthly_profit, 1),
        (value.customer_value, 2),
        (cohorts.cohort_counts, 3),
    ],
)
def test_shuffle_count(spark, sample_dir, report, expected):
    assert count_shuffles(physical_plan(report(spark, sample_dir))) == expected


def test_lines_are_aggregated_before_joining_orders(spark, sample_dir, as_if_large):
    join_keys = re.findall(
        r"Left keys .*", physical_plan(sales.sales_by_hour(spark, sample_dir))
    )
    assert ["_salt" in keys for keys in join_keys if "order_id" in keys] == [False]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        value.top_customers(spark, sample_dir)
    )
    assert "TakeOrderedAndProject" in physical_plan(
        lines.retail_preview(spark, sample_dir)
    )


def test_cohort_assignment_avoids_window_functions(spark, sample_dir):
    assert "Window" not in physical_plan(cohorts.cohort_assignment(spark, sample_dir))


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (rfm.rfm_segmentation_job, RETAIL_LINES, 1),
        (partial(cohorts.retail_cohort_job, k=3), RETAIL_LINES, 2),
        (forecast.clv_prediction_job, INTERNET_SALES, 1),
    ],
)
def test_fact_table_scan_count(spark, sample_dir, job, table, scans):
    line_count = read_table(spark, sample_dir, table).count()
    assert (
        get_records_read_per_stage(spark, lambda: job(spark, sample_dir)).count(
            line_count
        )
        == scans
    )
