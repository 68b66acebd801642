"""Tests for cohort analysis against hand-computed values."""

from datetime import date

import pytest

from tests.helpers import rows
from tillscope.operators import cohorts
from tillscope.operators.customers import customer_summary
from tillscope.plans.retail import cohorts as reports
from tillscope.plans.retail.lines import filter_clean

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def cells(retail):
    return cohorts.cohort_cells(filter_clean(retail))


def test_assigns_cohort_to_each_line_and_null_to_guests(retail):
    result_df = cohorts.assign_cohorts(retail).filter("product = 'MUG'")
    assert rows(result_df, "order_id", "cohort_month", "cohort_index") == [
        ("1001", JANUARY, 0),
        ("1002", JANUARY, 1),
        ("1005", FEBRUARY, 0),
        ("1007", None, None),
    ]


def test_grid_contains_only_observed_cohort_indexes(cells):
    assert rows(cohorts.fill_cohort_grid(cells, ["retention", "revenue"])) == [
        (JANUARY, 0, 1.0, 60),
        (JANUARY, 1, 0.5, 20),
        (JANUARY, 3, 0.0, 0),
        (FEBRUARY, 0, 1.0, 15),
        (FEBRUARY, 1, 0.0, 0),
        (FEBRUARY, 3, 1.0, 60),
    ]


def test_matrix_has_one_column_per_cohort_index(cells):
    matrix = cohorts.build_cohort_matrix(cells, "revenue")
    assert matrix.columns == ["cohort_month", "month_0", "month_1", "month_3"]
    assert rows(matrix) == [(JANUARY, 60, 20, 0), (FEBRUARY, 15, 0, 60)]
    assert rows(cohorts.build_cohort_matrix(cells.limit(0), "revenue")) == []


def test_filtering_lines_changes_cohort_assignment(retail):
    lamp_cells = cohorts.cohort_cells(filter_clean(retail).filter("product = 'LAMP'"))
    assert rows(lamp_cells, "cohort_month", "cohort_index") == [
        (JANUARY, 0),
        (date(2024, 5, 1), 0),
    ]


def test_cumulative_value_fills_gaps_through_latest_month(cells):
    curves = rows(
        cohorts.compute_cumulative_value(cells), "cohort_month", "value_per_customer"
    )
    assert curves == [(JANUARY, value) for value in (30, 40, 40, 40, 40)] + [
        (FEBRUARY, value) for value in (15, 15, 15, 75)
    ]


def test_churn_rates_for_multiple_thresholds(retail):
    rates = cohorts.compute_cohort_churn_rates(customer_summary(retail), [10, 63])
    assert rows(rates) == [(JANUARY, 2, 2, 1, 1.0, 0.5), (FEBRUARY, 1, 0, 0, 0.0, 0.0)]


@pytest.mark.parametrize(
    ("wide", "long", "value", "unit"),
    [
        (reports.cohort_retention_matrix, reports.cohort_retention, "retention", 1),
        (reports.cohort_revenue_matrix, reports.cohort_revenue, "revenue", 1000),
    ],
)
def test_wide_and_long_reports_match(spark, awkward_dir, wide, long, value, unit):
    matrix = {
        (row.cohort_month, int(name.removeprefix("month_"))): row[name] * unit
        for row in wide(spark, awkward_dir).collect()
        for name in row.__fields__[1:]
    }
    grid = rows(long(spark, awkward_dir), "cohort_month", "cohort_index", value)
    assert matrix == pytest.approx(
        {(cohort, index): cell for cohort, index, cell in grid}
    )
