"""Retail cohort retention and revenue, computed from clean lines unless otherwise noted."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.commands import job, report
from tillscope.functions.dates import Period, month_bucket
from tillscope.functions.money import ratio
from tillscope.operators.cohorts import (
    assign_cohorts,
    cohort_cells,
    build_cohort_matrix,
    compute_cumulative_value,
    fill_cohort_grid,
    diff_cohort_cells,
)
from tillscope.operators.filters import filter_date_range
from tillscope.operators.incremental import CohortTable
from tillscope.operators.sales import aggregate_visits
from tillscope.parallel import run_concurrently
from tillscope.plans.retail.activity import best_sellers, revenue_breakdown
from tillscope.plans.retail.lines import (
    read_clean_lines,
    read_identified_lines,
    apply_cohort_filters,
)
from tillscope.plans.retail.rfm import (
    compute_rfm_by_lines,
    validate_segment_count,
    write_segments,
)
from tillscope.sources.outputs import Outputs, publish
from tillscope.sources.state import StateStore
from tillscope.sources.workspace import (
    checkpointed,
    make_scratch_folder,
    stage_as_parquet,
)

log = logging.getLogger(__name__)

RETENTION = ("customer_count", "retention")


@job
def retail_cohort_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    products: Sequence[str] = (),
    countries: Sequence[str] = (),
    k: int | None = None,
) -> DataFrame:
    """Write monthly cohort retention and revenue, sales and segments for the filtered lines.

    Revenue is in thousands. If k is omitted, the elbow method selects the number of segments.
    """
    validate_segment_count(k)
    lines = apply_cohort_filters(
        read_clean_lines(spark, input_dir), first_day, last_day, products, countries
    )
    visits = stage_as_parquet(aggregate_visits(lines, "country"))
    with publish(spark, output_dir) as outputs:
        steps = [
            lambda: _write_cohorts(outputs, visits),
            lambda: write_segments(outputs, compute_rfm_by_lines(visits), k),
            lambda: outputs.write("revenue_breakdown", revenue_breakdown(visits)),
            lambda: outputs.write("top_products", best_sellers(lines)),
        ]
        cohorts, *_ = run_concurrently(spark, steps)
    return cohorts


@report
def cohort_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return identified retail lines with the customer's first-purchase month and month offset."""
    return assign_cohorts(read_identified_lines(spark, input_dir)).select(
        "invoice_no",
        "description",
        "customer_id",
        "invoice_date",
        "amount",
        month_bucket("invoice_date").alias("invoice_month"),
        "cohort_month",
        "cohort_index",
    )


@report
def cohort_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count active retail customers per monthly cohort and index, omitting empty cells."""
    return cohort_cells(read_clean_lines(spark, input_dir)).drop("revenue", "retention")


@report
def cohort_retention(
    spark: SparkSession,
    input_dir: str,
    period: Period = "month",
    first_day: date | None = None,
    last_day: date | None = None,
    products: Sequence[str] = (),
    countries: Sequence[str] = (),
) -> DataFrame:
    """Return retail retention by week, month or quarter, with 0 in empty cells.

    Cohorts are assigned after filtering.
    """
    lines = apply_cohort_filters(
        read_clean_lines(spark, input_dir), first_day, last_day, products, countries
    )
    return fill_cohort_grid(cohort_cells(lines, period), RETENTION, period)


@report
def weekly_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return retail retention by week of first purchase; weeks run from Monday to Sunday."""
    return cohort_retention(spark, input_dir, "week")


@report
def quarterly_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return retail retention and revenue by calendar quarter of first purchase."""
    cells = cohort_cells(read_clean_lines(spark, input_dir), "quarter")
    return fill_cohort_grid(cells, [*RETENTION, "revenue"], "quarter")


@report
def cohort_retention_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly retention by country, assigning cohorts independently within each country."""
    return cohort_cells(read_clean_lines(spark, input_dir), by=["country"]).drop(
        "revenue"
    )


@report
def cohort_retention_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot retention into one row per monthly cohort and one column per month index."""
    return build_cohort_matrix(
        cohort_cells(read_clean_lines(spark, input_dir)), "retention"
    )


@report
def cohort_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return non-cumulative revenue per monthly cohort and index, with 0 in empty cells."""
    return fill_cohort_grid(
        cohort_cells(read_clean_lines(spark, input_dir)), ["revenue"]
    )


@report
def cohort_revenue_matrix(
    spark: SparkSession, input_dir: str, unit: int = 1000
) -> DataFrame:
    """Pivot revenue, in thousands by default, to a row per cohort and a column per month index."""
    cells = cohort_cells(read_clean_lines(spark, input_dir))
    scaled_revenue = ratio("revenue", lit(unit).cast("bigint"))
    return build_cohort_matrix(cells.withColumn("revenue", scaled_revenue), "revenue")


@report
def cohort_cumulative_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cumulative revenue, total and per customer, by monthly cohort and month index."""
    return compute_cumulative_value(cohort_cells(read_clean_lines(spark, input_dir)))


@job
def cohort_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    batch_id: int,
    first_load: date | None = None,
    last_load: date | None = None,
) -> DataFrame:
    """Merge retail lines in the given load date range into the stored cohort table as one batch.

    Returns each cell's before and after values with the change type. The merge is idempotent per
    batch id, so a failed run can safely be retried.
    """
    cohort_table = CohortTable(StateStore(spark, output_dir))
    before = cohort_table.read() if cohort_table.state.applied_batches() else None
    batch = filter_date_range(
        read_clean_lines(spark, input_dir), "load_date", first_load, last_load
    )
    cohort_table.apply(batch, batch_id)
    after = cohort_table.read()
    return diff_cohort_cells(after.limit(0) if before is None else before, after)


@report
def cohort_late_refresh(
    spark: SparkSession, input_dir: str, published_on: date = date(2024, 7, 1)
) -> DataFrame:
    """Show which cohort cells are restated by lines loaded on or after the publication date."""
    state_dir = make_scratch_folder(spark, "cohorts")
    cohort_refresh(
        spark, input_dir, state_dir, 1, last_load=published_on - timedelta(days=1)
    )
    return cohort_refresh(spark, input_dir, state_dir, 2, first_load=published_on)


def _write_cohorts(outputs: Outputs, lines: DataFrame) -> DataFrame:
    cells = checkpointed(
        cohort_cells(lines).withColumn("revenue_k", ratio("revenue", lit(1000)))
    )
    if cells.isEmpty():
        log.warning(
            "No sales match the chosen days, products and countries; outputs are empty"
        )
    written = outputs.write_all(
        cohorts=lambda: fill_cohort_grid(cells, [*RETENTION, "revenue_k"]),
        retention_matrix=lambda: build_cohort_matrix(cells, "retention"),
        revenue_matrix=lambda: build_cohort_matrix(cells, "revenue_k"),
    )
    return written["cohorts"]
