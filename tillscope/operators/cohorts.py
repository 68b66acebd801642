"""Cohort analysis: customers grouped by the week, month or quarter of their first purchase.

The cohort column is named after the period (`cohort_month`, ...) and holds its start date.
`cohort_index` is the zero-based number of periods since then. The first purchase is derived from
the input line items, so filtering the input can move customers between cohorts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillscope.functions.dates import Period, month_index, period_index, period_start
from tillscope.functions.money import money_total, ratio
from tillscope.operators.customers import has_churned
from tillscope.operators.filters import drop_missing
from tillscope.operators.joins import lookup_join, with_summary
from tillscope.sources.workspace import checkpointed, stage_as_parquet


def get_customer_cohorts(lines: DataFrame, period: Period = "month") -> DataFrame:
    """Return one row per customer with their cohort."""
    return (
        drop_missing(lines, ["customer_id"])
        .groupBy("customer_id")
        .agg(period_start(F.min("sold_at"), period).alias(f"cohort_{period}"))
    )


def assign_cohorts(
    lines: DataFrame, period: Period = "month", customers: DataFrame | None = None
) -> DataFrame:
    """Add the cohort and `cohort_index` to every line item; both are null for guest purchases.

    First purchases are aggregated and joined back to avoid skew: a window would put all rows of
    the largest customer in one task. To add more columns in the same join, pass the output of
    `get_customer_cohorts` with those columns as `customers`.
    """
    customers = stage_as_parquet(
        get_customer_cohorts(lines, period) if customers is None else customers
    )
    cohort_index = period_index(
        f"cohort_{period}", period_start("sold_at", period), period
    )
    joined_df = lookup_join(
        lines, customers, "customer_id", "left", spread_by=["sold_at"]
    )
    return joined_df.withColumn("cohort_index", cohort_index)


def aggregate_customer_activity(
    lines: DataFrame, period: Period = "month", by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `revenue` per customer and `period` in which they made a purchase."""
    return (
        drop_missing(lines, [*by, "customer_id", "sold_at"])
        .groupBy(*by, "customer_id", period_start("sold_at", period).alias("period"))
        .agg(money_total("amount").alias("revenue"))
    )


def cohort_cells(
    lines: DataFrame, period: Period = "month", by: Sequence[str] = ()
) -> DataFrame:
    """Compute `customer_count`, `revenue` and `retention` for each non-empty (cohort, index) cell.

    With `by`, cohorts are computed independently within each group.
    """
    cohort_col = f"cohort_{period}"
    # There is one row per customer and period, so window partitions stay small for heavy buyers.
    first_period = F.min("period").over(Window.partitionBy(*by, "customer_id"))
    cells_df = (
        aggregate_customer_activity(lines, period, by)
        .withColumn(cohort_col, first_period)
        .groupBy(
            *by,
            cohort_col,
            period_index(cohort_col, "period", period).alias("cohort_index"),
        )
        .agg(count("*").alias("customer_count"), F.sum("revenue").alias("revenue"))
    )
    return with_retention(cells_df, [*by, cohort_col])


def with_retention(
    cells_df: DataFrame, cohort_cols: Sequence[str] = ("cohort_month",)
) -> DataFrame:
    """Add `retention` (active customers / cohort size), which can rise as customers reactivate."""
    initial_count = when(col("cohort_index") == 0, col("customer_count"))
    cohort_size = F.max(initial_count).over(Window.partitionBy(*cohort_cols))
    return cells_df.withColumn("retention", col("customer_count") / cohort_size)


def fill_cohort_grid(
    cells_df: DataFrame, value_cols: Sequence[str], period: Period = "month"
) -> DataFrame:
    """Expand each cohort to every index observed in any cohort, filling empty cells with 0."""
    join_keys = [f"cohort_{period}", "cohort_index"]
    cells_df = checkpointed(cells_df.select(*join_keys, *value_cols))
    indexes_df = cells_df.agg(collect_set("cohort_index").alias("indexes"))
    grid_df = with_summary(cells_df.filter("cohort_index = 0"), indexes_df).select(
        join_keys[0], explode("indexes").alias("cohort_index")
    )
    return grid_df.join(cells_df, join_keys, "left").fillna(0, list(value_cols))


def build_cohort_matrix(
    cells_df: DataFrame, value_col: str, period: Period = "month"
) -> DataFrame:
    """Pivot to a heat map with a row per cohort and a column per observed index (`month_0`, ...)."""
    cohort_col = f"cohort_{period}"
    cells_df = checkpointed(cells_df.select(cohort_col, "cohort_index", value_col))
    indexes = sorted(cells_df.agg(collect_set("cohort_index")).first()[0])
    pivoted_df = (
        cells_df.groupBy(cohort_col)
        .pivot("cohort_index", indexes)
        .agg(F.max(value_col))
    )
    period_cols = (
        zeroifnull(str(index)).alias(f"{period}_{index}") for index in indexes
    )
    return pivoted_df.select(cohort_col, *period_cols).orderBy(cohort_col)


def compute_cumulative_value(cells_df: DataFrame) -> DataFrame:
    """Compute each monthly cohort's lifetime value for every month up to the latest in the data."""
    cells_df = checkpointed(
        cells_df.select("cohort_month", "cohort_index", "customer_count", "revenue")
    )
    latest_month_df = cells_df.agg(
        F.max(add_months("cohort_month", "cohort_index")).alias("latest_month")
    )
    month_offsets = sequence(lit(0), month_index("cohort_month", "latest_month"))
    grid_df = with_summary(cells_df.filter("cohort_index = 0"), latest_month_df).select(
        "cohort_month",
        explode(month_offsets).alias("cohort_index"),
        col("customer_count").alias("cohort_size"),
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("cohort_index")
    return (
        grid_df.join(
            cells_df.drop("customer_count"), ["cohort_month", "cohort_index"], "left"
        )
        .fillna(0, ["revenue"])
        .withColumn("cumulative_revenue", F.sum("revenue").over(cumulative_window))
        .withColumn("value_per_customer", ratio("cumulative_revenue", "cohort_size"))
    )


def compute_cohort_churn_rates(
    customers: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute each monthly cohort's churn rate at each threshold from a customer summary."""
    counts_df = customers.groupBy("cohort_month").agg(
        count("*").alias("customer_count"),
        *(F.sum(has_churned(days)).alias(f"churned_{days}") for days in thresholds),
    )
    return counts_df.withColumns(
        {
            f"churn_rate_{days}": ratio(f"churned_{days}", "customer_count")
            for days in thresholds
        }
    )


def diff_cohort_cells(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two versions of monthly cohort cells and label each cell with its `change_kind`."""
    join_keys = ["cohort_month", "cohort_index"]

    def select_metrics(cells_df: DataFrame, suffix: str) -> DataFrame:
        return cells_df.select(
            *join_keys,
            col("customer_count").alias(f"customers_{suffix}"),
            col("revenue").alias(f"revenue_{suffix}"),
        )

    metric_cols = [
        "customers_before",
        "customers_after",
        "revenue_before",
        "revenue_after",
    ]
    change_kind = (
        when(col("customers_before") == 0, "insert")
        .when(col("customers_after") == 0, "delete")
        .when(col("customers_before") != col("customers_after"), "update")
        .when(col("revenue_before") != col("revenue_after"), "update")
        .otherwise("same")
    )
    return (
        select_metrics(before_df, "before")
        .join(select_metrics(after_df, "after"), join_keys, "full")
        .fillna(0, metric_cols)
        .select(*join_keys, *metric_cols, change_kind.alias("change_kind"))
    )
