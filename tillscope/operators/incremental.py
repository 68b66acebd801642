"""Incremental customer value and cohort tables, updated per batch without rescanning history.

The stored result equals a full recompute over all ingested lines, regardless of how they are
batched, the order of the batches, or any replays.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillscope.functions.dates import elapsed_days, month_index
from tillscope.functions.money import money_total, ratio
from tillscope.operators.cohorts import aggregate_customer_activity
from tillscope.operators.filters import drop_missing
from tillscope.sources.state import KeyedTable, StateStore, Upsert

ORDER_TOTALS = KeyedTable(
    "order_totals",
    keys=("customer_id", "order_id"),
    add=("revenue", "priced_lines"),
    least=("first_purchase",),
    greatest=("last_purchase",),
    sorted_by="order_id",
)
CUSTOMER_TOTALS = KeyedTable(
    "customer_totals",
    keys=("customer_id",),
    add=("revenue", "priced_lines", "order_count"),
    least=("first_purchase",),
    greatest=("last_purchase", "last_batch"),
)

CUSTOMER_MONTHS = KeyedTable(
    "customer_months",
    keys=("customer_id", "period"),
    add=("revenue",),
    sorted_by="customer_id",
)
COHORT_CELLS = KeyedTable(
    "cohort_cells",
    keys=("cohort_month", "cohort_index"),
    add=("customer_count", "revenue"),
    drop_at_zero="customer_count",
    max_parts=1,
)


@dataclass(frozen=True)
class CustomerValueTable:
    """Persisted customer value. Tracks orders so that one spanning batches is counted once."""

    state: StateStore

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert customer totals from a batch of sales lines, skipping already applied batches."""

        def merge_batch(upsert: Upsert) -> None:
            batch_orders = upsert(ORDER_TOTALS, _order_totals(lines))
            keys = ORDER_TOTALS.keys
            existing = self.state.versions(
                ORDER_TOTALS, batch_orders.select(*keys), on=keys
            )
            upsert(
                CUSTOMER_TOTALS,
                _compute_customer_deltas(existing, batch_orders, batch_id),
            )

        self.state.apply(batch_id, merge_batch)

    def read(self) -> DataFrame:
        """Return the `customers.customer_value` columns plus each customer's `last_batch`."""
        return self.state.read(CUSTOMER_TOTALS).select(
            "customer_id",
            "revenue",
            "order_count",
            ratio("revenue", "priced_lines").alias("avg_line_amount"),
            "first_purchase",
            "last_purchase",
            elapsed_days("first_purchase", "last_purchase").alias("lifetime_days"),
            "last_batch",
        )


@dataclass(frozen=True)
class CohortTable:
    """Persisted monthly cohort cells, plus the monthly customer activity needed to restate them.

    A late-arriving line can move a customer, and all their activity, to an earlier cohort.
    """

    state: StateStore

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Merge a batch of sales lines into the cohort cells, skipping already applied batches."""

        def merge_batch(upsert: Upsert) -> None:
            incoming = upsert(CUSTOMER_MONTHS, aggregate_customer_activity(lines))
            existing = self.state.versions(
                CUSTOMER_MONTHS, incoming, on=["customer_id"]
            )
            upsert(COHORT_CELLS, _compute_cell_deltas(existing, incoming))

        self.state.apply(batch_id, merge_batch)

    def read(self) -> DataFrame:
        """Return `customer_count` and `revenue` for every non-empty cohort cell."""
        return self.state.read(COHORT_CELLS)


def _order_totals(lines: DataFrame) -> DataFrame:
    return (
        drop_missing(lines, ORDER_TOTALS.keys)
        .groupBy(*ORDER_TOTALS.keys)
        .agg(
            money_total("amount").alias("revenue"),
            count("amount").alias("priced_lines"),
            F.min("sold_at").alias("first_purchase"),
            F.max("sold_at").alias("last_purchase"),
        )
    )


def _compute_customer_deltas(
    existing: DataFrame, orders: DataFrame, batch_id: int
) -> DataFrame:
    """Aggregate a batch's orders into per-customer deltas; only new orders add to `order_count`."""
    counted_orders = existing.distinct().withColumn("counted", lit(True))
    return (
        orders.join(counted_orders, list(ORDER_TOTALS.keys), "left")
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("priced_lines").alias("priced_lines"),
            count_if(col("counted").isNull()).alias("order_count"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            lit(batch_id).cast("int").alias("last_batch"),
        )
    )


def _compute_cell_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return cell deltas that retract the batch customers' old contributions and add the new."""
    customer_months = (
        existing.withColumn("old_revenue", col("revenue"))
        .unionByName(incoming, allowMissingColumns=True)
        .repartition("customer_id")
        .groupBy("customer_id", "period")
        .agg(
            F.sum("old_revenue").alias("old_revenue"), F.sum("revenue").alias("revenue")
        )
    )

    def build_delta(revenue: Column, sign: int) -> Column:
        active_period = when(revenue.isNotNull(), col("period"))
        return struct(
            F.min(active_period)
            .over(Window.partitionBy("customer_id"))
            .alias("cohort_month"),
            lit(sign).alias("customer_count"),
            (sign * revenue).alias("revenue"),
        )

    deltas = array(build_delta(col("old_revenue"), -1), build_delta(col("revenue"), 1))
    return (
        customer_months.select("period", deltas.alias("entries"))
        .select("period", inline("entries"))
        .filter(col("revenue").isNotNull())
        .groupBy(
            "cohort_month", month_index("cohort_month", "period").alias("cohort_index")
        )
        .agg(
            F.sum("customer_count").alias("customer_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
