"""Streaming jobs for menu orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillscope.commands import stream
from tillscope.functions.dates import timestamp_at_hour
from tillscope.functions.money import from_ticks, money_total, to_ticks, total
from tillscope.operators.filters import drop_missing
from tillscope.plans.menu.lines import with_order_timestamps
from tillscope.sources.catalog import PIZZA_ORDER_DETAILS, PIZZA_ORDERS, PIZZAS
from tillscope.sources.state import KeyedTable, StateStore
from tillscope.sources.tables import read_table
from tillscope.streaming.runner import (
    CATCH_UP,
    Stream,
    StreamSettings,
    deduplicate_stream,
    sum_within_partitions,
)

HOURLY_SALES = KeyedTable(
    "hourly_sales",
    keys=("hour_start",),
    add=("order_count", "units", "revenue"),
    max_parts=1,
)


@stream
def stream_menu_hourly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StreamSettings = CATCH_UP,
    dimension_dir: str | None = None,
) -> Stream:
    """Join the menu order and line streams and maintain hourly order counts, units and revenue.

    Both sides are buffered in Spark's state store, and each micro-batch looks up only its own
    orders. Lines are pre-aggregated per order, so the join stores partial sums, not every line.
    """
    job = Stream(spark, output_dir, settings, view=current_hourly_sales)
    prices = read_table(spark, dimension_dir or input_dir, PIZZAS).select(
        "pizza_id", "price"
    )
    hour_start = timestamp_at_hour("order_date", "order_hour").alias("hour_start")
    orders = with_order_timestamps(job.read(input_dir, PIZZA_ORDERS)).select(
        "order_id", hour_start
    )
    lines = job.read(input_dir, PIZZA_ORDER_DETAILS)
    priced_lines = lines.join(prices, "pizza_id", "left").select(
        "order_id", "quantity", (col("quantity") * to_ticks("price")).alias("ticks")
    )
    new_orders = deduplicate_stream(lines.select("order_id")).withColumn(
        "opens_order", lit(True)
    )
    matched = (
        sum_within_partitions(priced_lines, ["order_id"])
        .unionByName(new_orders, allowMissingColumns=True)
        .join(drop_missing(orders, ["hour_start"]), "order_id")
    )
    job.upsert(matched, HOURLY_SALES, _compute_hourly_deltas, output_mode="append")
    return job


def current_hourly_sales(state: StateStore) -> DataFrame:
    """Return the stored order count, units and revenue per clock hour."""
    return state.read(HOURLY_SALES)


def _compute_hourly_deltas(matched: DataFrame) -> DataFrame:
    return matched.groupBy("hour_start").agg(
        count("opens_order").alias("order_count"),
        total("quantity").alias("units"),
        money_total(from_ticks(col("ticks"))).alias("revenue"),
    )
