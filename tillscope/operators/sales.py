"""Sales metrics: revenue, orders and top-selling products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
    zeroifnull,
)

from tillscope.functions.columns import ColumnOrName, as_column, cast_columns
from tillscope.functions.dates import WEEKDAYS, weekday_label, weekday_number
from tillscope.functions.money import (
    exact_total,
    line_amount,
    money_mean,
    money_total,
    ratio,
    total,
)
from tillscope.operators.filters import drop_missing
from tillscope.operators.ranking import top_n, with_position, with_share

HOURS_PER_DAY = 24


def with_amount(lines: DataFrame) -> DataFrame:
    """Add `amount`, the exact product of quantity and unit price; null if either is null."""
    return lines.withColumn("amount", line_amount("quantity", "unit_price"))


def aggregate_visits(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate lines into one visit per customer, order, timestamp and any extra grouping keys.

    A visit acts as a sales line whose `amount` is the exact sum over `merged_lines` source lines.
    There are far fewer visits than lines, and they support every metric that is not product-level.
    """
    return lines.groupBy("customer_id", "order_id", "sold_at", *extra_keys).agg(
        money_total("amount").cast("double").alias("amount"),
        count("*").alias("merged_lines"),
    )


def line_count(lines: DataFrame, non_null_column: str | None = None) -> Column:
    """Return an aggregate expression counting the source lines in raw lines or visits.

    If `non_null_column` is given, rows where it is null are excluded.
    """
    weight = col("merged_lines") if "merged_lines" in lines.columns else lit(1)
    return total(
        when(col(non_null_column).isNotNull(), weight) if non_null_column else weight
    )


def order_measures() -> list[Column]:
    """Return aggregate expressions for `revenue` and the exact `order_count`."""
    return [
        money_total("amount").alias("revenue"),
        count_distinct("order_id").alias("order_count"),
    ]


def with_order_value(figures: DataFrame) -> DataFrame:
    """Add `avg_order_value`, the revenue per order, or 0 if there are no orders."""
    return figures.withColumn(
        "avg_order_value", zeroifnull(ratio("revenue", "order_count"))
    )


def order_kpis(lines: DataFrame) -> DataFrame:
    """Return a single row with revenue, order count and average order value."""
    return with_order_value(lines.agg(*order_measures()))


def transaction_kpis(lines: DataFrame) -> DataFrame:
    """Return a single row with the customer count, transaction (line) count and date range."""
    return lines.agg(
        count_distinct("customer_id").alias("customer_count"),
        line_count(lines).alias("transaction_count"),
        F.min("sold_at").alias("first_sale"),
        F.max("sold_at").alias("last_sale"),
    )


def transactions_by(lines: DataFrame, column: str) -> DataFrame:
    """Count lines and distinct customers per column value; `place` ranks by lines, descending."""
    counts = (
        drop_missing(lines, [column])
        .groupBy(column)
        .agg(
            line_count(lines).alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )
    ranked = with_position(
        counts, [desc("transaction_count"), column], "place", start=1
    )
    return cast_columns(ranked, {"place": "int"})


def revenue_by(
    lines: DataFrame, key: ColumnOrName, name: str, amount: str = "amount"
) -> DataFrame:
    """Sum revenue for each non-null value of a grouping key, such as country, month or hour."""
    keyed = drop_missing(lines.withColumn(name, as_column(key)), [name])
    return keyed.groupBy(name).agg(exact_total(lines, amount).alias("revenue"))


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    """Return revenue for all seven weekdays, Monday first; days without lines have null revenue."""
    weekdays = lines.sparkSession.range(len(WEEKDAYS), numPartitions=1)
    return (
        weekdays.select(col("id").cast("int").alias("weekday"))
        .join(
            revenue_by(lines, weekday_number("sold_at"), "weekday"), "weekday", "left"
        )
        .select("weekday", weekday_label("weekday").alias("weekday_name"), "revenue")
        .orderBy("weekday")
    )


def peak_hours(lines: DataFrame, hour: ColumnOrName) -> DataFrame:
    """Return order metrics per weekday and `order_hour`; `place` ranks a day's hours by revenue."""
    keyed = lines.withColumns(
        {"weekday": weekday_number("sold_at"), "order_hour": as_column(hour)}
    )
    metrics = (
        keyed.groupBy("weekday", "order_hour")
        .agg(*order_measures())
        .filter("weekday IS NOT NULL AND order_hour IS NOT NULL")
    )
    ranked = top_n(
        metrics, [desc("revenue"), "order_hour"], HOURS_PER_DAY, by=["weekday"]
    )
    return with_order_value(ranked).select(
        weekday_label("weekday").alias("weekday_name"),
        "order_hour",
        "order_count",
        "revenue",
        "avg_order_value",
        "place",
    )


def unit_mix(lines: DataFrame, column: str) -> DataFrame:
    """Return `units` and `unit_share` for each value of a column, such as size."""
    units = (
        drop_missing(lines, [column])
        .groupBy(column)
        .agg(total("quantity").alias("units"))
    )
    return with_share(units, "units", "unit_share")


def order_sizes(lines: DataFrame) -> DataFrame:
    """Return the total `units` per order."""
    return lines.groupBy("order_id").agg(total("quantity").alias("units"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Return each order's `units`, `spend` and `avg_price` (averaged over lines, not units)."""
    return lines.groupBy("order_id").agg(
        total("quantity").alias("units"),
        money_total("amount").alias("spend"),
        money_mean("unit_price").alias("avg_price"),
    )


def top_products(
    lines: DataFrame,
    value: str,
    name: str,
    product_keys: Sequence[str] = ("product",),
    n: int = 10,
) -> DataFrame:
    """Return the top n products by total `value`, aliased as `name`, breaking ties by product."""
    value_total = exact_total(lines, value).alias(name)
    totals = drop_missing(lines, product_keys).groupBy(*product_keys).agg(value_total)
    return top_n(totals, [desc(name), *product_keys], n)
