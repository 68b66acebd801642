"""Profit and margin metrics for sales lines with `cost` and `tax` columns."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, try_divide, when

from tillscope.functions.columns import ColumnOrName, as_column
from tillscope.functions.money import from_ticks, money_total, to_ticks, total
from tillscope.operators.filters import drop_missing
from tillscope.operators.ranking import with_share
from tillscope.operators.sections import Section, aggregate_by_section


def with_profit(lines: DataFrame) -> DataFrame:
    """Add `profit` (null if any input is null) and percentage `margin` (null if `amount` is 0)."""
    profit = to_ticks("amount") - to_ticks("cost") - to_ticks("tax")
    margin = try_divide(100 * profit, to_ticks("amount")) + 0.0
    return lines.withColumns({"profit": from_ticks(profit), "margin": margin})


def profit_measures() -> list[Column]:
    """Return aggregate expressions for revenue, profit, average margin and order count.

    The average margin is the mean of the line margins, not total profit over total revenue.
    """
    return [
        money_total("amount").alias("revenue"),
        money_total("profit").alias("profit"),
        avg("margin").alias("avg_margin"),
        count_distinct("order_id").alias("order_count"),
    ]


def profit_by_section(lines: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Compute the profit measures overall and for each section in a single pass.

    Each grouping set replicates its input, so the lines are pre-aggregated by order first.
    """
    keys = [as_column(section.key).alias(section.name) for section in sections]
    orders = lines.groupBy("order_id", *keys).agg(
        money_total("amount").alias("revenue"),
        money_total("profit").alias("profit"),
        F.sum("margin").alias("margin_sum"),
        count("margin").alias("margin_count"),
    )
    measures = [
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
        try_divide(F.sum("margin_sum"), F.sum("margin_count")).alias("avg_margin"),
        count_distinct("order_id").alias("order_count"),
    ]
    order_sections = [replace(section, key=section.name) for section in sections]
    return aggregate_by_section(orders, order_sections, measures)


def profit_by(lines: DataFrame, key: ColumnOrName, name: str) -> DataFrame:
    """Compute the profit measures for each non-null value of a grouping key."""
    keyed = drop_missing(lines.withColumn(name, as_column(key)), [name])
    return keyed.groupBy(name).agg(*profit_measures())


def loss_breakdown(
    lines: DataFrame, area: str, group_columns: Sequence[str]
) -> DataFrame:
    """Return each area's groups with loss-making lines and their share of the area's losses."""
    loss = when(col("profit") < 0, -col("profit"))
    groups_with_losses = (
        drop_missing(lines, [area])
        .groupBy(area, *group_columns)
        .agg(
            count("profit").alias("line_count"),
            money_total("profit").alias("profit"),
            count(loss).alias("loss_line_count"),
            money_total(loss).alias("loss"),
        )
        .filter(col("loss_line_count") > 0)
    )
    return with_share(groups_with_losses, "loss", "loss_share", by=[area])
