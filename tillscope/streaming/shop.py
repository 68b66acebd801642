"""Streaming jobs for shop sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from tillscope.commands import stream
from tillscope.functions.dates import month_bucket
from tillscope.functions.money import money_total
from tillscope.operators.filters import drop_missing
from tillscope.operators.joins import prune_dimension
from tillscope.plans.shop.lines import SNOWFLAKE_TABLES
from tillscope.plans.shop.profitability import profit_lines
from tillscope.sources.state import KeyedTable, StateStore
from tillscope.sources.tables import read_tables
from tillscope.streaming.runner import CATCH_UP, Stream, StreamSettings

MONTHLY_PROFIT = KeyedTable(
    "monthly_profit",
    keys=("order_month", "country"),
    add=("line_count", "revenue", "profit", "margin_sum", "margin_count"),
    max_parts=1,
)


@stream
def stream_monthly_profit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StreamSettings = CATCH_UP,
    dimension_dir: str | None = None,
) -> Stream:
    """Maintain shop revenue, profit and margin per month and country as sales arrive.

    Dimensions are read from `dimension_dir`, which defaults to `input_dir`. Each micro-batch uses
    the same joins as the batch reports, so skewed customer keys are salted here too.
    """
    job = Stream(spark, output_dir, settings, view=current_profit)
    fact_table, *dimension_tables = SNOWFLAKE_TABLES
    customers, *dimensions = read_tables(
        spark, dimension_dir or input_dir, *dimension_tables
    )

    def compute_monthly_deltas(sales: DataFrame) -> DataFrame:
        return (
            profit_lines(
                sales, prune_dimension(sales, customers, "customer_key"), *dimensions
            )
            .transform(drop_missing, ["sold_at", "country"])
            .groupBy(month_bucket("sold_at").alias("order_month"), "country")
            .agg(
                count("*").alias("line_count"),
                money_total("amount").alias("revenue"),
                money_total("profit").alias("profit"),
                F.sum("margin").alias("margin_sum"),
                count("margin").alias("margin_count"),
            )
        )

    job.upsert(job.read(input_dir, fact_table), MONTHLY_PROFIT, compute_monthly_deltas)
    return job


def current_profit(state: StateStore) -> DataFrame:
    """Return the stored monthly totals, replacing margin sum and count with average line margin."""
    return (
        state.read(MONTHLY_PROFIT)
        .withColumn("avg_margin", try_divide("margin_sum", "margin_count"))
        .drop("margin_sum", "margin_count")
    )
