"""Customer metrics: lifetime value, recency/frequency/monetary (RFM) and churn labels.

Spark counts distinct orders in two stages, first by customer and order and then by customer, with
partial aggregation before each. Even a heavily skewed customer is thus distributed across all
tasks. The reference time is always the latest sale in the data, never the system clock.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    lit,
    when,
    zeroifnull,
)

from tillscope.functions.dates import (
    day_interval,
    elapsed_days,
    timestamp_literal,
    month_bucket,
)
from tillscope.functions.money import money_mean, money_total, ratio, total
from tillscope.operators.filters import drop_missing
from tillscope.operators.sales import line_count
from tillscope.sources.workspace import checkpointed, stage_as_parquet

RFM_FEATURES = ("recency", "frequency", "monetary")
VALUE_FEATURES = ("revenue", "order_count", "avg_line_amount", "lifetime_days")

CHURN_THRESHOLD_DAYS = 180


def customer_value(lines: DataFrame) -> DataFrame:
    """Compute revenue, orders, mean line amount, first/last purchase and lifetime per customer."""
    return (
        drop_missing(lines, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            money_total("amount").alias("revenue"),
            count_distinct("order_id").alias("order_count"),
            money_mean("amount").alias("avg_line_amount"),
            F.min("sold_at").alias("first_purchase"),
            F.max("sold_at").alias("last_purchase"),
        )
        .withColumn("lifetime_days", elapsed_days("first_purchase", "last_purchase"))
    )


def value_kpis() -> list[Column]:
    """Return KPI aggregates for `customer_value` rows. Both means weight customers equally."""
    return [
        F.count("order_count").alias("customer_count"),
        total("revenue").alias("revenue"),
        avg("avg_line_amount").alias("avg_line_amount"),
        avg("lifetime_days").alias("avg_lifetime_days"),
    ]


def compute_net_spend(lines: DataFrame) -> DataFrame:
    """Compute `clv` (spend to date, net of returns) and `line_count` per customer."""
    return (
        drop_missing(lines, ["customer_id"])
        .groupBy("customer_id")
        .agg(money_total("amount").alias("clv"), line_count(lines).alias("line_count"))
    )


def latest_sale(lines: DataFrame) -> Column:
    """Return the latest sale timestamp as a scalar subquery."""
    return lines.agg(F.max("sold_at")).scalar()


def compute_rfm(
    lines: DataFrame,
    count: Literal["orders", "lines"] = "orders",
    days_after_latest: int = 0,
) -> DataFrame:
    """Compute `recency`, `frequency`, `monetary` and `tenure` per customer.

    Recency and tenure are whole days since the last and first purchase, as of `days_after_latest`
    days after the latest sale. Frequency counts orders or line items. The input is scanned once,
    eagerly, and the aggregates are checkpointed so repeated reads, as in model fitting, are cheap.
    """
    frequency_exprs = {
        "orders": count_distinct("order_id"),
        "lines": line_count(lines, "order_id"),
    }
    customers_df = checkpointed(
        lines.groupBy("customer_id").agg(
            F.min("sold_at").alias("first_purchase"),
            F.max("sold_at").alias("last_purchase"),
            frequency_exprs[count].alias("frequency"),
            money_total("amount").alias("monetary"),
        )
    )
    reference_time = timestamp_literal(
        customers_df.agg(F.max("last_purchase")).first()[0]
    ) + day_interval(days_after_latest)
    return drop_missing(customers_df, ["customer_id"]).select(
        "customer_id",
        elapsed_days("last_purchase", reference_time).alias("recency"),
        "frequency",
        "monetary",
        elapsed_days("first_purchase", reference_time).alias("tenure"),
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    """Summarize purchases, spend, first/last purchase, cohort, age and recency per customer.

    Guest purchases are excluded, but still count towards the latest sale used to measure recency.
    """
    return customer_value(lines).select(
        "customer_id",
        col("order_count").alias("purchase_count"),
        col("revenue").alias("total_spent"),
        "first_purchase",
        "last_purchase",
        month_bucket("first_purchase").alias("cohort_month"),
        col("lifetime_days").alias("age_days"),
        elapsed_days("last_purchase", latest_sale(lines)).alias("recency"),
    )


def has_churned(threshold_days: int = CHURN_THRESHOLD_DAYS) -> Column:
    """Return 1 if `recency` is strictly above the threshold, else 0."""
    return (col("recency") > threshold_days).cast("int")


def churn_labels(
    customers_df: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Add a `churn` label based on each customer's `recency`."""
    return customers_df.withColumn("churn", has_churned(threshold_days))


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Return the exact distinct customer count per `month`, omitting months with none."""
    return (
        drop_missing(lines, ["customer_id", "sold_at"])
        .groupBy(month_bucket("sold_at").alias("month"))
        .agg(count_distinct("customer_id").alias("customer_count"))
    )


def customer_snapshots(
    lines: DataFrame,
    days_back: Sequence[int],
    horizon_days: int,
    get_reference_time: Callable[[DataFrame], Column] = latest_sale,
) -> DataFrame:
    """Build point-in-time customer features and forward-looking labels at historical cutoffs.

    Each `cutoff` is `days_back` days before the time `get_reference_time` derives from the visits,
    by default the latest sale. There is one row per cutoff and customer with a purchase by then.
    To prevent target leakage, `recency`, `tenure` and the value features only use line items up to
    the cutoff, while `future_spend` and `churn` (1 if there are no line items) cover the following
    `horizon_days`. The input is scanned once, eagerly.
    """
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    # Pre-aggregate line items to visits before exploding them by cutoff.
    visits_df = stage_as_parquet(
        drop_missing(lines, ["customer_id", "sold_at"])
        .groupBy("customer_id", "order_id", "sold_at")
        .agg(
            money_total("amount").alias("amount"),
            F.count("amount").alias("priced_lines"),
        )
    )
    sold_at = col("sold_at")
    cutoff = col("cutoff")

    def mask_after_cutoff(name: str) -> Column:
        return when(sold_at <= cutoff, col(name))

    first_purchase = F.min(mask_after_cutoff("sold_at"))
    last_purchase = F.max(mask_after_cutoff("sold_at"))
    avg_line_amount = ratio(
        F.sum(mask_after_cutoff("amount")), F.sum(mask_after_cutoff("priced_lines"))
    )
    return (
        visits_df.withColumn("now", get_reference_time(visits_df).cast("timestamp_ntz"))
        .withColumn("days_back", explode(lit(sorted(set(days_back)))))
        .withColumn("cutoff", col("now") - day_interval(col("days_back")))
        .filter(sold_at <= cutoff + day_interval(horizon_days))
        .groupBy("days_back", "cutoff", "customer_id")
        .agg(
            elapsed_days(last_purchase, cutoff).alias("recency"),
            elapsed_days(first_purchase, cutoff).alias("tenure"),
            total(mask_after_cutoff("amount")).alias("revenue"),
            count_distinct(mask_after_cutoff("order_id")).alias("order_count"),
            zeroifnull(avg_line_amount).alias("avg_line_amount"),
            elapsed_days(first_purchase, last_purchase).alias("lifetime_days"),
            total(when(sold_at > cutoff, col("amount"))).alias("future_spend"),
            (F.max(sold_at) <= cutoff).cast("int").alias("churn"),
        )
        .filter(col("recency").isNotNull())
    )
