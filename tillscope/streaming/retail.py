"""Streaming jobs for retail invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    current_timestamp,
    datediff,
    explode,
    lit,
    struct,
)

from tillscope.commands import stream
from tillscope.functions.dates import elapsed_days, month_bucket, month_index
from tillscope.functions.money import money_total
from tillscope.operators.cohorts import with_retention
from tillscope.operators.customers import churn_labels
from tillscope.operators.filters import drop_missing
from tillscope.plans.retail.lines import (
    CLEAN_LINES,
    QUARANTINE,
    as_sales_lines,
    filter_clean,
    filter_identified,
)
from tillscope.plans.retail.load import with_validation_status
from tillscope.sources.catalog import RETAIL_LINES
from tillscope.sources.state import KeyedTable, StateStore
from tillscope.streaming.runner import (
    CATCH_UP,
    Stream,
    StreamSettings,
    deduplicate_stream,
)

DAILY_TOTALS = KeyedTable("daily_totals", keys=("invoice_day", "status"), max_parts=1)
ACTIVE_COUNTS = KeyedTable(
    "active_customers", keys=("invoice_month", "country"), max_parts=1
)
CUSTOMERS = KeyedTable("customers", keys=("customer_id",))
COHORT_COUNTS = KeyedTable(
    "cohort_cells",
    keys=("cohort_month", "cohort_index"),
    add=("customer_count",),
    drop_at_zero="customer_count",
    max_parts=1,
)

# An extract normally arrives on the day after the sale.
ALLOWED_LATENESS_DAYS = 1


@stream
def stream_retail_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StreamSettings = CATCH_UP,
) -> Stream:
    """Validate retail lines, store valid ones, quarantine the rest and maintain daily totals."""
    job = Stream(spark, output_dir, settings, view=current_daily_totals)
    lines = with_validation_status(job.read(input_dir, RETAIL_LINES))
    is_valid = col("status") == "ok"
    job.append(lines.filter(is_valid).drop("status"), CLEAN_LINES)
    job.append(lines.filter(~is_valid), QUARANTINE)

    day = col("invoice_date").cast("date")
    totals = lines.groupBy(day.alias("invoice_day"), "status").agg(
        count("*").alias("line_count"),
        count_if(datediff("load_date", day) > ALLOWED_LATENESS_DAYS).alias(
            "late_count"
        ),
        money_total("amount").alias("amount"),
    )
    job.upsert(totals, DAILY_TOTALS)
    return job


@stream
def stream_monthly_active_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StreamSettings = CATCH_UP,
) -> Stream:
    """Maintain an exact distinct count of retail customers per month and country."""
    job = Stream(spark, output_dir, settings, view=current_active_customers)
    lines = drop_missing(job.read(input_dir, RETAIL_LINES), ["customer_id", "country"])
    month = month_bucket("invoice_date").alias("invoice_month")
    customers = deduplicate_stream(lines.select(month, "country", "customer_id"))
    counts = customers.groupBy(*ACTIVE_COUNTS.keys).agg(
        count("*").alias("customer_count")
    )
    job.upsert(counts, ACTIVE_COUNTS)
    return job


@stream
def stream_customer_rfm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StreamSettings = CATCH_UP,
) -> Stream:
    """Maintain recency, frequency, monetary value and a churn flag for each retail customer.

    Invoices are deduplicated in separate state rather than collected into a set per customer, so
    even a hot customer key has its state distributed across all partitions.
    """
    job = Stream(spark, output_dir, settings, view=current_rfm)
    lines = filter_identified(as_sales_lines(job.read(input_dir, RETAIL_LINES)))
    new_invoices = deduplicate_stream(lines.select("customer_id", "order_id"))
    customers = (
        lines.select("customer_id", "sold_at", "amount")
        .unionByName(new_invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("sold_at").alias("last_purchase"),
            count("order_id").alias("frequency"),
            money_total("amount").alias("monetary"),
        )
    )
    job.upsert(customers, CUSTOMERS)
    return job


@stream
def stream_cohort_retention(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StreamSettings = CATCH_UP,
) -> Stream:
    """Maintain monthly retention, reassigning cohorts when an earlier purchase arrives late.

    Each customer's active months are kept in Spark's state store, so the cost of a micro-batch
    scales with the number of customers it updates.
    """
    job = Stream(spark, output_dir, settings, view=current_retention)
    lines = filter_clean(as_sales_lines(job.read(input_dir, RETAIL_LINES)))
    months = lines.select("customer_id", month_bucket("sold_at").alias("month"))
    # In a stream, current_timestamp() is the batch timestamp, so it identifies newly added months.
    customers = (
        deduplicate_stream(drop_missing(months, ["month"]))
        .withColumn("seen_at", current_timestamp())
        .groupBy("customer_id")
        .agg(collect_list(struct("month", "seen_at")).alias("after"))
        .withColumn("batch_at", current_timestamp())
    )
    job.upsert(customers, COHORT_COUNTS, _compute_cohort_deltas)
    return job


def current_daily_totals(state: StateStore) -> DataFrame:
    """Return the stored line count, late line count and amount per day and status."""
    return state.read(DAILY_TOTALS)


def current_active_customers(state: StateStore) -> DataFrame:
    """Return the stored customer counts per month and country."""
    return state.read(ACTIVE_COUNTS)


def current_rfm(state: StateStore) -> DataFrame:
    """Return the stored customer metrics with recency and a churn flag.

    Both are computed at read time because they also change for customers with no new purchases.
    """
    customers = state.read(CUSTOMERS)
    latest_purchase = customers.agg(F.max("last_purchase")).scalar()
    recency = elapsed_days("last_purchase", latest_purchase).alias("recency")
    return churn_labels(
        customers.select(
            "customer_id", "last_purchase", recency, "frequency", "monetary"
        )
    )


def current_retention(state: StateStore) -> DataFrame:
    """Return the stored cohort counts with their retention rates."""
    return with_retention(state.read(COHORT_COUNTS))


def _compute_cohort_deltas(customers: DataFrame) -> DataFrame:
    """Sum cohort count deltas for updated customers: -1 per previous cell, +1 per current cell."""
    previous_months = F.filter(
        "after", lambda entry: entry["seen_at"] != col("batch_at")
    )
    months_by_delta = create_map(
        lit(-1), previous_months["month"], lit(1), "after.month"
    )
    return (
        customers.select(explode(months_by_delta).alias("change", "months"))
        .select("change", array_min("months").alias("cohort_month"), explode("months"))
        .groupBy(
            "cohort_month", month_index("cohort_month", "col").alias("cohort_index")
        )
        .agg(F.sum("change").alias("customer_count"))
    )
