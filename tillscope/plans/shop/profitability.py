"""Profitability and loss reports for the shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillscope.commands import job, report
from tillscope.functions.dates import month_bucket, month_label
from tillscope.functions.money import money_total
from tillscope.operators import profit
from tillscope.operators.distributions import histogram
from tillscope.operators.sales import top_products
from tillscope.operators.sections import Section, aggregate_by_section
from tillscope.plans.shop.lines import (
    LINE_COLUMNS,
    PRODUCT_AND_GEO_COLUMNS,
    SNOWFLAKE_TABLES,
    as_sales_lines,
    join_dimension,
    join_sales_snowflake,
)
from tillscope.sources.outputs import publish
from tillscope.sources.tables import read_tables

PROFIT_COLUMNS = (
    *LINE_COLUMNS,
    *PRODUCT_AND_GEO_COLUMNS,
    "sales_amount",
    "profit",
    "margin",
)


def profit_lines(sales: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Convert the output of `join_sales_snowflake` to sales lines with `profit` and `margin`."""
    lines = as_sales_lines(join_sales_snowflake(sales, *dimensions))
    column_mapping = {"total_product_cost": "cost", "tax_amt": "tax"}
    return profit.with_profit(lines.withColumnsRenamed(column_mapping))


@job
def profitability_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the shop's line-level profit, total profit and profit by month, country and product."""
    sections = [
        Section("month", month_bucket("sold_at"), month_label),
        Section("country", "country"),
    ]
    with publish(spark, output_dir) as outputs:
        lines = as_sales_lines(
            outputs.write("line_profit", line_profit(spark, input_dir))
        )
        written = outputs.write_all(
            profit_report=lambda: profit.profit_by_section(lines, sections),
            margin_histogram=lambda: _margin_histogram(lines, 30),
            top_products=lambda: _top_products_by_profit(lines, 10),
        )
    return written["profit_report"]


@report
def line_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shop sales lines with product, geography, profit and margin."""
    return _read_lines(spark, input_dir).select(*PROFIT_COLUMNS)


@report
def profit_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the shop's revenue, profit, mean line margin and order count."""
    return _read_lines(spark, input_dir).agg(*profit.profit_measures())


@report
def monthly_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the shop's revenue and profit per calendar month."""
    monthly_metrics = profit.profit_by(
        _read_lines(spark, input_dir), month_bucket("sold_at"), "order_month"
    )
    return monthly_metrics.select("order_month", "revenue", "profit")


@report
def regional_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the shop's revenue, profit and mean line margin per country."""
    return profit.profit_by(_read_lines(spark, input_dir), "country", "country").drop(
        "order_count"
    )


@report
def top_products_by_profit(
    spark: SparkSession, input_dir: str, n: int = 10
) -> DataFrame:
    """Return the top n shop products by profit; products with the same name rank separately."""
    return _top_products_by_profit(_read_lines(spark, input_dir), n)


@report
def profit_margin_histogram(
    spark: SparkSession, input_dir: str, bins: int = 30
) -> DataFrame:
    """Return a histogram of profit margins across shop sales lines."""
    return _margin_histogram(_read_lines(spark, input_dir), bins)


@report
def profit_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate loss-making lines by country and subcategory, with the share of country losses."""
    subcategory_columns = ["product_subcategory_key", "subcategory"]
    return profit.loss_breakdown(
        _read_lines(spark, input_dir), "country", subcategory_columns
    )


@report
def join_loss_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit lines, orders and revenue dropped from profit reports, by first unmatched dimension."""
    sales, customers, dates, geography, products, subcategories = read_tables(
        spark, input_dir, *SNOWFLAKE_TABLES
    )
    join_checks = {
        "no_customer": customers.select("customer_key", "geography_key"),
        "no_product": products.select("product_key", "product_subcategory_key"),
        "no_subcategory": subcategories.select("product_subcategory_key"),
        "no_geography": geography.select("geography_key"),
        "no_date": dates.select(col("date_key").alias("order_date_key")),
    }
    for name, dimension in join_checks.items():
        flagged_dimension = dimension.withColumn(f"passed_{name}", lit(True))
        sales = join_dimension(sales, flagged_dimension, dimension.columns[0], "left")
    failure_reasons = (
        when(col(f"passed_{name}").isNull(), name) for name in join_checks
    )
    outcome = Section(
        "outcome",
        coalesce(*failure_reasons, lit("kept")),
        always=[*join_checks, "kept"],
    )
    measures = [
        count("order_id").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        money_total("amount").alias("revenue"),
    ]
    audit = aggregate_by_section(
        as_sales_lines(sales), [outcome], measures, total=False
    )
    return audit.drop("section").withColumnRenamed("label", "outcome")


def _read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return profit_lines(*read_tables(spark, input_dir, *SNOWFLAKE_TABLES))


def _top_products_by_profit(lines: DataFrame, n: int) -> DataFrame:
    return top_products(lines, "profit", "profit", ["product_key", "product_name"], n)


def _margin_histogram(lines: DataFrame, bins: int) -> DataFrame:
    return histogram(lines, "margin", bins, count_name="line_count")
