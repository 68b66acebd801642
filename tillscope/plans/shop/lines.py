"""Joins between the shop's sales fact table and its dimensions. Null join keys never match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscope.commands import report
from tillscope.functions.columns import cast_columns, full_name
from tillscope.operators.joins import JoinType, lookup_join
from tillscope.sources.catalog import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_SUBCATEGORY,
    INTERNET_SALES,
)
from tillscope.sources.tables import read_table, read_tables

STAR_TABLES = (INTERNET_SALES, DIM_CUSTOMER, DIM_DATE)
SNOWFLAKE_TABLES = (*STAR_TABLES, DIM_GEOGRAPHY, DIM_PRODUCT, DIM_SUBCATEGORY)

LINE_KEY = ("sales_order_number", "sales_order_line_number")
LINE_COLUMNS = (*LINE_KEY, "order_date", "customer_key")
PRODUCT_AND_GEO_COLUMNS = (
    "product_key",
    "product_name",
    "subcategory",
    "city",
    "province",
    "country",
)


def as_sales_lines(sales: DataFrame) -> DataFrame:
    """Add the canonical sales line columns that the operators expect."""
    return sales.withColumns(
        {
            "order_id": col("sales_order_number"),
            "customer_id": col("customer_key"),
            "sold_at": col("order_date"),
            "amount": col("sales_amount"),
        }
    )


def rename_to_customer_key(df: DataFrame) -> DataFrame:
    """Rename `customer_id` in an operator's output to the shop's `customer_key`."""
    return df.withColumnRenamed("customer_id", "customer_key")


def join_dimension(
    sales: DataFrame, dimension: DataFrame, join_key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join sales lines to a dimension, handling skewed join keys."""
    return lookup_join(sales, dimension, join_key, how, spread_by=LINE_KEY)


def join_calendar(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join sales to the date dimension, adding `calendar_date`."""
    calendar = dates.select(
        col("date_key").alias("order_date_key"),
        col("full_date_alternate_key").cast("date").alias("calendar_date"),
    )
    return join_dimension(sales, calendar, "order_date_key")


def join_sales_star(
    sales: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Inner join sales to the date and customer dimensions, adding `geography_key`."""
    customer_geography = customers.select("customer_key", "geography_key")
    return join_dimension(
        join_calendar(sales, dates), customer_geography, "customer_key"
    )


def join_sales_snowflake(
    sales: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    geography: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
) -> DataFrame:
    """Inner join sales to all five dimensions, dropping lines whose product has no subcategory."""
    lines = join_sales_star(sales, customers, dates)
    lines = join_dimension(lines, _rename_geography_columns(geography), "geography_key")
    lines = join_dimension(lines, products, "product_key")
    return join_dimension(
        lines, subcategories, "product_subcategory_key"
    ).withColumnsRenamed(
        {
            "english_product_name": "product_name",
            "english_product_subcategory_name": "subcategory",
        }
    )


def select_customer_geography(customers: DataFrame) -> DataFrame:
    """Select each customer's `geography_key`, with a `known_customer` flag for outer joins."""
    return customers.select(
        "customer_key", "geography_key", lit(True).alias("known_customer")
    )


def join_cohort_base(
    sales: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """The sales on known days; those of unknown customers stay, with `known_customer` false."""
    lines = join_calendar(sales, dates)
    lines = join_dimension(
        lines, select_customer_geography(customers), "customer_key", "left"
    )
    return lines.fillna(False, ["known_customer"])


def filter_known_customers(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows that match the customer dimension. Intended for data with few rows per customer."""
    return rename_to_customer_key(metrics).join(
        customers.select("customer_key"), "customer_key"
    )


def enrich_customers(
    metrics: DataFrame, customers: DataFrame, geography: DataFrame
) -> DataFrame:
    """Add name and home to one row per customer, dropping unknown customers and unknown homes."""
    customer_names = customers.select(
        "customer_key",
        "geography_key",
        full_name("first_name", "last_name").alias("full_name"),
    )
    customer_details = lookup_join(
        customer_names,
        _rename_geography_columns(geography),
        "geography_key",
        spread_by=["customer_key"],
    )
    return metrics.join(customer_details, "customer_key")


def _rename_geography_columns(geography: DataFrame) -> DataFrame:
    return geography.withColumnsRenamed(
        {
            "state_province_name": "province",
            "english_country_region_name": "country",
            "country_region_code": "country_code",
        }
    )


@report
def known_customer_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shop sales lines that match the customer and date dimensions."""
    lines = join_sales_star(*read_tables(spark, input_dir, *STAR_TABLES))
    return lines.select(*LINE_COLUMNS, "geography_key", "calendar_date", "sales_amount")


@report
def described_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shop sales lines with product, subcategory, geography and unmodified amounts."""
    lines = join_sales_snowflake(*read_tables(spark, input_dir, *SNOWFLAKE_TABLES))
    amount_columns = ("sales_amount", "total_product_cost", "tax_amt")
    return lines.select(
        *LINE_COLUMNS,
        *PRODUCT_AND_GEO_COLUMNS,
        "country_code",
        "calendar_date",
        *amount_columns
    )


@report
def customer_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each shop customer's key as a string with their full name, for chart labels."""
    customers = cast_columns(
        read_table(spark, input_dir, DIM_CUSTOMER), {"customer_key": "string"}
    )
    return customers.select(
        "customer_key", full_name("first_name", "last_name").alias("full_name")
    )
