"""First-purchase cohorts for the shop. Lines with no match in the customer dimension are kept."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.commands import job, report
from tillscope.operators.cohorts import (
    assign_cohorts,
    cohort_cells,
    get_customer_cohorts,
)
from tillscope.plans.shop.lines import (
    STAR_TABLES,
    as_sales_lines,
    join_calendar,
    join_cohort_base,
    select_customer_geography,
)
from tillscope.sources.catalog import DIM_DATE, INTERNET_SALES
from tillscope.sources.outputs import publish
from tillscope.sources.tables import read_tables

BASE_COLUMNS = (
    "sales_order_number",
    "sales_order_line_number",
    "customer_key",
    "order_date",
    "sales_amount",
    "calendar_date",
    "known_customer",
    "geography_key",
)
COHORT_COLUMNS = ("cohort_month", "cohort_index")


@job
def internet_cohort_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shop sales lines with the customer's cohort month and months since first purchase."""
    sales, customers, dates = read_tables(spark, input_dir, *STAR_TABLES)
    lines = as_sales_lines(join_calendar(sales, dates))
    customer_geography = select_customer_geography(customers).withColumnRenamed(
        "customer_key", "customer_id"
    )
    customer_cohorts = get_customer_cohorts(lines).join(
        customer_geography, "customer_id", "left"
    )
    cohort_lines = assign_cohorts(lines, customers=customer_cohorts).fillna(
        False, ["known_customer"]
    )
    with publish(spark, output_dir) as outputs:
        return outputs.write(
            "cohort_base", cohort_lines.select(*BASE_COLUMNS, *COHORT_COLUMNS)
        )


@report
def cohort_base(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shop sales lines that match the date dimension, with a `known_customer` flag."""
    return join_cohort_base(*read_tables(spark, input_dir, *STAR_TABLES)).select(
        *BASE_COLUMNS
    )


@report
def internet_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customer count, revenue and retention per shop cohort, for months with sales."""
    sales = join_calendar(*read_tables(spark, input_dir, INTERNET_SALES, DIM_DATE))
    return cohort_cells(as_sales_lines(sales))
