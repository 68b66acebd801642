"""Customer lifetime value jobs and reports for the shop."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, create_map, desc, explode, lit

from tillscope.commands import job, report
from tillscope.operators import customers
from tillscope.operators.distributions import QUARTILES, box_stats, histogram
from tillscope.operators.filters import drop_missing, filter_date_range, filter_equals
from tillscope.operators.incremental import CustomerValueTable
from tillscope.operators.ranking import top_n
from tillscope.operators.sales import revenue_by
from tillscope.operators.sections import (
    TOTAL_LABEL,
    TOTAL_SECTION,
    Section,
    aggregate_by_section,
)
from tillscope.operators.sketches import approximate_quantiles
from tillscope.plans.shop.lines import (
    STAR_TABLES,
    as_sales_lines,
    rename_to_customer_key,
    enrich_customers,
    join_calendar,
    join_sales_star,
    filter_known_customers,
)
from tillscope.sources.catalog import DIM_GEOGRAPHY
from tillscope.sources.outputs import publish
from tillscope.sources.state import StateStore
from tillscope.sources.tables import read_tables


def build_value_table(
    sales: DataFrame,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Return value metrics, name and country per known customer with sales and a known geography.

    Sales lines are aggregated before the customer join, so the join input has one row per customer.
    """
    metrics = rename_to_customer_key(
        customers.customer_value(as_sales_lines(join_calendar(sales, dim_date)))
    )
    return enrich_customers(metrics, dim_customer, dim_geography).select(
        "customer_key", "full_name", "country", "country_code", *metrics.columns[1:]
    )


def read_value_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the input tables from `input_dir` and pass them to `build_value_table`."""
    return build_value_table(
        *read_tables(spark, input_dir, *STAR_TABLES, DIM_GEOGRAPHY)
    )


def kpis_by_country(value_df: DataFrame) -> DataFrame:
    """Aggregate customer value KPIs overall and per country."""
    return aggregate_by_section(
        value_df, [Section("country", "country")], customers.value_kpis()
    )


def revenue_by_country(value_df: DataFrame) -> DataFrame:
    """Sum revenue by customer country."""
    return revenue_by(value_df, "country", "country", amount="revenue")


@job
def customer_value_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Write each shop customer's lifetime value and summary reports, optionally for one region."""
    filtered_df = filter_equals(read_value_table(spark, input_dir), "country", region)
    with publish(spark, output_dir) as outputs:
        value_df = outputs.write("customer_value", filtered_df)
        outputs.write_all(
            kpis=lambda: kpis_by_country(value_df),
            revenue_by_country=revenue_by_country(value_df),
            top_customers=lambda: _top_customers_by_section(value_df, 10),
            lifetime_histogram=lambda: _lifetime_histogram(value_df, 30),
            line_amount_box_stats=lambda: _line_amount_box_stats(value_df),
        )
    return value_df


@report
def customer_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return value metrics for every known shop customer, with or without a known geography."""
    sales, dim_customer, dim_date = read_tables(spark, input_dir, *STAR_TABLES)
    metrics = customers.customer_value(as_sales_lines(join_calendar(sales, dim_date)))
    return filter_known_customers(metrics, dim_customer)


@report
def named_customer_value(
    spark: SparkSession, input_dir: str, region: str | None = None
) -> DataFrame:
    """Return shop customer value metrics with name and country, optionally for one region."""
    return filter_equals(read_value_table(spark, input_dir), "country", region)


@report
def customer_value_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customer count, revenue, mean line amount and mean lifetime overall and by country."""
    return kpis_by_country(read_value_table(spark, input_dir))


@report
def customer_revenue_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shop revenue by customer country."""
    return revenue_by_country(read_value_table(spark, input_dir))


@report
def top_customers(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Return the top shop customers by revenue, overall and per country."""
    return _top_customers_by_section(read_value_table(spark, input_dir), n)


@report
def customer_lifetime_histogram(
    spark: SparkSession, input_dir: str, bins: int = 30
) -> DataFrame:
    """Return a histogram of shop customer lifetimes, in days from first to last purchase."""
    return _lifetime_histogram(read_value_table(spark, input_dir), bins)


@report
def line_amount_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return box plot statistics for the mean line amount per shop customer."""
    return _line_amount_box_stats(read_value_table(spark, input_dir))


@report
def approx_value_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quartiles of the customers' mean line amount per country without sorting."""
    value_df = drop_missing(
        read_value_table(spark, input_dir), ["country", "avg_line_amount"]
    )
    return value_df.groupBy("country").agg(
        count("*").alias("customer_count"),
        *approximate_quantiles("avg_line_amount", QUARTILES)
    )


@job
def customer_value_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    batch_id: int,
    first_load: date | None = None,
    last_load: date | None = None,
) -> DataFrame:
    """Upsert sales in the given load date range into the customer value table as one batch.

    Reapplying a batch ID is a no-op, so a failed run is safe to retry.
    """
    value_table = CustomerValueTable(StateStore(spark, output_dir))
    sales, dim_customer, dim_date = read_tables(spark, input_dir, *STAR_TABLES)
    batch_df = filter_date_range(sales, "load_date", first_load, last_load)
    value_table.apply(
        as_sales_lines(join_sales_star(batch_df, dim_customer, dim_date)), batch_id
    )
    return rename_to_customer_key(value_table.read())


def _top_customers_by_section(value_df: DataFrame, n: int) -> DataFrame:
    section_labels = create_map(
        lit(TOTAL_SECTION), lit(TOTAL_LABEL), lit("country"), "country"
    )
    columns = ("customer_key", "full_name", "revenue", "order_count")
    exploded_df = value_df.select(
        explode(section_labels).alias("section", "label"), *columns
    )
    ranked_df = top_n(
        drop_missing(exploded_df, ["label"]),
        [desc("revenue"), "customer_key"],
        n,
        by=["section", "label"],
    )
    return ranked_df.select("section", "label", "place", *columns)


def _lifetime_histogram(value_df: DataFrame, bins: int) -> DataFrame:
    return histogram(value_df, "lifetime_days", bins, count_name="customer_count")


def _line_amount_box_stats(value_df: DataFrame) -> DataFrame:
    return box_stats(value_df, "avg_line_amount", count_name="customer_count")
