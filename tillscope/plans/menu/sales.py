"""Menu revenue and orders by category, pizza, month, weekday and hour."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    nullif,
    row_number,
    when,
)

from tillscope.commands import job, report
from tillscope.functions.dates import (
    WEEKDAYS,
    hour_label,
    month_bucket,
    month_label,
    weekday_label,
    weekday_number,
)
from tillscope.functions.money import money_total, total
from tillscope.operators import profiling, sales
from tillscope.operators.filters import filter_date_range, filter_equals, filter_weekday
from tillscope.operators.joins import lookup_join
from tillscope.operators.sections import (
    Section,
    aggregate_by_section,
    append_placeholder_row,
)
from tillscope.parallel import run_concurrently
from tillscope.plans.menu.lines import (
    MENU_TABLES,
    join_order_totals,
    join_prices,
    join_recipes,
    read_lines,
    read_priced_lines,
    read_order_totals,
    read_lines_with_recipes,
)
from tillscope.plans.menu.orders import size_histogram, spend_segments
from tillscope.sources.outputs import Outputs, publish
from tillscope.sources.tables import read_tables
from tillscope.sources.workspace import stage_as_parquet

FILTER_OFF = "All"
TOP_PIZZAS = 10


def sales_report(lines: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Aggregate revenue and orders overall and by category, top pizza, month, hour and weekday.

    All seven weekdays are included; a weekday with no lines has null revenue.
    """
    menu_sections = [
        Section("category", "category"),
        Section("top_pizza", "pizza_name"),
    ]
    section = col("section")
    # Window partitions are small: each section has at most one row per menu recipe.
    revenue_rank = row_number().over(
        Window.partitionBy(section).orderBy(desc("revenue"), "label")
    )
    by_menu = (
        aggregate_by_section(lines, menu_sections, sales.order_measures(), total=False)
        .withColumn("place", revenue_rank)
        .filter((section != "top_pizza") | (col("place") <= TOP_PIZZAS))
        .drop("place")
    )

    time_sections = [
        Section("month", month_bucket("sold_at"), month_label),
        Section("hour", "order_hour", hour_label),
        Section(
            "weekday",
            weekday_number("sold_at"),
            weekday_label,
            always=range(len(WEEKDAYS)),
        ),
    ]
    hourly_totals = order_totals.groupBy("sold_at", "order_hour").agg(
        money_total("amount").alias("revenue"), count("*").alias("order_count")
    )
    keep_revenue = (section != "weekday") | (col("order_count") > 0)
    by_time = aggregate_by_section(hourly_totals, time_sections, _rollup_measures())
    return by_time.withColumn(
        "revenue", when(keep_revenue, col("revenue"))
    ).unionByName(by_menu)


@job
def menu_sales_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the menu sales report with the size mix, per-order metrics and spend segments."""
    details, pizzas, types, orders = read_tables(spark, input_dir, *MENU_TABLES)
    lines = join_recipes(join_prices(details, pizzas), types)
    with publish(spark, output_dir) as outputs:
        return _write_report(outputs, lines, orders).drop("avg_order_value")


@job
def menu_drilldown_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    category: str | None = None,
    weekday: str | None = None,
) -> DataFrame:
    """Write the menu sales report filtered by date, category and weekday, plus the filter options.

    The report also includes the average order value. Totals are zero if no rows match.
    """
    details, pizzas, types, orders = read_tables(spark, input_dir, *MENU_TABLES)
    lines = join_recipes(join_prices(details, pizzas), types)
    filtered_orders = filter_date_range(orders, "order_date", first_day, last_day)
    filtered_orders = filter_weekday(filtered_orders, "order_date", weekday)

    def filter_lines() -> DataFrame:
        category_lines = filter_equals(lines, "category", category)
        if filtered_orders is orders:
            return category_lines
        return stage_as_parquet(
            lookup_join(category_lines, filtered_orders.select("order_id"), "order_id")
        )

    with publish(spark, output_dir) as outputs:
        steps = [
            lambda: _write_report(outputs, filter_lines(), filtered_orders),
            lambda: _write_filter_options(outputs, lines, orders),
        ]
        return run_concurrently(spark, steps)[0]


@report
def order_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return menu revenue, order count and average order value."""
    return sales.order_kpis(read_priced_lines(spark, input_dir))


@report
def date_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the earliest and latest order dates across menu lines."""
    return profiling.date_bounds(read_order_totals(spark, input_dir), "order_date")


@report
def sales_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return menu revenue per category in descending order."""
    revenue = sales.revenue_by(
        read_lines_with_recipes(spark, input_dir), "category", "category"
    )
    return revenue.orderBy(desc("revenue"), "category")


@report
def sales_by_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return menu revenue for all seven weekdays, starting with Monday."""
    return sales.revenue_by_weekday(read_order_totals(spark, input_dir))


@report
def sales_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return menu revenue by hour of day, omitting hours with no lines."""
    return sales.revenue_by(
        read_order_totals(spark, input_dir), "order_hour", "order_hour"
    )


@report
def top_products_by_revenue(
    spark: SparkSession, input_dir: str, n: int = TOP_PIZZAS
) -> DataFrame:
    """Return the top n pizzas by revenue, grouped by name across all sizes."""
    lines = read_lines_with_recipes(spark, input_dir)
    return sales.top_products(lines, "amount", "revenue", ["pizza_name"], n)


@report
def menu_peak_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders, revenue and order value by weekday and hour, ranked within each weekday."""
    return sales.peak_hours(read_order_totals(spark, input_dir), "order_hour")


@report
def menu_filter_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return revenue, orders and order value for each category and weekday filter combination.

    'All' means no filter, so a category actually named 'All' is not listed separately.
    """
    category = col("category")
    weekday = col("weekday")
    no_filter = lit(FILTER_OFF)
    # Append a placeholder row so the 'All' option exists even when there are no sales.
    lines = append_placeholder_row(read_lines(spark, input_dir))
    weekday_totals = (
        lines.withColumn(
            "category", explode(array(nullif(category, no_filter), no_filter))
        )
        .filter(category.isNotNull())
        .groupBy(category, weekday_number("sold_at").alias("weekday"))
        .agg(*sales.order_measures())
    )
    # An order can span categories but has one weekday, so counts are additive only across weekdays.
    weekday_option = col("weekday_name")
    return (
        weekday_totals.withColumn("weekday_name", explode(lit([FILTER_OFF, *WEEKDAYS])))
        .groupBy(category, weekday_option)
        .agg(
            *_rollup_measures(
                (weekday_option == no_filter)
                | (weekday_option == weekday_label(weekday))
            )
        )
        .transform(sales.with_order_value)
    )


def _rollup_measures(condition: Column | bool = True) -> list[Column]:
    """Build conditional sums of revenue and order count. Input groups must not share orders."""
    measures = ("revenue", "order_count")
    return [total(when(lit(condition), col(name))).alias(name) for name in measures]


def _write_report(outputs: Outputs, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Write the sales report and order analyses for the given lines, and return the report."""
    totals = outputs.write("order_totals", sales.order_totals(lines))
    orders_with_totals = join_order_totals(totals, orders)
    written = outputs.write_all(
        spend_segments=lambda: spend_segments(totals),
        sales_report=lambda: sales.with_order_value(
            sales_report(lines, orders_with_totals)
        ),
        order_size_histogram=lambda: size_histogram(totals),
        size_mix=lambda: sales.unit_mix(lines, "pizza_size"),
    )
    return written["sales_report"]


def _write_filter_options(
    outputs: Outputs, lines: DataFrame, orders: DataFrame
) -> None:
    """Write the date bounds and distinct categories available for filtering."""
    orders_with_lines = orders.join(lines.select("order_id").distinct(), "order_id")
    outputs.write_all(
        date_bounds=profiling.date_bounds(orders_with_lines, "order_date"),
        categories=lines.select("category").dropna().distinct(),
    )
