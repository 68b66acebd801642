"""Build menu order lines. Left joins preserve every detail line, with nulls for unmatched keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.commands import job, report
from tillscope.functions.dates import (
    timestamp_at_time,
    hour_of_day,
    month_bucket,
    weekday_name,
)
from tillscope.operators.filters import filter_equals, filter_weekday
from tillscope.operators.joins import lookup_join
from tillscope.operators.sales import order_totals, with_amount
from tillscope.sources.catalog import (
    PIZZA_ORDER_DETAILS,
    PIZZA_ORDERS,
    PIZZA_TYPES,
    PIZZAS,
)
from tillscope.sources.outputs import publish
from tillscope.sources.tables import read_table, read_tables

MENU_TABLES = (PIZZA_ORDER_DETAILS, PIZZAS, PIZZA_TYPES, PIZZA_ORDERS)
LINE_COLUMNS = tuple(PIZZA_ORDER_DETAILS.columns)


def with_order_timestamps(orders: DataFrame) -> DataFrame:
    """Add `ordered_at` and `order_hour`, which are null unless the order's time is valid."""
    return orders.withColumns(
        {
            "ordered_at": timestamp_at_time("order_date", "order_time"),
            "order_hour": hour_of_day("order_time", from_text=True),
        }
    )


def join_prices(details: DataFrame, pizzas: DataFrame) -> DataFrame:
    """Convert order details to sales lines by joining each pizza's type, size and price."""
    lines = lookup_join(details, pizzas, "pizza_id", "left", spread_by=LINE_COLUMNS)
    return with_amount(lines.withColumn("unit_price", col("price")))


def join_recipes(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Add each line's `pizza_name` and `category`."""
    return lookup_join(lines, types, "pizza_type_id", "left", spread_by=LINE_COLUMNS)


def join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each line's order date and time, and copy the date to `sold_at`."""
    lines = lookup_join(
        lines, with_order_timestamps(orders), "order_id", "left", spread_by=LINE_COLUMNS
    )
    return lines.withColumn("sold_at", col("order_date"))


def join_order_lines(
    details: DataFrame, pizzas: DataFrame, types: DataFrame, orders: DataFrame
) -> DataFrame:
    """Join all four menu tables into sales lines.

    Only the orders join may shuffle, so it runs first while the rows are still narrow.
    """
    return join_recipes(join_prices(join_orders(details, orders), pizzas), types)


def join_order_totals(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Join totals to orders, producing one sales line per order for time-based metrics.

    The join is one-to-one regardless of how many lines an order has.
    """
    return totals.join(with_order_timestamps(orders), "order_id", "left").withColumns(
        {"sold_at": col("order_date"), "amount": col("spend").cast("double")}
    )


def read_priced_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read order lines joined with prices, for reports that need neither recipes nor orders."""
    return join_prices(*read_tables(spark, input_dir, PIZZA_ORDER_DETAILS, PIZZAS))


def read_lines_with_recipes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read order lines joined with prices and recipes."""
    details, pizzas, types = read_tables(
        spark, input_dir, PIZZA_ORDER_DETAILS, PIZZAS, PIZZA_TYPES
    )
    return join_recipes(join_prices(details, pizzas), types)


def read_order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read order totals as one sales line per order, excluding orders with no detail lines."""
    tables = PIZZA_ORDER_DETAILS, PIZZAS, PIZZA_ORDERS
    details, pizzas, orders = read_tables(spark, input_dir, *tables)
    return join_order_totals(order_totals(join_prices(details, pizzas)), orders)


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read order lines joined with prices, recipes and orders."""
    return join_order_lines(*read_tables(spark, input_dir, *MENU_TABLES))


@job
def menu_lines_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four menu exports into one order lines table and list orders with invalid times.

    The exports are also written as typed tables, so any menu report can use `output_dir` as input.
    """
    names = (table.name for table in MENU_TABLES)
    exports = dict(zip(names, read_tables(spark, input_dir, *MENU_TABLES)))
    with publish(spark, output_dir) as outputs:
        *other_tables, orders = outputs.write_all(**exports).values()
        written = outputs.write_all(
            menu_lines=_select_output_columns(join_order_lines(*other_tables, orders)),
            unreadable_times=with_order_timestamps(orders)
            .filter("order_hour IS NULL")
            .select(*orders.columns),
        )
    return written["menu_lines"]


@report
def menu_lines(
    spark: SparkSession,
    input_dir: str,
    category: str | None = None,
    weekday: str | None = None,
) -> DataFrame:
    """Return menu order lines with recipe, time and amount, filtered by category and weekday."""
    filtered = filter_equals(
        read_lines_with_recipes(spark, input_dir), "category", category
    )
    lines = join_orders(filtered, read_table(spark, input_dir, PIZZA_ORDERS))
    return _select_output_columns(filter_weekday(lines, "order_date", weekday))


@report
def order_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each menu order's timestamp, hour, month and weekday; invalid inputs yield nulls."""
    return with_order_timestamps(read_table(spark, input_dir, PIZZA_ORDERS)).select(
        "order_id",
        "ordered_at",
        "order_hour",
        month_bucket("order_date").alias("order_month"),
        month_bucket("order_date", as_text=True).alias("month_label"),
        weekday_name("order_date").alias("weekday_name"),
    )


def _select_output_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_id",
        "pizza_id",
        "quantity",
        "pizza_size",
        "price",
        "pizza_name",
        "category",
        "order_date",
        "ordered_at",
        "amount",
    )
