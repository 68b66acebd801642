"""Order size, spend and market basket reports for menu orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tillscope.commands import report
from tillscope.operators import sales
from tillscope.operators.baskets import derive_association_rules, mine_frequent_itemsets
from tillscope.operators.distributions import histogram
from tillscope.operators.scaling import Scaler
from tillscope.operators.segments import fit_segments
from tillscope.plans.menu.lines import read_priced_lines
from tillscope.sources.catalog import PIZZA_ORDER_DETAILS
from tillscope.sources.tables import read_table
from tillscope.sources.workspace import checkpointed


def size_histogram(orders: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of `units` per order."""
    return histogram(orders, "units", bins, count_name="order_count")


def spend_segments(orders: DataFrame, k: int = 3) -> DataFrame:
    """Cluster orders on unscaled `spend` only. The input is scanned multiple times."""
    spend = orders.select("order_id", "spend")
    fits = fit_segments(
        spend, "order_id", Scaler.identity(["spend"]), [k], rank_by="spend"
    )
    return fits.models[k].assign(spend, "cluster")


@report
def order_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the total units in each menu order."""
    return sales.order_sizes(read_table(spark, input_dir, PIZZA_ORDER_DETAILS))


@report
def order_size_histogram(
    spark: SparkSession, input_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of units per menu order."""
    return size_histogram(order_sizes(spark, input_dir), bins)


@report
def price_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute units, spend and mean line price per menu order, for plotting spend against price."""
    return sales.order_totals(read_priced_lines(spark, input_dir))


@report
def menu_size_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute units sold and share of total units for each pizza size."""
    return sales.unit_mix(read_priced_lines(spark, input_dir), "pizza_size")


@report
def order_spend_segments(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """Cluster menu orders by spend, numbering clusters from 0 in ascending order of spend."""
    orders = sales.order_totals(read_priced_lines(spark, input_dir)).select(
        "order_id", "spend"
    )
    return spend_segments(checkpointed(orders), k)


@report
def menu_frequent_itemsets(
    spark: SparkSession, input_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Mine frequent itemsets of recipes ordered together, ignoring pizza size."""
    return _mine_recipe_itemsets(spark, input_dir, min_support).select(
        array_join("items", ",").alias("itemset"),
        size("items").alias("item_count"),
        "basket_count",
        "support",
    )


@report
def menu_association_rules(
    spark: SparkSession,
    input_dir: str,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Derive association rules between recipes, with support, confidence and lift."""
    rules = derive_association_rules(
        _mine_recipe_itemsets(spark, input_dir, min_support), min_confidence
    )
    return rules.withColumn("antecedent", array_join("antecedent", ","))


def _mine_recipe_itemsets(
    spark: SparkSession, input_dir: str, min_support: float
) -> DataFrame:
    lines = read_priced_lines(spark, input_dir).filter(col("quantity") > 0)
    return mine_frequent_itemsets(
        lines.withColumn("product", col("pizza_type_id")), min_support
    )
