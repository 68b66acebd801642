"""Market-basket analysis. A basket is the set of distinct products on one order."""

import math
from fractions import Fraction
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count,
    explode,
    size,
    sort_array,
    when,
)

from tillscope.operators.filters import drop_missing
from tillscope.operators.joins import lookup_join, get_shuffle_partitions
from tillscope.parallel import run_concurrently
from tillscope.sources.workspace import cached, checkpointed, stage_as_parquet


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Select `order_id` and `product` from lines where both are present, keeping duplicates."""
    return drop_missing(lines, ["order_id", "product"]).select("order_id", "product")


def mine_frequent_itemsets(lines: DataFrame, min_support: float) -> DataFrame:
    """Find itemsets of any size with support of at least `min_support`, using MLlib's FP-growth.

    Returns `items` (sorted), `basket_count` and `support` (the fraction of all baskets).
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    items = get_basket_items(lines)
    line_counts = items.groupBy("product").agg(count("*").alias("lines"))
    actions = [
        items.select("order_id").distinct().count,
        partial(checkpointed, line_counts),
    ]
    n_baskets, line_counts = run_concurrently(items.sparkSession, actions)
    min_count = max(math.ceil(Fraction(str(min_support)) * n_baskets), 1)
    # Products on fewer than min_count lines cannot be in a frequent itemset. Pruning them caps the
    # basket size at (average lines per basket) / min_support, regardless of order size.
    candidate_products = stage_as_parquet(line_counts.filter(col("lines") >= min_count))
    baskets = (
        lookup_join(
            items, candidate_products, "product", "left", spread_by=["order_id"]
        )
        .groupBy("order_id")
        .agg(collect_set(when(col("lines").isNotNull(), col("product"))).alias("items"))
    )
    # MLlib uses ceil(support * n_baskets); subtract 0.5 so floating-point error cannot change it.
    support = (min_count - 0.5) / max(n_baskets, 1)
    with cached(baskets.select("items")) as baskets:
        model = FPGrowth(
            minSupport=support, numPartitions=get_shuffle_partitions(items)
        ).fit(baskets)
        itemsets = model.freqItemsets.select(sort_array("items"), "freq")
        itemsets = stage_as_parquet(itemsets.toDF("items", "basket_count"))
    return itemsets.withColumn("support", col("basket_count") / n_baskets)


def derive_association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive rules with a frequent itemset as `antecedent` and one other product as `consequent`.

    `confidence` is the fraction of baskets containing the antecedent that also contain the
    consequent. `lift` is the confidence divided by the consequent's support.
    """
    antecedents = itemsets.select(
        col("items").alias("antecedent"), col("basket_count").alias("antecedent_count")
    )
    consequents = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("consequent"), col("support").alias("consequent_support")
    )
    confidence = col("basket_count") / col("antecedent_count")
    return (
        itemsets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .join(antecedents, "antecedent")
        .filter(confidence >= min_confidence)
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "basket_count",
            "support",
            confidence.alias("confidence"),
            (confidence / col("consequent_support")).alias("lift"),
        )
    )
