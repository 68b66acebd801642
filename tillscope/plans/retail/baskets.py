"""Retail market basket analysis. Includes guest invoices; excludes returns and zero-price lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tillscope.commands import report
from tillscope.operators.baskets import derive_association_rules, mine_frequent_itemsets
from tillscope.operators.cooccurrence import find_top_cooccurrences
from tillscope.operators.filters import filter_positive_sales
from tillscope.plans.retail.lines import read_all_lines


@report
def retail_association_rules(
    spark: SparkSession,
    input_dir: str,
    min_support: float = 0.02,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return association rules between retail products, with support, confidence and lift."""
    itemsets = mine_frequent_itemsets(
        filter_positive_sales(read_all_lines(spark, input_dir)), min_support
    )
    rules = derive_association_rules(itemsets, min_confidence)
    return rules.withColumn("antecedent", array_join("antecedent", " | "))


@report
def retail_bought_together(
    spark: SparkSession, input_dir: str, partners: int = 5
) -> DataFrame:
    """Return each retail product's top co-occurring products by invoice, for cross-selling."""
    top_pairs = find_top_cooccurrences(
        filter_positive_sales(read_all_lines(spark, input_dir)), partners
    )
    return top_pairs.withColumnRenamed("product", "description")
