"""Profile the input fact tables before analysis."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.commands import report
from tillscope.operators.profiling import column_profile
from tillscope.parallel import run_concurrently
from tillscope.sources.delimited import union_batches
from tillscope.sources.tables import find_parquet

FACT_TABLES = (
    "retail_lines",
    "internet_sales",
    "pizza_order_details",
    "churn_features",
)


@report
def input_column_profile(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = FACT_TABLES
) -> DataFrame:
    """Return the stored data type and non-null count of every column in the Parquet tables."""

    def profile(name: str) -> DataFrame:
        table = spark.read.parquet(find_parquet(spark, input_dir, name))
        return column_profile(table).select(lit(name).alias("table_name"), "*")

    return union_batches(
        *run_concurrently(spark, (partial(profile, name) for name in tables))
    )
