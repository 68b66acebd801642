"""Data profiling: column statistics, distinct values for filters, and feature defaults."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tillscope.functions.columns import as_column
from tillscope.operators.distributions import quantiles
from tillscope.operators.ranking import top_n

UNKNOWN = "Unknown"


def stack_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to long format, with the column name in `feature` and its `value`."""
    if not columns:
        placeholders = [
            lit("").alias("feature"),
            lit(None).cast(value_type).alias("value"),
        ]
        return df.select(*keep, *placeholders).limit(0)
    values = [as_column(name).cast(value_type).alias(name) for name in columns]
    return df.unpivot(list(keep), values, "feature", "value")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first n rows in ascending order, nulls last, with their rank in `place`."""
    return top_n(df, [asc_nulls_last(name) for name in order_by], n)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each column as (`feature`, `value`) rows."""
    return (
        stack_columns(df, columns, "string").filter(col("value").isNotNull()).distinct()
    )


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the column's `earliest` and `latest` values."""
    return df.agg(F.min(column).alias("earliest"), F.max(column).alias("latest"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(as_column(name)).alias("non_null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))


def feature_defaults(
    df: DataFrame, features: Sequence[str], order_by: str
) -> DataFrame:
    """Compute a default value for each feature based on its data type.

    Numeric features get their exact median in `default_number`. String features get their first
    non-null value by `order_by` (or 'Unknown') in `default_text`, and their distinct count in
    `option_count`. Dates and timestamps are treated as strings but default to the earliest value.
    """
    numeric = [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]
    categorical = [name for name in features if name not in numeric]
    defaults = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(features))).alias("feature"),
        lit(None).cast("double").alias("default_number"),
        lit(None).cast("string").alias("default_text"),
        lit(0).cast("bigint").alias("option_count"),
    )
    if numeric:
        values = stack_columns(df, numeric, "double")
        medians = quantiles(values, "value", {"default_number": 0.5}, by="feature")
        defaults = defaults.unionByName(medians, allowMissingColumns=True)
    if categorical:
        defaults = defaults.unionByName(
            _category_stats(df, categorical, order_by), allowMissingColumns=True
        )
    is_categorical = col("feature").isin(categorical)
    default_text = coalesce(F.max("default_text"), lit(UNKNOWN))
    return defaults.groupBy("feature").agg(
        F.max("default_number").alias("default_number"),
        when(is_categorical, default_text).alias("default_text"),
        when(is_categorical, F.max("option_count")).alias("option_count"),
    )


def _category_stats(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    first_value = when(
        col("feature").isin(string_columns), min_by("value", "first_seen")
    )
    return (
        stack_columns(df, columns, "string", keep=[order_by])
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.min(order_by).alias("first_seen"))
        .groupBy("feature")
        .agg(
            first_value.otherwise(F.min("value")).alias("default_text"),
            count("*").alias("option_count"),
        )
    )
