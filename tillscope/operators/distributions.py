"""Exact histogram, quantile and box plot statistics.

Histograms shuffle only per-bin counts. Quantiles pre-aggregate to value counts, so a heavily
skewed value is reduced to one row before sorting. Null values and null group keys are
excluded.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillscope.operators.filters import drop_missing
from tillscope.operators.joins import with_summary
from tillscope.operators.ranking import with_running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tolerance for floating-point rounding, which can push a value on a bin edge just below it.
_BIN_EDGE_TOLERANCE = 1e-11


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 30,
    by: str | None = None,
    shared_edges: bool = True,
    count_name: str = "row_count",
) -> DataFrame:
    """Count values in `bins` equal-width bins between the column's minimum and maximum.

    Returns `bin` (1-based), `lower_edge`, `upper_edge` and the count, including empty bins. Bins
    include their lower edge; the last also includes its upper edge. A constant column falls in bin
    1, and empty input returns no rows. With `by`, every group gets all bins, using shared or
    per-group edges. The column is scanned twice, once for its bounds and once for the counts.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    group_cols = [by] if by else []
    bounds_key = None if shared_edges else by
    values_df = drop_missing(df, [*group_cols, column]).select(
        *group_cols, col(column).alias("value")
    )
    bounds_df = values_df.groupBy(*([bounds_key] if bounds_key else [])).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    is_exact = dict(values_df.dtypes)["value"] not in ("float", "double")
    bin_counts_df = (
        with_summary(values_df, bounds_df, bounds_key)
        .groupBy(*group_cols, "low", "high", _bin_number(bins, is_exact).alias("bin"))
        .agg(count("*").alias("rows"))
        .groupBy(*group_cols, "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "rows"))).alias("rows_by_bin"))
    )
    bin_number = col("bin")
    return bin_counts_df.withColumn("bin", explode(sequence(lit(1), lit(bins)))).select(
        *group_cols,
        bin_number,
        _bin_edge(bin_number - 1, bins).alias("lower_edge"),
        _bin_edge(bin_number, bins).alias("upper_edge"),
        zeroifnull(try_element_at("rows_by_bin", bin_number)).alias(count_name),
    )


def quantiles(
    df: DataFrame, column: str, levels: Mapping[str, float], by: str | None = None
) -> DataFrame:
    """Compute exact quantiles, interpolated at 0-based position (n - 1) * level in sorted order.

    `levels` maps output column names to quantile levels. Unlike Spark's `percentile`, this avoids
    collecting each group's values in a single task.
    """
    return _quantiles_from_counts(_cumulative_value_counts(df, column, by), levels, by)


def box_stats(
    df: DataFrame, column: str, by: str | None = None, count_name: str = "row_count"
) -> DataFrame:
    """Compute the count, quartiles, whiskers and `outlier_count` (always one row without `by`).

    The whiskers are the most extreme values within 1.5 * IQR of the quartiles, inclusive.
    """
    group_cols = [by] if by else []
    cumulative_df = _cumulative_value_counts(df, column, by)
    with_quartiles_df = with_summary(
        cumulative_df.select(*group_cols, "value", "rows"),
        _quantiles_from_counts(cumulative_df, QUARTILES, by),
        by,
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    # Multiply both sides by 2 to keep the IQR fences exact for decimal values.
    within_fences = (2 * value).between(2 * q1 - 3 * (q3 - q1), 2 * q3 + 3 * (q3 - q1))
    return with_quartiles_df.groupBy(*group_cols).agg(
        zeroifnull(F.sum("rows")).alias(count_name),
        *(F.max(name).cast("double").alias(name) for name in QUARTILES),
        F.min(when(within_fences, value)).cast("double").alias("lower_whisker"),
        F.max(when(within_fences, value)).cast("double").alias("upper_whisker"),
        zeroifnull(F.sum(when(~within_fences, col("rows")))).alias("outlier_count"),
    )


def value_counts(df: DataFrame, column: str, by: str | None = None) -> DataFrame:
    """Count the `rows` for each distinct `value` of a column, optionally per group."""
    group_cols = [by] if by else []
    non_null_df = drop_missing(df, [*group_cols, column])
    return non_null_df.groupBy(*group_cols, col(column).alias("value")).agg(
        count("*").alias("rows")
    )


def _bin_number(bins: int, is_exact: bool) -> Column:
    if is_exact:
        bin_index = expr(f"((value - low) * {bins}BD) div (high - low)")
    else:
        value_range = col("high") - col("low")
        bin_index = floor(
            (col("value") - col("low")) * bins / value_range + _BIN_EDGE_TOLERANCE
        )
    has_nonzero_range = col("high") > col("low")
    return (
        when(has_nonzero_range, least(bin_index + 1, lit(bins)))
        .otherwise(1)
        .cast("int")
    )


def _bin_edge(edge_index: Column, bins: int) -> Column:
    low, high = col("low"), col("high")
    edge = low.cast("double") + (high - low).cast("double") * edge_index / bins
    return when(edge_index == bins, high.cast("double")).otherwise(edge)


def _cumulative_value_counts(df: DataFrame, column: str, by: str | None) -> DataFrame:
    return with_running_total(
        value_counts(df, column, by), "rows", ["value"], [by] if by else []
    )


def _quantiles_from_counts(
    cumulative_df: DataFrame, levels: Mapping[str, float], by: str | None
) -> DataFrame:
    def interpolate_quantile(level: float) -> Column:
        # Scale positions to integers to keep the per-row arithmetic cheap and exact.
        exact_level = Decimal(str(level))
        numerator, denominator = exact_level.as_integer_ratio()
        scaled_offset = (
            col("total_before") * denominator - (col("group_total") - 1) * numerator
        )
        lower = F.max(when(scaled_offset <= 0, col("value")))
        upper = F.max(when(scaled_offset < denominator, col("value")))
        return lower + (upper - lower) * (
            (F.max("group_total") - 1) * lit(exact_level) % 1
        )

    return cumulative_df.groupBy(*([by] if by else [])).agg(
        *(interpolate_quantile(level).alias(name) for name, level in levels.items())
    )
