"""Scalable top-N rankings, shares of total, and running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, zeroifnull

from tillscope.functions.columns import ColumnOrName
from tillscope.functions.money import ratio
from tillscope.sources.workspace import checkpointed


def top_n(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top n rows, overall or per group, with a 1-based rank in `place`.

    In both cases the limit is applied within each partition before the shuffle.
    """
    candidates = df if by else df.orderBy(*order).limit(n)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.select(rank.alias("place"), "*").filter(col("place") <= n)


def with_share(
    df: DataFrame, value: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of a column's total. Intended for small, aggregated inputs."""
    return df.withColumn(name, ratio(value, F.sum(value).over(Window.partitionBy(*by))))


def with_running_total(
    df: DataFrame,
    amount: ColumnOrName,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `total_before`, the sum over the preceding rows in the group, and `group_total`.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    about evenly, each partition is summed independently, and only the partition totals are
    combined. The sort key must be unique within a group, and grouping columns must not be null.
    """
    # Checkpoint to fix the range boundaries, which must match in both uses below.
    partitioned = checkpointed(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    range_totals = partitioned.groupBy(*by, "_range").agg(F.sum(amount).alias("_total"))
    offsets = range_totals.select(
        *by,
        "_range",
        (F.sum("_total").over(group_window.orderBy("_range")) - col("_total")).alias(
            "_offset"
        ),
        F.sum("_total").over(group_window).alias("group_total"),
    )
    preceding_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total_before = col("_offset") + zeroifnull(F.sum(amount).over(preceding_window))
    # Keep one range per partition; hash partitioning would put several in the same one.
    partitions = max(partitioned.rdd.getNumPartitions(), 1)
    return (
        partitioned.repartitionById(partitions, "_range")
        .join(offsets.repartitionById(partitions, "_range"), [*by, "_range"])
        .withColumn("total_before", total_before)
        .select(*df.columns, "total_before", "group_total")
    )


def with_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add sequential row numbers, overall or per group, without a single-partition sort."""
    numbered = with_running_total(df, lit(1), order, by)
    return numbered.select(*df.columns, (col("total_before") + start).alias(name))
