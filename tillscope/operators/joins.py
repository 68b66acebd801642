"""Broadcast and salted joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillscope.functions.columns import as_column
from tillscope.sources.workspace import checkpointed, stage_as_parquet

JoinType = Literal["inner", "left", "left_semi"]

MAX_SALTED_KEYS = 10_000
KEY_SAMPLE_FRACTION = 0.02


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join facts to a dimension with one or a few rows per key. Null keys never match.

    The dimension is broadcast if it fits within the session's broadcast threshold. Otherwise, both
    sides are shuffled and skewed keys are salted. `spread_by` names a few columns that distinguish
    fact rows sharing a key. It defaults to all columns, which prevents column pruning.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, how, spread_by or facts.columns)


def prune_dimension(batch: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Filter a dimension to the batch's join keys if it is too large to broadcast.

    A small batch's keys are broadcast instead, so the dimension is scanned but not shuffled.
    """
    if fits_broadcast(dimension):
        return dimension
    return stage_as_parquet(
        dimension.join(stage_as_parquet(batch.select(key).distinct()), key, "left_semi")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return df.sparkSession._jconf.numShufflePartitions()


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join that spreads fact rows with skewed or null keys across all partitions.

    Only dimension rows with skewed keys are replicated. A skewed fact row's salt is a hash of its
    `spread_by` columns. This is deterministic, so predicate pushdown still works and task retries
    give the same result. The salt is used directly as the partition ID, because hashing it again
    would put several salts in some partitions and leave others empty.
    """
    partitions = get_shuffle_partitions(facts)
    is_skewed = col(key).isin(
        find_skewed_keys(facts, key, min(4 * partitions, MAX_SALTED_KEYS))
    )
    # Both sides must hash the join key as the same type; a union resolves their common type.
    key_type = facts.select(key).union(dimension.select(key)).schema[key].dataType
    key_salt = pmod(F.hash(col(key).cast(key_type)), lit(partitions))
    row_salt = pmod(xxhash64(*map(as_column, spread_by)), lit(partitions)).cast("int")
    salt = when(col(key).isNull() | is_skewed, row_salt).otherwise(key_salt)
    salts = when(is_skewed, sequence(lit(0), lit(partitions - 1))).otherwise(
        array(key_salt)
    )
    salted_facts = facts.withColumn("_salt", salt).repartitionById(partitions, "_salt")
    salted_dim = dimension.withColumn("_salt", explode(salts)).repartitionById(
        partitions, "_salt"
    )
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")


def find_skewed_keys(facts: DataFrame, key: str, most: int) -> list[object]:
    """Return the keys holding at least 1/`most` of the rows, so no more than `most` keys.

    Frequencies are estimated from a sample, which affects a join's balance but never its result.
    """
    sample = (
        facts.select(key)
        .filter(col(key).isNotNull())
        .sample(KEY_SAMPLE_FRACTION, seed=0)
    )
    key_counts = checkpointed(sample.groupBy(key).agg(count("*").alias("_rows")))
    skewed_keys = key_counts.filter(
        col("_rows") * most >= key_counts.agg(F.sum("_rows")).scalar()
    )
    return [row[key] for row in skewed_keys.collect()]


def with_summary(df: DataFrame, summary: DataFrame, by: str | None = None) -> DataFrame:
    """Add summary columns to each row, joined on `by` or taken from a single-row global summary."""
    if by is not None:
        return lookup_join(df, stage_as_parquet(summary), by)
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )
