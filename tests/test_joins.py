"""Tests for broadcast and salted lookup joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.helpers import physical_plan, rows
from tillscope.operators import joins


@pytest.fixture(scope="module")
def facts(spark):
    """Single-partition fact table: 1/3 hot key, 1/6 null keys, and some unmatched keys."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 600)
    return spark.range(24_000, numPartitions=1).select(key.alias("key"), "id")


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(as_if_large, facts, dimension, how):
    salted = joins.lookup_join(facts, dimension, "key", how)
    assert rows(salted) == rows(facts.join(dimension, "key", how))


def test_salting_reduces_partition_skew(as_if_large, facts, dimension):
    def get_max_partition_share(joined) -> float:
        partition_sizes = rows(joined.groupBy(spark_partition_id()).count(), "count")
        return max(partition_sizes)[0] / 24_000

    assert get_max_partition_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert (
        get_max_partition_share(
            joins.lookup_join(facts, dimension, "key", "left", ["id"])
        )
        < 1 / 6
    )


def test_salted_join_partitioning_is_deterministic(as_if_large, facts, dimension):
    joined = joins.lookup_join(facts, dimension, "key", "left")
    first_run, second_run = (
        rows(joined.select("key", spark_partition_id())) for _ in range(2)
    )
    assert first_run == second_run


def test_salted_join_matches_int_and_bigint_keys(as_if_large, facts, dimension):
    int_keys = facts.select(col("key").cast("int"))
    assert (
        joins.lookup_join(int_keys, dimension, "key").count()
        == facts.join(dimension, "key").count()
    )


def test_find_skewed_keys_returns_only_hot_keys(facts):
    assert joins.find_skewed_keys(facts, "key", most=20) == [7]


def test_dimension_is_broadcast_only_within_size_threshold(spark, facts, dimension):
    assert "BroadcastHashJoin" in physical_plan(
        joins.lookup_join(facts, dimension, "key")
    )
    large_dim = spark.range(10**12).withColumnRenamed("id", "key")
    assert not joins.fits_broadcast(large_dim)
    assert not joins.fits_broadcast(
        large_dim.join(large_dim, "key").join(large_dim, "key")
    )
    assert "Broadcast" not in physical_plan(
        joins.lookup_join(facts, large_dim, "key", "left")
    )


def test_salted_join_handles_empty_fact_table(as_if_large, facts, dimension):
    assert joins.lookup_join(facts.limit(0), dimension, "key").count() == 0


def test_with_summary_joins_aggregates_to_every_row(frame):
    df = frame([("a", 1), ("a", 3), ("b", 5)], "key string, value int")
    overall = joins.with_summary(df, df.agg(F.max("value").alias("top")))
    by_key = joins.with_summary(
        df, df.groupBy("key").agg(F.max("value").alias("top")), "key"
    )
    assert rows(overall, "value", "top") == [(1, 5), (3, 5), (5, 5)]
    assert rows(by_key, "value", "top") == [(1, 3), (3, 3), (5, 5)]
