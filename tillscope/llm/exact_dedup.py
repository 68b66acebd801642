"""Exact deduplication, salted to avoid skew when one text dominates the corpus.

Duplicates are aggregated in three steps, each comparing both the digest and the full content:

1. each task partially aggregates its duplicates before the shuffle;
2. groups with the same salt are merged, so a frequent text is spread across all salts;
3. the best rows, at most one per salt and text, are reduced to a single canonical row.

Member lists stay grouped by salt, and the result is joined back to them. At most `TASKS_PER_SALT`
tasks share a salt, so member lists do not grow with the corpus.
Only built-in Spark functions are used.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    length,
    lit,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from tillscope.llm import corpus
from tillscope.operators.joins import get_shuffle_partitions

WHITE_SPACE = " \t\n\x0b\x0c\r"
TASKS_PER_SALT = 8


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a string's UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def get_task_salt(partition_id: Column, num_salts: int) -> Column:
    """Assign salts round-robin, moving to `num_salts` new ones after `TASKS_PER_SALT` rounds."""
    return partition_id % num_salts + num_salts * floor(
        partition_id / (num_salts * TASKS_PER_SALT)
    ).cast("int")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `row_key` for each row.

    Rows are duplicates if their normalised texts are identical; a digest collision is not enough.
    The row with the longest original text is kept, with ties broken by smallest id, nulls last.
    Exactly one row per group is marked `kept`, even if that row is repeated. Null, empty and
    whitespace-only texts are duplicates of each other.
    """
    normalised_docs = corpus.texts(docs).select(
        normalise(col("text")).alias("content"),
        struct((-length("text")).alias("rank"), corpus.row_key().alias("key")).alias(
            "member"
        ),
        # Use one salt per task so that each task shuffles each distinct text only once.
        get_task_salt(spark_partition_id(), get_shuffle_partitions(docs)).alias("salt"),
    )
    salted_groups = (
        normalised_docs.groupBy(
            digest(col("content")).alias("digest"), "salt", "content"
        )
        .agg(collect_list("member").alias("members"))
        .withColumn("members", sort_array("members"))
        .withColumn(
            "winner", struct(col("members")[0].alias("member"), "salt", "digest")
        )
    )
    content_window = Window.partitionBy("digest", "content")
    group_stats = salted_groups.select(
        "winner",
        F.min("winner").over(content_window).alias("overall"),
        F.sum(size("members")).over(content_window).alias("group_size"),
    )
    return (
        salted_groups.select("winner", "members")
        .join(group_stats, "winner")
        .select(
            "winner",
            "overall",
            "group_size",
            posexplode("members").alias("place", "member"),
        )
        .select(
            "member.key.doc_id",
            col("overall.member.key.doc_id").alias("keep_id"),
            "group_size",
            ((col("winner") == col("overall")) & (col("place") == 0)).alias("kept"),
            "winner.digest",
            col("member.key").alias("row_key"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping the canonical row of each group with all its columns."""
    canonical_keys = find_exact_duplicates(docs).filter("kept").select("row_key")
    return corpus.filter_by_row_keys(docs, corpus.materialise(canonical_keys))
