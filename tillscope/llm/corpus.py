"""Shared helpers for corpus operators: input columns, row keys and intermediate tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tillscope.errors import require_columns
from tillscope.sources import workspace
from tillscope.sources.tables import parquet_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, input_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(parquet_path(input_dir, table))


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    require_columns(docs.columns, ["doc_id", "text"], "The table of documents")
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a document key that handles null and duplicate ids. Keys sort by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `row_key` in `keys`."""
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    window = Window.partitionBy("row_key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduped = keyed_docs.withColumn("place", row_number().over(window)).filter(
        col("place") == 1
    )
    return deduped.join(keys, "row_key").select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the `doc_id` string hashes (CRC-32) to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def materialise(df: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet in the shared workspace, with shuffle file cleanup enabled.

    The shuffle files are never read again, and a corpus-sized shuffle would otherwise stay on the
    executors' disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return workspace.stage_as_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)
