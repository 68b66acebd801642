"""Storage for intermediate results that must survive executor failures.

Results are written to the shared folder configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import SetupError
from tillscope.sources import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise SetupError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillscope-"))
    return configured_dir or sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the checkpoint folder that is deleted on application exit."""
    path = files.join_path(
        get_checkpoint_folder(spark), f"tillscope-{purpose}-{uuid.uuid4().hex}"
    )
    files.make_temporary_folder(spark, path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in a plan that reads it several times."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize like `checkpointed`, but as Parquet so join planning uses the actual size."""
    path = files.join_path(make_scratch_folder(df.sparkSession, "stage"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
