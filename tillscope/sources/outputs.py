"""Job output tables. A rerun replaces all of them atomically (see `editions`)."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import naming_unreadable_files
from tillscope.parallel import run_concurrently
from tillscope.sources import editions
from tillscope.sources.tables import find_parquet, parquet_path
from tillscope.sources.workspace import make_scratch_folder

Result = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Outputs:
    """The output folder of one run, with each table stored as NAME.parquet."""

    spark: SparkSession
    folder: str

    def write(
        self, name: str, result: Result, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        df = result if isinstance(result, DataFrame) else result()
        path = parquet_path(self.folder, name)
        if partition_by:
            # Rebalance to limit files per partition while splitting large partitions across tasks.
            df = df.hint("rebalance", partition_by)
        df.write.parquet(path, partitionBy=partition_by)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        if partition_by and not stored_df.inputFiles():
            # An empty partitioned write produces no data files, so add one to preserve the schema.
            df.limit(0).write.mode("append").parquet(path)
        return stored_df

    def write_all(self, **results: Result) -> dict[str, DataFrame]:
        """Write independent tables concurrently.

        Pass a callable when building a DataFrame triggers Spark jobs, such as a model fit,
        so that those jobs overlap with the other writes.
        """
        write_tasks = (
            partial(self.write, name, result) for name, result in results.items()
        )
        return dict(zip(results, run_concurrently(self.spark, write_tasks)))

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        return self.spark.read.parquet(parquet_path(self.folder, name))


@contextmanager
def publish(spark: SparkSession, folder: str | None) -> Iterator[Outputs]:
    """Yield a writer whose tables replace the previous outputs if the block succeeds.

    If no folder is given, a scratch folder is used, for callers that only need the main result.
    """
    folder = folder or make_scratch_folder(spark, "outputs")
    with editions.new_edition(spark, folder) as path, naming_unreadable_files():
        yield Outputs(spark, path)


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an output table from a job's latest successful run."""
    return spark.read.parquet(find_parquet(spark, folder, name))
