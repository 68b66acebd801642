"""Shared streaming infrastructure: file sources, exactly-once sinks, checkpoints and triggers."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillscope.errors import InputError, StateError
from tillscope.functions.money import cast_decimals_to_double
from tillscope.sources import files
from tillscope.sources.state import KeyedTable, StateStore
from tillscope.sources.tables import Table, parquet_path

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamSettings:
    """Stream options. Without a trigger interval, the job processes available files and stops.

    Spark fixes the number of state partitions when a stream first starts and never coalesces them,
    so it can be configured independently of the session's shuffle partitions.
    """

    files_per_batch: int = 1000
    every_seconds: int | None = None
    state_partitions: int | None = None


CATCH_UP = StreamSettings()


@dataclass
class Stream:
    """Manage the queries of one streaming job, with checkpoints in its output directory.

    `view` builds the job's result from its stored state.
    """

    spark: SparkSession
    output_dir: str
    settings: StreamSettings
    view: Callable[[StateStore], DataFrame]
    queries: list[StreamingQuery] = field(default_factory=list)

    @property
    def state(self) -> StateStore:
        return StateStore(self.spark, self.output_dir)

    def read(self, input_dir: str, table: Table) -> DataFrame:
        """Read a table's Parquet files as a stream, using its declared schema."""
        path = parquet_path(input_dir, table.name)
        if not files.exists(self.spark, path):
            raise InputError(
                f"Table {table.name} is not in {input_dir}; looked for {path}"
            )
        if not files.is_folder(self.spark, path):
            # Spark treats a plain path as a directory, so a single file needs a glob pattern.
            path = parquet_path(input_dir, "{" + table.name + "}")
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.settings.files_per_batch
        )
        return reader.schema(table.schema).parquet(path)

    def append(self, df: DataFrame, name: str) -> None:
        """Append each row exactly once to the table `<name>.parquet`."""
        path = parquet_path(self.output_dir, name)
        self._start(name, df.writeStream.format("parquet").option("path", path))

    def upsert(
        self,
        df: DataFrame,
        table: KeyedTable,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        output_mode: str = "update",
    ) -> None:
        """Apply `transform` to each micro-batch and upsert the result into a table exactly once.

        By default rows are upserted as is, keeping the table in sync with a streaming aggregation.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > len(self.state.applied_batches()):
                raise StateError(
                    f"{self.output_dir} lacks batches that its checkpoint has passed"
                )
            if not self.state.apply(
                batch_id, lambda upsert: upsert(table, transform(batch_df))
            ):
                # A replayed batch is already committed, but must run for Spark to save its state.
                batch_df.write.format("noop").mode("append").save()

        writer = df.writeStream.outputMode(output_mode).foreachBatch(upsert_batch)
        self._start(table.name, writer)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries; a later run resumes from their checkpoints."""
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch, with decimals cast to double."""
        return cast_decimals_to_double(self.view(self.state))

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        if self.settings.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.settings.every_seconds} seconds"
            )
        checkpoint = files.join_path(self.output_dir, "_checkpoints", name)
        marker_dir = files.join_path(self.output_dir, "_writers", name)
        # A query copies the session config at startup, so the original can be restored right after.
        original = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, self.settings.state_partitions or original
        )
        try:
            is_restart = files.exists(self.spark, marker_dir)
            if is_restart and not files.exists(
                self.spark, self._marker(marker_dir, checkpoint)
            ):
                # A new checkpoint restarts batch IDs at 0, so new batches would look like replays.
                raise StateError(
                    f"{checkpoint} is not the checkpoint with which {name} was written. "
                    "Restore that one, or give the stream a new output folder."
                )
            self.queries.append(writer.start(checkpointLocation=checkpoint))
            if not is_restart:
                files.write_text(self.spark, self._marker(marker_dir, checkpoint), "")
        except Exception:
            self.stop()
            raise
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original)

    def _marker(self, marker_dir: str, checkpoint: str) -> str:
        """Return the path of the marker file named after the checkpoint's query ID."""
        metadata = files.join_path(checkpoint, "metadata")
        if not files.exists(self.spark, metadata):
            return files.join_path(marker_dir, "none")
        return files.join_path(
            marker_dir, json.loads(files.read_text(self.spark, metadata))["id"]
        )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears."""
    return sum_within_partitions(df, df.columns).dropDuplicates()


def sum_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key columns followed by partial sums of the other columns, without a shuffle.

    Streaming joins and deduplication have no map-side aggregation, so all rows for a hot key
    would otherwise be sent to one task.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            sums = groups.aggregate(
                [(name, "sum") for name in batch.schema.names[len(keys) :]]
            )
            yield from sums.rename_columns(batch.schema.names).to_batches()

    keys_first_df = df.select(*keys, *df.drop(*keys).columns)
    return keys_first_df.mapInArrow(sum_batches, keys_first_df.schema)
