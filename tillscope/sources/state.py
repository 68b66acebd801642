"""Merge-on-read Parquet tables, updated incrementally one batch at a time.

Each batch is an edition of the folder (see `editions`) and stores its upserted rows in
TABLE.changes.parquet. On compaction it also stores either TABLE.afterN.parquet, all changes after
the first N batches, or TABLE.parquet, a full snapshot; small tables are always written in full.
Batches commit atomically across tables, and an interrupted run leaves the previous state readable.
Concurrent writers to the same folder are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, spark_partition_id

from tillscope.errors import InputError
from tillscope.sources import editions, files
from tillscope.sources.outputs import Outputs
from tillscope.sources.tables import parquet_path

MAX_KEY_RANGES = 32

_SEQUENCE_COLUMN = "_sequence"


@dataclass(frozen=True)
class KeyedTable:
    """A state table with one row per key, and its merge rules for upserts.

    Columns in `add`, `least` and `greatest` merge by sum, min and max; others take the latest value.
    A row is deleted when its `drop_at_zero` column reaches 0. Batches write only changed rows, which
    are merged on read. Above `max_parts` parts, recent parts are compacted; an older part is included
    only once at least as much newer data exists. With `max_parts=1`, every batch rewrites the table.
    Tables used for batch lookups are written sorted by the `sorted_by` column.
    """

    name: str
    keys: tuple[str, ...]
    add: tuple[str, ...] = ()
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()
    drop_at_zero: str | None = None
    max_parts: int = 16
    sorted_by: str | None = None

    def in_stored_order(self, df: DataFrame) -> DataFrame:
        """Cluster rows by `sorted_by`, if set, so files and row groups cover narrow key ranges."""
        if self.sorted_by is None:
            return df
        sort_columns = dict.fromkeys([self.sorted_by, *self.keys])
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)

    def merge(self, versions_df: DataFrame) -> DataFrame:
        """Merge row versions into one row per key."""
        value_columns = [
            (name, dtype) for name, dtype in versions_df.dtypes if name not in self.keys
        ]
        return versions_df.groupBy(*self.keys).agg(
            *(
                self._merged_value(name).cast(dtype).alias(name)
                for name, dtype in value_columns
            )
        )

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Merge the complete version history and filter out deleted rows."""
        merged_df = self.merge(versions_df)
        return (
            merged_df.filter(col(self.drop_at_zero) != 0)
            if self.drop_at_zero
            else merged_df
        )

    def _merged_value(self, name: str) -> Column:
        for columns, aggregate in (
            (self.add, F.sum),
            (self.least, F.min),
            (self.greatest, F.max),
        ):
            if name in columns:
                return aggregate(name)
        return max_by(name, _SEQUENCE_COLUMN)


Upsert = Callable[[KeyedTable, DataFrame], DataFrame]


class _Part(NamedTuple):
    """Stored changes from consecutive batches; `after` is the number of preceding batches."""

    path: str
    after: int


@dataclass(frozen=True)
class StateStore:
    """The keyed tables of an incremental job and the log of batches applied to them."""

    spark: SparkSession
    folder: str

    def applied_batches(self) -> list[int]:
        """Return the IDs of the applied batches in commit order."""
        labels = map(
            editions.label_of, editions.list_published_editions(self.spark, self.folder)
        )
        return [int(label.removeprefix("batch")) for label in labels]

    def apply(self, batch_id: int, process_batch: Callable[[Upsert], object]) -> bool:
        """Apply a batch idempotently, returning False if it was already applied.

        `process_batch` receives an upsert function and must call it once per table, with one row per
        key. That function returns the written rows so that other changes can be derived from them.
        Until `process_batch` completes, all reads see the previous state of the tables.
        """
        applied_ids = self.applied_batches()
        if batch_id in applied_ids:
            return False
        with editions.new_edition(
            self.spark, self.folder, f"batch{batch_id}"
        ) as edition_path:
            process_batch(partial(self._upsert, edition_path, len(applied_ids)))
        return True

    def read(self, table: KeyedTable) -> DataFrame:
        """Read a snapshot as of the latest applied batch. Later batches do not affect it."""
        paths = [part.path for part in self._parts(table)]
        if not paths:
            raise InputError(
                f"No batch has been applied to {table.name} in {self.folder}"
            )
        df = self.spark.read.parquet(*paths)
        return (table.current(df) if len(paths) > 1 else df).drop(_SEQUENCE_COLUMN)

    def versions(
        self, table: KeyedTable, batch_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Return the unmerged row versions that match the batch on the join keys in `on`.

        The result has the batch's columns. If the table is sorted by a join key, the scan skips data
        outside the batch's ranges for that key, so a small batch reads little of a long history.
        Spark also broadcasts a small batch, which avoids shuffling the stored rows.
        """
        paths = [part.path for part in self._parts(table)]
        if not paths:
            return batch_df.limit(0)
        stored_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(*paths)
        if table.sorted_by in on:
            stored_df = stored_df.filter(_build_range_filter(batch_df, table.sorted_by))
        return stored_df.join(batch_df.select(*on), list(on), "left_semi")

    def _upsert(
        self, edition_path: str, sequence: int, table: KeyedTable, df: DataFrame
    ) -> DataFrame:
        outputs = Outputs(df.sparkSession, edition_path)
        parts = self._parts(table)
        df = df.withColumn(_SEQUENCE_COLUMN, lit(sequence))
        if table.max_parts > 1:
            changes_name = f"{table.name}.changes"
            df = outputs.write(changes_name, table.in_stored_order(df))
            should_compact = len(parts) >= table.max_parts
            parts = (
                self._outgrown(parts, parquet_path(edition_path, changes_name))
                if should_compact
                else []
            )
        elif not parts:
            outputs.write(table.name, df)
        if parts:
            _write_compacted(outputs, table, df, parts)
        return df.drop(_SEQUENCE_COLUMN)

    def _outgrown(self, parts: list[_Part], changes_path: str) -> list[_Part]:
        """Select parts to compact, back to the oldest one no larger than all newer data combined.

        Each remaining part is larger than all newer parts combined, which keeps the part count low.
        """
        newer_bytes = files.size(self.spark, changes_path)
        num_to_compact = 0
        for position, part in enumerate(parts, 1):
            part_bytes = files.size(self.spark, part.path)
            if part_bytes <= newer_bytes:
                num_to_compact = position
            newer_bytes += part_bytes
        return parts[:num_to_compact]

    def _parts(self, table: KeyedTable) -> list[_Part]:
        """List the table parts, newest first, that together cover every batch exactly once."""
        edition_names = editions.list_published_editions(self.spark, self.folder)
        parts = []
        while edition_names:
            parts.append(
                self._widest_part(table, edition_names[-1], len(edition_names) - 1)
            )
            del edition_names[parts[-1].after :]
        return parts

    def _widest_part(
        self, table: KeyedTable, edition_name: str, sequence: int
    ) -> _Part:
        edition_path = files.join_path(self.folder, edition_name)
        entries = {
            entry.removesuffix(".parquet")
            for entry in files.list_names(self.spark, edition_path)
        }
        if table.name in entries:
            return _Part(parquet_path(edition_path, table.name), 0)
        for entry in entries:
            compacted_match = re.fullmatch(
                rf"{re.escape(table.name)}\.after(\d+)", entry
            )
            if compacted_match and int(compacted_match[1]) < sequence:
                return _Part(parquet_path(edition_path, entry), int(compacted_match[1]))
            if compacted_match:
                raise InputError(
                    f"{table.name} cannot be read: batches before {edition_name} are missing"
                )
        if f"{table.name}.changes" not in entries:
            raise InputError(
                f"{table.name} cannot be read: its part in {edition_path} is missing"
            )
        return _Part(parquet_path(edition_path, f"{table.name}.changes"), sequence)


def _write_compacted(
    outputs: Outputs, table: KeyedTable, df: DataFrame, parts: list[_Part]
) -> None:
    """Compact new rows and recent parts into one part. Deletes apply only in a full compaction."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(
        *(part.path for part in parts)
    )
    versions_df = df.unionByName(stored_df)
    if start_sequence := parts[-1].after:
        outputs.write(
            f"{table.name}.after{start_sequence}",
            table.in_stored_order(table.merge(versions_df)),
        )
    else:
        outputs.write(table.name, table.in_stored_order(table.current(versions_df)))


def _build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown filter covering all batch values in up to `MAX_KEY_RANGES` ranges."""
    keys_df = (
        batch_df.select(column).distinct().repartitionByRange(MAX_KEY_RANGES, column)
    )
    bounds_df = keys_df.groupBy(spark_partition_id()).agg(F.min(column), F.max(column))
    predicates = (
        col(column).between(low, high) for _, low, high in bounds_df.collect()
    )
    return reduce(or_, predicates, lit(False))
