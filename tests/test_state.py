"""Tests for state tables that are updated incrementally, one batch at a time."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.helpers import get_records_read_per_stage, rows
from tillscope.errors import InputError
from tillscope.sources.state import KeyedTable, StateStore

SCHEMA = "key string, units bigint, low int, high int, note string"


def totals(max_parts: int = 16) -> KeyedTable:
    return KeyedTable(
        "totals",
        keys=("key",),
        add=("units",),
        least=("low",),
        greatest=("high",),
        drop_at_zero="units",
        max_parts=max_parts,
    )


def upsert(state: StateStore, batch_id: int, changes: dict) -> None:
    state.apply(
        batch_id, lambda write: [write(table, df) for table, df in changes.items()]
    )


@pytest.fixture
def state(spark, tmp_path) -> StateStore:
    return StateStore(spark, str(tmp_path))


@pytest.mark.parametrize("max_parts", [1, 2, 16])
def test_rows_merge_by_key_regardless_of_compaction_frequency(state, frame, max_parts):
    table = totals(max_parts)
    batches = [
        [("a", 1, 5, 5, "old"), ("b", 2, 1, 1, "kept"), ("c", 4, 1, 1, "gone")],
        [("a", 2, 3, 4, "newer"), ("c", -4, 1, 1, "gone")],
        [],
        [("a", 1, None, 9, None), ("d", 1, 0, 0, "new")],
    ]
    for batch_id, batch in enumerate(batches):
        upsert(state, batch_id, {table: frame(batch, SCHEMA)})
    assert rows(state.read(table)) == [
        ("a", 4, 3, 9, None),
        ("b", 2, 1, 1, "kept"),
        ("d", 1, 0, 0, "new"),
    ]


def make_initial_state(spark, num_keys: int):
    return spark.range(num_keys).selectExpr(
        "string(id) key", "1L units", "5 low", "5 high", "'old' note"
    )


def test_small_batches_are_compacted_without_scanning_base_table(spark, state, frame):
    table = totals(max_parts=3)
    upsert(state, 0, {table: make_initial_state(spark, 50_000)})

    def apply_small_batches() -> None:
        # The unit deltas for key 7 sum to zero; compaction must still preserve its other columns.
        for batch_id in range(1, 9):
            changes = [
                ("7", batch_id % 3 - 1, batch_id, batch_id, f"{batch_id}"),
                ("new", 1, 0, 0, "x"),
            ]
            upsert(state, batch_id, {table: frame(changes, SCHEMA)})

    assert sum(get_records_read_per_stage(spark, apply_small_batches)) < 100
    upsert(state, 9, {table: frame([("8", -1, 0, 0, "gone")], SCHEMA)})
    state_df = state.read(table)
    assert len({path.rsplit("/", 1)[0] for path in state_df.inputFiles()}) <= 4
    assert state_df.count() == 50_000
    assert rows(state_df.filter("note != 'old'")) == [
        ("7", 2, 1, 8, "8"),
        ("new", 8, 0, 0, "x"),
    ]


def test_full_compaction_runs_once_deltas_reach_base_table_size(spark, state):
    table = totals(max_parts=2)
    for batch_id in range(3):
        upsert(state, batch_id, {table: make_initial_state(spark, 5_000)})
    state_df = state.read(table)
    assert all("/totals.parquet/" in path for path in state_df.inputFiles())
    assert rows(state_df.groupBy("units").count()) == [(3, 5_000)]


def test_apply_is_idempotent_and_accepts_out_of_order_batch_ids(state, frame):
    for batch_id in (7, 3, 7, 3):
        upsert(
            state, batch_id, {totals(): frame([("a", 1, 0, 0, f"{batch_id}")], SCHEMA)}
        )
    assert state.applied_batches() == [7, 3]
    assert rows(state.read(totals()), "units", "note") == [(2, "3")]


def test_failed_batch_commits_nothing_and_can_be_retried(state, frame):
    other_table = KeyedTable("other", keys=("key",))
    batch_df = frame([("a", 1, 0, 0, "x")], SCHEMA)
    upsert(state, 1, {totals(): batch_df, other_table: batch_df})
    with pytest.raises(PySparkException, match="lost"):
        failing_df = batch_df.withColumn("note", raise_error("lost").cast("string"))
        upsert(state, 2, {totals(): batch_df, other_table: failing_df})
    assert state.applied_batches() == [1]
    assert rows(state.read(totals()), "units") == [(1,)]
    upsert(state, 2, {totals(): batch_df, other_table: batch_df})
    assert rows(state.read(totals()), "units") == [(2,)]


def test_read_snapshot_is_isolated_from_later_batches(state, frame):
    table = totals(max_parts=1)
    batch_df = frame([("a", 1, 0, 0, "x")], SCHEMA)
    upsert(state, 1, {table: batch_df})
    snapshot_df = state.read(table)
    upsert(state, 2, {table: batch_df})
    assert rows(snapshot_df, "units") == [(1,)]


def test_missing_delta_raises_instead_of_undercounting(state, frame):
    batch_df = frame([("a", 1, 0, 0, "x")], SCHEMA)
    for batch_id, changes in enumerate([{totals(): batch_df}, {}]):
        upsert(state, batch_id, changes)
    with pytest.raises(InputError, match="batch1.* is missing"):
        state.read(totals())


def test_empty_store_has_no_versions_and_raises_on_read(state, frame):
    assert (
        state.versions(totals(), frame([("a", 1, 0, 0, "x")], SCHEMA), ["key"]).count()
        == 0
    )
    with pytest.raises(InputError, match="No batch has been applied"):
        state.read(totals())
