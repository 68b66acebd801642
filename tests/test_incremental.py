"""Tests that incremental customer value and cohort tables match a full recompute."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, lit, pmod

from tests.helpers import get_records_read_per_stage, rows
from tillscope.operators.cohorts import cohort_cells, diff_cohort_cells
from tillscope.operators.customers import customer_value
from tillscope.operators.incremental import CohortTable, CustomerValueTable
from tillscope.plans.retail.cohorts import cohort_refresh
from tillscope.plans.retail.lines import read_all_lines
from tillscope.plans.shop import value
from tillscope.sources import files
from tillscope.sources.state import StateStore

LINES_SCHEMA = (
    "customer_id string, order_id string, sold_at timestamp_ntz, amount double"
)


@pytest.fixture
def state(spark, tmp_path) -> StateStore:
    return StateStore(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("stored_table", "from_scratch"),
    [(CustomerValueTable, customer_value), (CohortTable, cohort_cells)],
)
def test_out_of_order_interrupted_and_replayed_batches_match_full_recompute(
    spark, awkward_dir, state, monkeypatch, stored_table, from_scratch
):
    lines = read_all_lines(spark, awkward_dir)
    table = stored_table(state)

    def apply_batch(batch_id: int) -> None:
        batch_id_col = pmod(F.hash("product", "sold_at"), lit(3))
        table.apply(lines.filter(batch_id_col == batch_id), batch_id)

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    apply_batch(2)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", raise_interrupt)
        apply_batch(0)
    for batch_id in (0, 2, 1):
        apply_batch(batch_id)
    assert state.applied_batches() == [2, 0, 1]
    assert rows(table.read().drop("last_batch")) == rows(
        from_scratch(lines).drop("retention")
    )


def test_late_arriving_line_reassigns_customer_and_deletes_empty_cohort(frame, state):
    january, march, april = (datetime(2024, month, 1) for month in (1, 3, 4))
    table = CohortTable(state)
    table.apply(
        frame([("a", "1", march, 5.0), ("b", "2", april, 7.0)], LINES_SCHEMA), 1
    )
    before_df = table.read()
    table.apply(frame([("a", "0", january, 1.0)], LINES_SCHEMA), 2)
    assert rows(diff_cohort_cells(before_df, table.read())) == [
        (january.date(), 0, 0, 1, 0, 1, "insert"),
        (january.date(), 2, 0, 1, 0, 5, "insert"),
        (march.date(), 0, 1, 0, 5, 0, "delete"),
        (april.date(), 0, 1, 1, 7, 7, "same"),
    ]


def test_cohort_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    initial_df, rerun_df = (
        cohort_refresh(spark, awkward_dir, str(tmp_path), batch_id=1) for _ in range(2)
    )
    assert rows(initial_df.select("change_kind").distinct()) == [("insert",)]
    assert rows(rerun_df.select("change_kind").distinct()) == [("same",)]


def test_upsert_job_resumes_from_persisted_state(spark, awkward_dir, tmp_path):
    dirs = awkward_dir, str(tmp_path)
    value.customer_value_upsert(spark, *dirs, batch_id=1, last_load=date(2023, 12, 31))
    result_df = value.customer_value_upsert(
        spark, *dirs, batch_id=2, first_load=date(2024, 1, 1)
    )
    assert rows(result_df.drop("last_batch")) == rows(
        value.customer_value(spark, awkward_dir)
    )


@pytest.mark.parametrize("stored_table", [CustomerValueTable, CohortTable])
def test_small_batch_avoids_full_history_scan(spark, frame, state, stored_table):
    padded_id = format_string("%07d", "id")
    history = spark.range(600_000).select(
        padded_id.alias("customer_id"),
        padded_id.alias("order_id"),
        expr("TIMESTAMP_NTZ '2024-01-05'").alias("sold_at"),
        lit(1.0).alias("amount"),
    )
    stored_table(state).apply(history, 1)
    batch = frame(
        [(key, key, datetime(2024, 2, 1), 2.0) for key in ("0000007", "0400000")],
        LINES_SCHEMA,
    )
    assert (
        0
        < sum(
            get_records_read_per_stage(
                spark, lambda: stored_table(state).apply(batch, 2)
            )
        )
        < 60_000
    )
    assert rows(stored_table(state).read().agg(F.sum("revenue"))) == [(600_004,)]
