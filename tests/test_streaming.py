"""Tests that streaming results match batch results across restarts and replayed micro-batches."""

import shutil
from dataclasses import dataclass, replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    to_date,
)

from tests.awkward_tables import generate_edge_case_tables, write_table
from tests.helpers import assert_same_rows, rows
from tillscope.errors import InputError, StateError
from tillscope.functions.dates import timestamp_at_hour, month_bucket
from tillscope.functions.money import money_total, total
from tillscope.operators.churn import train_churn_model
from tillscope.operators.cohorts import cohort_cells
from tillscope.operators.customers import churn_labels, compute_rfm
from tillscope.operators.profit import profit_measures
from tillscope.plans.churn.features import read_snapshots
from tillscope.plans.churn.scenarios import as_scenarios
from tillscope.plans.menu.lines import read_lines
from tillscope.plans.retail.churn import FEATURES, DEFAULT_MODEL
from tillscope.plans.retail.lines import (
    read_all_lines,
    read_clean_lines,
    read_identified_lines,
)
from tillscope.plans.retail.load import with_validation_status
from tillscope.plans.shop.lines import SNOWFLAKE_TABLES
from tillscope.plans.shop.profitability import profit_lines
from tillscope.sources import catalog
from tillscope.sources.outputs import read_output
from tillscope.sources.state import StateStore
from tillscope.sources.tables import Table, read_tables
from tillscope.streaming import churn, menu, retail, shop
from tillscope.streaming.runner import StreamSettings

ROWS = generate_edge_case_tables()


@dataclass
class StreamHarness:
    """Runs a stream under test against a landing folder and an output folder."""

    spark: SparkSession
    landing: Path
    output: str
    monkeypatch: pytest.MonkeyPatch

    def catch_up(self, start, **options) -> DataFrame:
        stream = start(
            self.spark, str(self.landing), self.output, StreamSettings(1), **options
        )
        stream.wait()
        return stream.result()

    def run_with_mishaps(self, start, *tables: Table, **options) -> DataFrame:
        """Stream the tables in three batches, failing and restarting after the second is stored."""
        original_apply = StateStore.apply

        def apply_then_fail(state, batch_id, step):
            was_new = original_apply(state, batch_id, step)
            if batch_id == 1:
                raise RuntimeError("lost the machine")
            return was_new

        def write_batch(part: int) -> None:
            for table in tables:
                write_table(
                    self.landing, table, ROWS[table.name][part::3], f"part-{part}"
                )

        write_batch(0)
        write_batch(1)
        with self.monkeypatch.context() as patch:
            patch.setattr(StateStore, "apply", apply_then_fail)
            with pytest.raises(StreamingQueryException, match="lost the machine"):
                self.catch_up(start, **options)
        write_batch(2)
        result_df = self.catch_up(start, **options)
        assert StateStore(self.spark, self.output).applied_batches() == [0, 1, 2]
        return result_df


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> StreamHarness:
    return StreamHarness(
        spark, tmp_path / "landing", str(tmp_path / "output"), monkeypatch
    )


def test_intake_writes_each_line_exactly_once(spark, awkward_dir, feed):
    totals_df = feed.run_with_mishaps(retail.stream_retail_intake, catalog.RETAIL_LINES)
    lines_df = with_validation_status(read_all_lines(spark, awkward_dir)).withColumn(
        "day", to_date("sold_at")
    )
    late_count = count_if(col("load_date") > date_add("day", 1))
    expected_df = lines_df.groupBy("day", "status").agg(
        count("*"), late_count, money_total("amount")
    )
    assert rows(totals_df) == rows(expected_df)

    clean_df = read_output(spark, feed.output, "clean_lines")
    quarantine_df = read_output(spark, feed.output, "quarantine")
    assert rows(clean_df) == rows(lines_df.filter("status = 'ok'"), *clean_df.columns)
    assert rows(quarantine_df) == rows(
        lines_df.filter("status != 'ok'"), *quarantine_df.columns
    )


def test_active_customers_are_deduplicated_per_month_and_country(
    spark, awkward_dir, feed
):
    counts_df = feed.run_with_mishaps(
        retail.stream_monthly_active_customers, catalog.RETAIL_LINES
    )
    lines_df = read_identified_lines(spark, awkward_dir).dropna(subset="country")
    grouped = lines_df.groupBy(month_bucket("sold_at"), "country")
    assert rows(counts_df) == rows(grouped.agg(count_distinct("customer_id")))


def test_rfm_deduplicates_invoices_across_batches(spark, awkward_dir, feed):
    customers_df = feed.run_with_mishaps(
        retail.stream_customer_rfm, catalog.RETAIL_LINES
    )
    expected_df = churn_labels(
        compute_rfm(read_identified_lines(spark, awkward_dir)).drop("tenure")
    )
    assert rows(customers_df.drop("last_purchase")) == rows(expected_df)


def test_retention_is_corrected_for_late_arriving_first_purchases(
    spark, awkward_dir, feed
):
    retention_df = feed.run_with_mishaps(
        retail.stream_cohort_retention, catalog.RETAIL_LINES
    )
    assert rows(retention_df) == rows(
        cohort_cells(read_clean_lines(spark, awkward_dir)).drop("revenue")
    )


@pytest.mark.parametrize("large", [False, True])
def test_monthly_profit(request, spark, awkward_dir, feed, large):
    if large:
        request.getfixturevalue("as_if_large")
    profit_df = feed.run_with_mishaps(
        shop.stream_monthly_profit, catalog.INTERNET_SALES, dimension_dir=awkward_dir
    )
    lines_df = profit_lines(*read_tables(spark, awkward_dir, *SNOWFLAKE_TABLES))
    expected_df = (
        lines_df.dropna(subset=["sold_at", "country"])
        .groupBy(month_bucket("sold_at"), "country")
        .agg(count("*"), *profit_measures()[:3])
    )
    assert_same_rows(rows(profit_df), rows(expected_df))


def test_hourly_menu_sales(spark, awkward_dir, feed):
    tables = catalog.PIZZA_ORDER_DETAILS, catalog.PIZZA_ORDERS
    hourly_df = feed.run_with_mishaps(
        menu.stream_menu_hourly_sales, *tables, dimension_dir=awkward_dir
    )
    expected_df = (
        read_lines(spark, awkward_dir)
        .dropna(subset="ordered_at")
        .groupBy(timestamp_at_hour("order_date", "order_hour"))
        .agg(count_distinct("order_id"), total("quantity"), money_total("amount"))
    )
    assert rows(hourly_df) == rows(expected_df)


def test_unmatched_order_lines_are_buffered_across_restarts(feed):
    write_table(feed.landing, catalog.PIZZAS, [("p", "t", "S", 2.5)])
    write_table(feed.landing, catalog.PIZZA_ORDERS, [], "none")
    write_table(feed.landing, catalog.PIZZA_ORDER_DETAILS, [(1, "p", 2)], "early")
    assert rows(feed.catch_up(menu.stream_menu_hourly_sales)) == []

    hour = datetime(2024, 3, 10, 2)
    write_table(
        feed.landing,
        catalog.PIZZA_ORDERS,
        [(1, date(2024, 3, 10), "02:30:00")],
        "order",
    )
    assert rows(feed.catch_up(menu.stream_menu_hourly_sales)) == [(hour, 1, 2, 5)]
    write_table(feed.landing, catalog.PIZZA_ORDER_DETAILS, [(1, None, 1)], "late")
    assert rows(feed.catch_up(menu.stream_menu_hourly_sales)) == [(hour, 1, 3, 5)]


def test_churn_scoring_keeps_latest_score_per_account_by_row_id(
    spark, awkward_dir, feed
):
    accounts_df = feed.run_with_mishaps(
        churn.stream_churn_scoring, catalog.CHURN_FEATURES
    )
    snapshots_df = as_scenarios(read_snapshots(spark, awkward_dir))
    scored = rows(DEFAULT_MODEL.score(snapshots_df), *accounts_df.columns[:-1])
    latest = {
        row[0]: (*row, sum(other[0] == row[0] for other in scored)) for row in scored
    }
    assert rows(accounts_df) == list(latest.values())
    quarantine_df = read_output(spark, feed.output, "quarantine")
    assert rows(quarantine_df) == rows(DEFAULT_MODEL.rejected(snapshots_df))


def test_churn_scoring_uses_trained_tree_model(spark, frame, feed, tmp_path):
    examples = [
        (recency, 1, 1.0, 1, int(recency > 300)) for recency in range(0, 600, 20)
    ]
    schema = "recency int, frequency int, monetary double, tenure int, churn int"
    model_dir = str(tmp_path / "model")
    train_churn_model(frame(examples, schema), FEATURES, "boosted_trees").save(
        spark, model_dir
    )
    snapshots = [
        (n, n, None, 500 * n, 1, 1.0, 1, None, None, None, None) for n in (0, 1)
    ]
    write_table(feed.landing, catalog.CHURN_FEATURES, snapshots, "first")
    accounts_df = feed.catch_up(churn.stream_churn_scoring, model_dir=model_dir)
    assert rows(accounts_df, "account_id", "prediction") == [(0, 0), (1, 1)]


def test_single_file_table_is_ingested_once(feed):
    write_table(feed.landing, catalog.RETAIL_LINES, ROWS["retail_lines"][:9])
    for _ in range(2):
        assert rows(
            feed.catch_up(retail.stream_retail_intake).agg(F.sum("line_count"))
        ) == [(9,)]


@pytest.mark.parametrize(
    "start", [retail.stream_monthly_active_customers, retail.stream_retail_intake]
)
def test_restart_fails_when_checkpoint_is_missing(feed, tmp_path, start):
    write_table(feed.landing, catalog.RETAIL_LINES, ROWS["retail_lines"][::2], "first")
    feed.catch_up(start)
    copy_dir = shutil.copytree(
        feed.output, tmp_path / "copy", ignore=shutil.ignore_patterns("_check*")
    )
    write_table(
        feed.landing, catalog.RETAIL_LINES, ROWS["retail_lines"][1::2], "second"
    )
    for _ in range(2):
        with pytest.raises(StateError, match="is not the checkpoint"):
            replace(feed, output=str(copy_dir)).catch_up(start)


def test_restart_fails_when_published_output_is_missing(feed, tmp_path):
    write_table(feed.landing, catalog.RETAIL_LINES, ROWS["retail_lines"][::2], "first")
    feed.catch_up(retail.stream_cohort_retention)
    copy_dir = shutil.copytree(
        feed.output, tmp_path / "copy", ignore=shutil.ignore_patterns("_publ*")
    )
    write_table(
        feed.landing, catalog.RETAIL_LINES, ROWS["retail_lines"][1::2], "second"
    )
    with pytest.raises(StreamingQueryException, match="lacks batches"):
        replace(feed, output=str(copy_dir)).catch_up(retail.stream_cohort_retention)


def test_stream_reports_missing_source_table(feed):
    with pytest.raises(InputError, match="retail_lines is not in"):
        feed.catch_up(retail.stream_customer_rfm)


def test_stream_with_trigger_interval_keeps_running(spark, feed):
    lines = ROWS["retail_lines"]
    write_table(feed.landing, catalog.RETAIL_LINES, lines[:5], "first")
    settings = StreamSettings(every_seconds=0)
    stream = retail.stream_retail_intake(
        spark, str(feed.landing), feed.output, settings
    )
    try:
        write_table(feed.landing.with_name("next"), catalog.RETAIL_LINES, lines[5:9])
        staged_file = feed.landing.with_name("next") / "retail_lines.parquet"
        (feed.landing / "retail_lines.parquet" / "second.parquet").hardlink_to(
            staged_file
        )
        for query in stream.queries:
            query.processAllAvailable()
        assert rows(stream.result().agg(F.sum("line_count"))) == [(9,)]
    finally:
        stream.stop()
