"""Tests for reading tables and delimited files, publishing outputs and the checkpoint folder."""

from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.awkward_tables import TEXTS
from tests.helpers import sort_rows, rows
from tillscope.errors import InputError, SetupError
from tillscope.parallel import run_concurrently
from tillscope.sources import delimited, workspace
from tillscope.sources.catalog import DIM_CUSTOMER, PIZZA_ORDERS, PIZZAS, RETAIL_LINES
from tillscope.sources.delimited import CSV, TSV, Dialect
from tillscope.sources.outputs import publish
from tillscope.sources.tables import read_table

READ_ERRORS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize("dialect", [CSV, TSV])
def test_delimited_round_trip_preserves_text(spark, frame, tmp_path, dialect):
    path = str(tmp_path / "export")
    delimited.write_delimited(
        frame(list(enumerate(TEXTS)), "id int, text string"), path, dialect
    )
    loaded_df = delimited.read_delimited(spark, path, dialect, {"id": "int"})
    assert rows(loaded_df) == [
        (row_id, text or None) for row_id, text in enumerate(TEXTS)
    ]


def test_csv_round_trip_preserves_special_character_combinations(
    spark, frame, tmp_path
):
    texts = ["".join(chars) for chars in product('",\t\\\n\r #a\x00\ufeff', repeat=3)]
    records = [(text, row_id, text) for row_id, text in enumerate(texts)]
    path = str(tmp_path / "export")
    delimited.write_delimited(frame(records, "first string, id int, last string"), path)
    assert rows(delimited.read_csv(spark, path, {"id": "int"})) == sort_rows(records)


def test_large_single_partition_export_is_read_by_multiple_tasks(spark, tmp_path):
    path = str(tmp_path / "export")
    row_count = 750_000
    text = 'CAFÉ,\n7" SET'
    lines_df = spark.range(0, row_count, numPartitions=1).withColumn("text", lit(text))
    delimited.write_delimited(lines_df, path, Dialect(encoding=delimited.LATIN_1))
    loaded_df = delimited.read_csv_encoded(spark, path, types=dict(lines_df.dtypes))
    partition_stats_df = loaded_df.groupBy(spark_partition_id(), "text").agg(
        count("*"), F.sum("id")
    )
    _, texts, counts, sums = zip(*partition_stats_df.collect())
    assert (set(texts), sum(counts), sum(sums)) == (
        {text},
        row_count,
        sum(range(row_count)),
    )
    assert max(counts) < row_count


def test_types_are_inferred_unless_specified(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_bytes("id,name,units,price\r\n007,CAFÉ,2,1.5\r\n".encode("latin-1"))
    loaded_df = delimited.read_csv_encoded(spark, str(path), types={"id": "string"})
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "string",
        "string",
        "bigint",
        "double",
    ]
    assert rows(loaded_df) == [("007", "CAFÉ", 2, 1.5)]


def test_custom_null_token_is_read_as_null(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("id,units\n1,NA\n")
    loaded_df = delimited.read_delimited(
        spark, str(path), Dialect(null_token="NA"), {"units": "int"}
    )
    assert rows(loaded_df) == [("1", None)]


def test_union_batches_preserves_duplicates(spark, frame, tmp_path):
    paths = [tmp_path / "a.tsv", tmp_path / "b.tsv"]
    for path in paths:
        path.write_text("id\tname\n1\tx\n")
    loaded_df = delimited.read_tsv(spark, [str(path) for path in paths])
    reordered_df = frame([("x", 1)], "name string, id bigint")
    assert rows(delimited.union_batches(loaded_df, reordered_df)) == [(1, "x")] * 3


def test_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,units\n1,2\n")
    (tmp_path / "b.csv").write_text("units,id\n2,1\n")
    with pytest.raises(READ_ERRORS, match="header does not conform"):
        delimited.read_csv(spark, str(tmp_path), {"id": "int"}).collect()


def test_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,units\n1,many\n")
    with pytest.raises(READ_ERRORS, match="many"):
        delimited.read_csv(spark, str(tmp_path), {"units": "int"}).collect()


def test_read_table_accepts_aliased_reordered_and_extra_csv_columns(spark, tmp_path):
    text = (
        "Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n"
        'Côte,1,X,"7"" FRAME",2,3/10/2024 2:05,NaN,007\n'
    )
    (tmp_path / "retail_lines.csv").write_bytes(text.encode("latin-1"))
    (tmp_path / "pizza_orders.csv").write_text(
        "order_id,date,time\n1,2024-01-06,18:05:00\n"
    )
    assert rows(read_table(spark, str(tmp_path), RETAIL_LINES)) == [
        ("1", '7" FRAME', 2, datetime(2024, 3, 10, 2, 5), None, "007", "Côte")
    ]
    assert rows(read_table(spark, str(tmp_path), PIZZA_ORDERS)) == [
        (1, date(2024, 1, 6), "18:05:00")
    ]


def test_parquet_is_conformed_to_declared_schema(spark, frame, tmp_path):
    schema = (
        "price int, note string, pizza_id string, pizza_type_id string, size string"
    )
    frame([(9, "x", "p", "t", "S")], schema).write.parquet(
        str(tmp_path / "pizzas.parquet")
    )
    loaded_df = read_table(spark, str(tmp_path), PIZZAS)
    assert loaded_df.dtypes == list(PIZZAS.columns.items())
    assert rows(loaded_df) == [("p", "t", "S", 9.0)]


def test_read_table_reports_missing_tables_and_columns(spark, frame, tmp_path):
    with pytest.raises(InputError, match="dim_customer is not in"):
        read_table(spark, str(tmp_path), DIM_CUSTOMER)
    (tmp_path / "dim_customer.tsv").write_text("customer_key\tfirst_name\tlast_name\n")
    with pytest.raises(InputError, match=r"lacks the column\(s\) geography_key;"):
        read_table(spark, str(tmp_path), DIM_CUSTOMER)
    keys_only_df = frame([(1, 1)], "customer_key bigint, geography_key bigint")
    keys_only_df.write.parquet(str(tmp_path / "dim_customer.parquet"))
    with pytest.raises(InputError, match="first_name, last_name;"):
        read_table(spark, str(tmp_path), DIM_CUSTOMER)


def test_publish_is_atomic_and_retains_previous_versions(spark, outputs):
    with publish(spark, outputs.folder) as first_run:
        first_version = first_run.write_all(a=spark.range(1), b=spark.range(1))
    with pytest.raises(ZeroDivisionError), publish(
        spark, outputs.folder
    ) as failing_run:
        failing_run.write_all(a=spark.range(2), b=lambda: 1 / 0)
    assert [outputs.read(name).count() for name in "ab"] == [1, 1]

    with publish(spark, outputs.folder) as rerun:
        rerun.write_all(a=spark.range(3), b=spark.range(3))
    assert [outputs.read(name).count() for name in "ab"] == [3, 3]
    assert first_version["a"].count() == 1


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first, second = (workspace.make_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert Path(first).parent == Path(workspace.get_checkpoint_folder(spark))


def test_checkpoint_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_dataframe_is_unpersisted_on_error(frame):
    df = frame([(1,)], "id int")
    with pytest.raises(ZeroDivisionError), workspace.cached(df):
        raise ZeroDivisionError
    assert not df.is_cached


def test_run_concurrently_preserves_order_and_waits_for_all_actions_before_raising(
    spark,
):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append((spark.range(5).count(),))]
        )
    assert sort_rows(completed) == [(5,)]
