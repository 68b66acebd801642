"""Helpers for comparing results."""

import io
import math
import os
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.catalog import TABLES
from tillscope.sources.outputs import read_output


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder, from which tests read back results."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_output(self.spark, self.folder, name)


def data_folder(name: str) -> str:
    """Return the path to a sample dataset, such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `folder`."""
    with connect(folder) as connection:
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_records_read_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run `action` and return the number of records each of its stages reads from files."""
    context = spark.sparkContext._jsc.sc()

    def get_input_counts() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = context.statusStore().stageList(
            None, False, False, empty_quantiles, []
        )
        stages = (stage_list.apply(i) for i in range(stage_list.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    last_stage_id = max(get_input_counts(), default=-1)
    action()
    return [
        count
        for stage_id, count in get_input_counts().items()
        if stage_id > last_stage_id
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals to floats."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(_to_tuples(table))


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in ascending order with nulls last, converting decimals to floats."""

    def sort_key(row: tuple) -> tuple:
        return tuple((value is None, 0 if value is None else value) for value in row)

    normalised = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in records
    ]
    return sorted(normalised, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        if got != wanted:
            assert len(got) == len(wanted) and all(
                map(_is_close, got, wanted)
            ), f"{got} != {wanted}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields_floats_last]
    assert_same_rows(
        _to_tuples(actual.select(columns)), _to_tuples(expected.select(columns))
    )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` matches the result of a DuckDB query against the tables in `folder`."""
    assert_same_table(df.toArrow(), run_sql(folder, sql))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
