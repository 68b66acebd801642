"""Shared fixtures for the Spark session and input tables."""

from collections.abc import Callable, Iterator
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_tables import write_edge_case_tables, write_table
from tests.helpers import OutputFolder, data_folder
from tillscope.plans.retail.lines import as_sales_lines
from tillscope.session import build_session
from tillscope.sources.catalog import RETAIL_LINES, TABLES

DataFrameFactory = Callable[[list[tuple], str], DataFrame]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with DST to expose results that depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillscope tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> DataFrameFactory:
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""

    def create_df(rows: list[tuple], ddl: str) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large-table plans by disabling auto broadcast joins and partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture
def outputs(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "outputs"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture(scope="session")
def retail(frame: DataFrameFactory) -> DataFrame:
    """Return nine retail line items, few enough to calculate expected results by hand."""
    lines = [
        ("1001", "MUG", 2, datetime(2024, 1, 31, 23), 5.0, "001", "France"),
        ("1001", "CAFÉ SET", 1, datetime(2024, 1, 31, 23), 20.0, "001", "France"),
        ("1002", "MUG", 4, datetime(2024, 2, 1, 1), 5.0, "001", "France"),
        ("1003", "LAMP", 1, datetime(2024, 1, 10, 9), 30.0, "002", "Spain"),
        ("C1004", "LAMP", -1, datetime(2024, 2, 15, 18), 30.0, "002", "Spain"),
        ("1005", "MUG", 3, datetime(2024, 2, 20, 12), 5.0, "003", "France"),
        ("1006", "LAMP", 2, datetime(2024, 5, 5, 15), 30.0, "003", "France"),
        ("1007", "MUG", 1, datetime(2024, 3, 1, 8), 5.0, None, "Spain"),
        ("1008", "SAMPLE", 1, datetime(2024, 3, 2, 18), 0.0, "002", "Spain"),
    ]
    lines_with_load_date = [(*line, date(2024, 6, 1)) for line in lines]
    return as_sales_lines(frame(lines_with_load_date, RETAIL_LINES.schema))
