"""Input table definitions and readers for Parquet and delimited exports."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnan, when

from tillscope.errors import InputError, require_columns
from tillscope.functions.columns import as_column
from tillscope.parallel import run_concurrently
from tillscope.sources import editions, files
from tillscope.sources.delimited import RAW_TEXT, Dialect, read_declared, read_header

MULTILINE_EXPORTS_KEY = "spark.tillscope.multilineExports"


@dataclass(frozen=True)
class Table:
    """An input table's schema and export format.

    Header matching ignores case, spaces and underscores, so `CustomerKey` matches
    `customer_key`. `short_headers` maps any other header aliases to column names.
    """

    name: str
    columns: Mapping[str, str]
    dialect: Dialect
    optional: tuple[str, ...] = ()
    short_headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def match_columns(self, source_columns: list[str], source: str) -> dict[str, str]:
        """Map each declared column to its name in `source`; fail if a required one is missing."""
        aliases = {
            **self.short_headers,
            **{_normalize_column_name(name): name for name in self.columns},
        }
        column_map = {
            aliases.get(_normalize_column_name(name), name): name
            for name in source_columns
        }
        require_columns(
            column_map, (c for c in self.columns if c not in self.optional), source
        )
        return {name: column_map[name] for name in self.columns if name in column_map}


def parquet_path(folder: str, name: str) -> str:
    """Return a table's Parquet path, which may be a single file or a folder of files."""
    return files.join_path(folder, f"{name}.parquet")


def find_parquet(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path in the current edition, falling back to the folder itself."""
    path = parquet_path(editions.current(spark, folder), name)
    return path if files.exists(spark, path) else parquet_path(folder, name)


def has_parquet(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a Parquet table exists in the folder or its current edition."""
    return files.exists(spark, find_parquet(spark, folder, name))


def match_headers(
    headers: Iterable[str], column_names: Iterable[str]
) -> dict[str, str]:
    """Map headers to matching column names, ignoring case, spaces and underscores."""
    lookup = {_normalize_column_name(name): name for name in column_names}
    return {
        header: lookup[_normalize_column_name(header)]
        for header in headers
        if _normalize_column_name(header) in lookup
    }


def export_path(folder: str, table: Table) -> str:
    """Return a table's export path, which may be a single file or a folder of batches."""
    return files.join_path(folder, f"{table.name}.{table.dialect.extension}")


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the declared columns from NAME.parquet, falling back to the delimited export.

    The folder may be the output folder of a load job.
    """
    path = find_parquet(spark, folder, table.name)
    if not files.exists(spark, path):
        return read_export(spark, folder, table)
    df = spark.read.parquet(path)
    if df.dtypes == list(table.columns.items()):
        return df
    column_map = table.match_columns(df.columns, path)
    return df.select(
        *(
            as_column(source_name).cast(table.columns[name]).alias(name)
            for name, source_name in column_map.items()
        )
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables concurrently and validate their columns."""
    return run_concurrently(
        spark, (partial(read_table, spark, folder, table) for table in tables)
    )


def read_export(
    spark: SparkSession, folder: str, table: Table, keep_unreadable: bool = False
) -> DataFrame:
    """Read the declared columns from a table's export; see `read_declared` for `keep_unreadable`.

    If no field contains a line break, set the `MULTILINE_EXPORTS_KEY` config to false so that Spark
    can split large files.
    """
    path = export_path(folder, table)
    if not files.exists(spark, path):
        raise InputError(
            f"Table {table.name} is not in {folder}; last looked for {path}"
        )
    multiline = spark.conf.get(MULTILINE_EXPORTS_KEY, "true").lower() != "false"
    dialect = replace(table.dialect, multiline=multiline and table.dialect.multiline)
    header = read_header(spark, path, dialect)
    column_map = table.match_columns(header, f"The header of {path}")
    types = dict.fromkeys(header, "string")
    types.update(
        {source_name: table.columns[name] for name, source_name in column_map.items()}
    )
    return read_declared(spark, path, dialect, types, keep_unreadable).select(
        *(
            _nan_to_null(source_name, types[source_name]).alias(name)
            for name, source_name in column_map.items()
        ),
        *([RAW_TEXT] if keep_unreadable else []),
    )


def _nan_to_null(name: str, dtype: str) -> Column:
    column = as_column(name)
    return when(~isnan(column), column) if dtype == "double" else column


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "").replace(" ", "")
