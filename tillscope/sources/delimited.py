"""Read and write CSV and TSV files with a header row.

Strings are preserved verbatim, including surrounding whitespace, 'NA', leading zeros, backslashes,
doubled quotes and quoted line breaks. Only an empty field or the dialect's null token is null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillscope.errors import require_columns

Paths = str | Sequence[str]

RAW_TEXT = "raw_text"
LATIN_1 = "ISO-8859-1"
ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited export.

    A file that may contain multiline fields is read by a single task, so large exports should be
    split into many files. Disable `multiline` to let Spark split files known to have no such fields.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    timestamp_pattern: str | None = None
    null_token: str = ""
    multiline: bool = True

    @property
    def extension(self) -> str:
        return "tsv" if self.separator == "\t" else "csv"

    def options(self) -> dict[str, str | bool]:
        """Return the Spark CSV reader and writer options for this dialect."""
        options = {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "nullValue": self.null_token,
            "multiLine": self.multiline,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        if self.timestamp_pattern:
            options["timestampNTZFormat"] = self.timestamp_pattern
        return options


CSV = Dialect()
TSV = Dialect(separator="\t")


def read_header(spark: SparkSession, path: Paths, dialect: Dialect = CSV) -> list[str]:
    """Return the column names from the first file's header."""
    return _reader(spark, dialect).csv(_as_list(path)).columns


def read_delimited(
    spark: SparkSession,
    path: Paths,
    dialect: Dialect = CSV,
    types: Mapping[str, str] | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a file, a folder of batches or a list of either, preserving duplicate rows.

    Columns in `types` must be in the header and are parsed as those types. The others are strings
    unless `infer_types` is set, which costs an extra pass. A type mismatch fails the query.
    """
    types = types or {}
    column_types = dict.fromkeys(read_header(spark, path, dialect), "string")
    require_columns(column_types, types, f"The header of {path}")
    if infer_types and column_types.keys() - types.keys():
        inferred_df = _reader(spark, dialect).csv(_as_list(path), inferSchema=True)
        # Widen int to bigint so the inferred schema stays stable as values grow.
        column_types = {
            name: "bigint" if dtype == "int" else dtype
            for name, dtype in inferred_df.dtypes
        }
    return read_declared(spark, path, dialect, {**column_types, **types})


def read_declared(
    spark: SparkSession,
    path: Paths,
    dialect: Dialect,
    column_types: Mapping[str, str],
    keep_unreadable: bool = False,
) -> DataFrame:
    """Read files with an explicit schema. Every header must match the names in `column_types`.

    If `keep_unreadable` is set, malformed records are kept with their original text in `raw_text`,
    which is null for valid records. Otherwise, a malformed record fails the query.
    """
    if keep_unreadable:
        column_types = {**column_types, RAW_TEXT: "string"}
    schema = ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in column_types.items()
    )
    return _reader(spark, dialect).csv(
        _as_list(path),
        schema=schema,
        enforceSchema=False,
        mode="PERMISSIVE" if keep_unreadable else "FAILFAST",
        columnNameOfCorruptRecord=RAW_TEXT if keep_unreadable else None,
    )


def read_tsv(
    spark: SparkSession, path: Paths, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a UTF-8 TSV table, inferring the schema unless `types` is given."""
    return read_delimited(spark, path, TSV, types, infer_types=types is None)


def read_csv(
    spark: SparkSession, path: Paths, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a UTF-8 CSV table, inferring the schema unless `types` is given."""
    return read_delimited(spark, path, CSV, types, infer_types=types is None)


def read_csv_encoded(
    spark: SparkSession,
    path: Paths,
    encoding: str = LATIN_1,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV table with the given encoding.

    `types` overrides schema inference per column, e.g. to preserve leading zeros in IDs.
    """
    return read_delimited(
        spark, path, Dialect(encoding=encoding), types, infer_types=True
    )


def write_delimited(
    df: DataFrame, path: str, dialect: Dialect = CSV, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Export a DataFrame to a new folder in a format compatible with `read_delimited`.

    Files are capped at `rows_per_file` rows because a partition can be much larger as text than as
    Parquet, and a file that may contain quoted line breaks cannot be split across tasks.
    """
    df.write.options(**dialect.options(), maxRecordsPerFile=rows_per_file).csv(path)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches of a table by column name, preserving duplicate rows."""
    return reduce(DataFrame.unionByName, batches)


def _reader(spark: SparkSession, dialect: Dialect) -> DataFrameReader:
    return spark.read.options(**dialect.options())


def _as_list(path: Paths) -> list[str]:
    return [path] if isinstance(path, str) else list(path)
