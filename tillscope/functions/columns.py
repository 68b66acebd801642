"""General column helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, shiftrightunsigned, xxhash64

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column, escaping dots and backticks. Columns are returned unchanged."""
    if isinstance(column, str):
        return col("`" + column.replace("`", "``") + "`")
    return column


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return a condition that is true when all the columns are non-null."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the names with a space, without trimming. Return null if either is null."""
    return concat(as_column(first_name), lit(" "), as_column(last_name))


def hash_fraction(key: ColumnOrName, seed: int) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number in (0, 1].

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    return (shiftrightunsigned(xxhash64(as_column(key), lit(seed)), 11) + 1) / float(
        2**53
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types. Integer casts truncate toward zero."""
    return df.withColumns(
        {name: as_column(name).cast(dtype) for name, dtype in types.items()}
    )
