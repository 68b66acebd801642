"""Fast, exact fixed-point arithmetic for monetary amounts.

Line item amounts are doubles representing values with at most four decimal places. Summing them as
doubles would make totals depend on row order, and a sale and its return would not net to zero.
Summing them as wide decimals costs more than the scan. All arithmetic therefore uses integer
values, and only the final sum is converted to a decimal. Results are exact for line amounts below
100 billion. Above that, a double cannot hold four decimal places and is accurate to 15 digits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, rint, try_divide
from pyspark.sql.types import DecimalType, DoubleType

from tillscope.functions.columns import ColumnOrName, as_column, cast_columns

TICKS_PER_UNIT = 10_000


def to_ticks(amount: ColumnOrName) -> Column:
    """Convert an amount to whole ticks (0.0001), which add and multiply exactly as doubles."""
    return rint(as_column(amount) * TICKS_PER_UNIT)


def from_ticks(ticks: Column) -> Column:
    """Convert ticks back to a double amount. Adding 0.0 normalises -0.0 to 0.0."""
    return ticks / TICKS_PER_UNIT + 0.0


def line_amount(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply quantity by unit price exactly (3 * 0.1 is 0.3). Return null if either is null."""
    return from_ticks(as_column(quantity) * to_ticks(unit_price))


def money_total(amounts: ColumnOrName) -> Column:
    """Sum the non-null amounts to an exact decimal, returning 0 if there are none.

    Whole units and remainder ticks are summed separately to avoid integer overflow.
    """
    amounts = as_column(amounts)
    rounded = rint(amounts)
    units = F.sum(rounded.cast("bigint"))
    ticks = F.sum(to_ticks(amounts - rounded).cast("bigint"))
    return coalesce(units + ticks * expr("0.0001"), lit(0))


def money_mean(amounts: ColumnOrName) -> Column:
    """Average the non-null amounts as a double, returning null if there are none."""
    return ratio(money_total(amounts), count(amounts))


def total(values: ColumnOrName) -> Column:
    """Sum non-null integers or decimals, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def exact_total(df: DataFrame, column: str) -> Column:
    """Sum a column using `money_total` for doubles and `total` for any other type."""
    is_double = isinstance(df.schema[column].dataType, DoubleType)
    return money_total(column) if is_double else total(column)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two sums or counts, returning a double, or null if the denominator is 0.

    Both operands are scaled to integers before the cast to double, so the result is rounded only
    once and equivalent fractions produce identical doubles.
    """
    return try_divide(
        (as_column(numerator) * TICKS_PER_UNIT).cast("double"),
        (as_column(denominator) * TICKS_PER_UNIT).cast("double"),
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the last step before displaying a result."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        cast_columns(df, dict.fromkeys(decimal_cols, "double")) if decimal_cols else df
    )
