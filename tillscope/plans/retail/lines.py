"""Retail invoice lines at three levels of cleaning, and the report filters.

All lines include guest purchases. Identified lines have a customer ID and include returns and
zero-price lines. Clean lines also have a positive quantity and price. No level is deduplicated.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.commands import report
from tillscope.operators.filters import (
    drop_missing,
    filter_date_range,
    filter_in,
    filter_time_range,
    filter_positive_sales,
)
from tillscope.operators.profiling import distinct_values, preview
from tillscope.operators.sales import with_amount
from tillscope.sources.catalog import RETAIL_LINES
from tillscope.sources.outputs import read_output
from tillscope.sources.tables import has_parquet, read_table

LINE_COLUMNS = (
    "invoice_date",
    "invoice_no",
    "description",
    "quantity",
    "unit_price",
    "customer_id",
    "country",
)

# The load job's output tables, which replace the raw export, and the status for malformed rows.
CLEAN_LINES = "clean_lines"
QUARANTINE = "quarantine"
UNREADABLE = "unreadable"


def as_sales_lines(lines: DataFrame) -> DataFrame:
    """Add the standard sales line columns that the operators expect."""
    aliases = {
        "order_id": "invoice_no",
        "sold_at": "invoice_date",
        "product": "description",
    }
    return with_amount(
        lines.withColumns({new: col(old) for new, old in aliases.items()})
    )


def filter_identified(lines: DataFrame) -> DataFrame:
    """Keep lines with a customer ID."""
    return drop_missing(lines, ["customer_id"])


def filter_clean(lines: DataFrame) -> DataFrame:
    """Keep lines with a customer ID and a positive quantity and price."""
    return filter_positive_sales(filter_identified(lines))


def read_all_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all retail lines from a source folder or the output folder of a load or intake job."""
    if not has_parquet(spark, input_dir, CLEAN_LINES):
        return as_sales_lines(read_table(spark, input_dir, RETAIL_LINES))
    clean = read_output(spark, input_dir, CLEAN_LINES)
    quarantined = read_output(spark, input_dir, QUARANTINE).filter(
        col("status") != UNREADABLE
    )
    columns = [name for name in RETAIL_LINES.columns if name in clean.columns]
    return as_sales_lines(clean.select(columns).union(quarantined.select(columns)))


def read_identified_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the identified retail lines from `input_dir`."""
    return filter_identified(read_all_lines(spark, input_dir))


def read_clean_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the clean retail lines from `input_dir`."""
    return filter_clean(read_all_lines(spark, input_dir))


def apply_cohort_filters(
    lines: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    products: Sequence[str] = (),
    countries: Sequence[str] = (),
) -> DataFrame:
    """Apply the cohort report filters: inclusive date range, products and countries."""
    lines = filter_date_range(lines, "invoice_date", first_day, last_day)
    return filter_in(filter_in(lines, "description", products), "country", countries)


def apply_value_filters(
    lines: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    countries: Sequence[str] = (),
) -> DataFrame:
    """Apply the CLV report filters: timestamp range and countries."""
    return filter_in(
        filter_time_range(lines, "invoice_date", start, end), "country", countries
    )


@report
def priced_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every retail line with its exact amount."""
    return _select_output_columns(read_all_lines(spark, input_dir))


@report
def identified_lines(
    spark: SparkSession,
    input_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    countries: Sequence[str] = (),
) -> DataFrame:
    """List retail lines with a customer ID, including returns, filtered by time and country."""
    return _select_output_columns(
        apply_value_filters(
            read_identified_lines(spark, input_dir), start, end, countries
        )
    )


@report
def clean_lines(
    spark: SparkSession,
    input_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    products: Sequence[str] = (),
    countries: Sequence[str] = (),
) -> DataFrame:
    """Return clean retail lines filtered by inclusive date range, product and country."""
    lines = read_clean_lines(spark, input_dir)
    return _select_output_columns(
        apply_cohort_filters(lines, first_day, last_day, products, countries)
    )


@report
def retail_preview(spark: SparkSession, input_dir: str, n: int = 6) -> DataFrame:
    """Return the first n identified retail lines in a deterministic order."""
    return preview(
        _select_output_columns(read_identified_lines(spark, input_dir)), LINE_COLUMNS, n
    )


@report
def retail_filter_options(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct products and countries available as retail report filters."""
    options = distinct_values(
        read_clean_lines(spark, input_dir), ["description", "country"]
    )
    return options.toDF("filter_name", "filter_value")


def _select_output_columns(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLUMNS, "amount")
