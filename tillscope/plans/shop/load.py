"""Ingestion of the shop's tab-separated exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name

from tillscope.commands import job
from tillscope.plans.shop.lines import SNOWFLAKE_TABLES, join_dimension
from tillscope.sources import files
from tillscope.sources.catalog import DIM_CUSTOMER, INTERNET_SALES
from tillscope.sources.delimited import RAW_TEXT
from tillscope.sources.outputs import publish
from tillscope.sources.tables import export_path, read_export
from tillscope.sources.workspace import stage_as_parquet


@job
def internet_sales_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the shop's sales batches and customers, quarantining malformed sales records.

    All batches are loaded into one table without deduplication. A record with a value that fails
    to parse, such as an invalid date, is quarantined with its source file and raw text. Each export
    is parsed once. The other dimensions are also loaded if their exports exist, so the shop reports
    can run on the output directory. Returns the loaded sales lines with customer names.
    """
    dimensions = {
        table.name: read_export(spark, input_dir, table)
        for table in SNOWFLAKE_TABLES[1:]
        if table is DIM_CUSTOMER or files.exists(spark, export_path(input_dir, table))
    }
    sales_export = read_export(spark, input_dir, INTERNET_SALES, keep_unreadable=True)
    is_valid = col(RAW_TEXT).isNull()
    with publish(spark, output_dir) as outputs:
        staged_sales = stage_as_parquet(
            sales_export.withColumn("file", input_file_name())
        )
        written = outputs.write_all(
            internet_sales=staged_sales.filter(is_valid).drop(RAW_TEXT, "file"),
            internet_sales_quarantine=staged_sales.filter(~is_valid),
            **dimensions,
        )
    sales = written["internet_sales"]
    customer_names = written["dim_customer"].drop("geography_key")
    enriched_sales = join_dimension(sales, customer_names, "customer_key", "left")
    return enriched_sales.select(*sales.columns, "first_name", "last_name")
