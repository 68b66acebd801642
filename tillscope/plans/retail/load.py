"""Load the retail export into clean and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillscope.commands import job
from tillscope.functions.dates import month_bucket
from tillscope.operators.filters import line_status
from tillscope.operators.sales import with_amount
from tillscope.parallel import run_concurrently
from tillscope.plans.retail.lines import CLEAN_LINES, QUARANTINE, UNREADABLE
from tillscope.sources.catalog import RETAIL_LINES
from tillscope.sources.delimited import RAW_TEXT
from tillscope.sources.outputs import publish
from tillscope.sources.tables import read_export
from tillscope.sources.workspace import stage_as_parquet


def with_validation_status(lines: DataFrame) -> DataFrame:
    """Add each line's `amount` and `status`."""
    return with_amount(lines).withColumn("status", line_status())


@job
def retail_lines_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the retail export, partitioning clean lines by month and quarantining the rest.

    Lines with values that do not match the schema are also quarantined, as 'unreadable' and with
    their raw text. The export is parsed once, and every retail report can run on the output folder.
    Returns the union of both outputs, which contains every line of the export.
    """
    status = when(col(RAW_TEXT).isNull(), col("status")).otherwise(UNREADABLE)
    export = read_export(spark, input_dir, RETAIL_LINES, keep_unreadable=True)
    is_clean = col("status") == "ok"
    with publish(spark, output_dir) as outputs:
        lines = stage_as_parquet(
            with_validation_status(export).withColumn("status", status)
        )
        clean_with_month = lines.filter(is_clean).withColumn(
            "invoice_month", month_bucket("invoice_date")
        )
        writes = [
            lambda: outputs.write(
                CLEAN_LINES, clean_with_month.drop(RAW_TEXT), "invoice_month"
            ),
            lambda: outputs.write(QUARANTINE, lines.filter(~is_clean)),
        ]
        clean, rejected = run_concurrently(spark, writes)
    return clean.drop("invoice_month").unionByName(rejected.drop(RAW_TEXT))
