"""Read and validate user-uploaded scoring batches (UTF-8 CSV files with a header row)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when

from tillscope.commands import job
from tillscope.errors import require_columns
from tillscope.operators.churn import ChurnModel, text_column
from tillscope.plans.churn.model import load_batch_model
from tillscope.sources.delimited import read_delimited
from tillscope.sources.outputs import publish
from tillscope.sources.tables import match_headers

ID_COLUMNS = ("row_id", "account_id")


def read_upload(spark: SparkSession, path: str, model: ChurnModel) -> DataFrame:
    """Read an upload and require all of the model's feature columns; see `read_partial_upload`."""
    upload = read_partial_upload(spark, path, model)
    require_columns(upload.columns, model.features, f"The upload {path}")
    return upload


def read_partial_upload(spark: SparkSession, path: str, model: ChurnModel) -> DataFrame:
    """Read an upload and normalise its headers, allowing missing, extra or reordered columns.

    All columns are read as strings and the model determines which features are numeric, because
    schema inference could turn a category like '007' into 7. Invalid or non-finite numeric features
    and non-integer IDs become null. The raw strings are kept in extra columns for error reporting.
    """
    upload = read_delimited(spark, path)
    upload = upload.withColumnsRenamed(
        match_headers(upload.columns, ID_COLUMNS + model.features)
    )
    casts = {name: col(name).try_cast("bigint") for name in ID_COLUMNS} | {
        name: _parse_finite_number(name)
        for name in model.features
        if name not in model.text_features
    }
    casts = {name: expr for name, expr in casts.items() if name in upload.columns}
    return upload.withColumns(casts | {text_column(name): col(name) for name in casts})


@job
def churn_upload_check(
    spark: SparkSession,
    input_dir: str,
    upload: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate an upload for scoring, list invalid values by `row_id` and write the valid rows."""
    model = load_batch_model(spark, input_dir, model_dir)
    df = model.encode(read_upload(spark, upload, model))
    require_columns(df.columns, ["row_id"], f"The upload {upload}")
    errors = df.filter(~model.can_score(df)).select(
        "row_id", inline(model.problems(df))
    )
    valid_rows = df.filter(model.can_score(df)).select("row_id", *model.features)
    with publish(spark, output_dir) as outputs:
        return outputs.write_all(problems=errors, sound_rows=valid_rows)["problems"]


def _parse_finite_number(name: str) -> Column:
    number = col(name).try_cast("double")
    return when(F.abs(number) < float("inf"), number)
