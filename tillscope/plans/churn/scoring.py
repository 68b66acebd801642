"""Batch churn scoring and prediction reports for account snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.commands import job, report
from tillscope.functions.dates import parse_date
from tillscope.operators import churn
from tillscope.operators.distributions import histogram
from tillscope.plans.churn.features import read_snapshots
from tillscope.plans.churn.model import load_batch_model
from tillscope.plans.churn.uploads import ID_COLUMNS, read_upload
from tillscope.sources.outputs import publish

SCORE_COLUMNS = ("probability", "prediction", "prediction_text")


@job
def churn_scoring_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    upload: str | None = None,
) -> DataFrame:
    """Score an upload (or all snapshots by default) with a saved model and write the churn report.

    Rows that cannot be scored are quarantined with a rejection reason. The monthly churn rate table
    is empty if the batch has no `order_date` column.
    """
    model = load_batch_model(spark, input_dir, model_dir)
    batch = (
        read_upload(spark, upload, model)
        if upload
        else read_snapshots(spark, input_dir)
    )
    if "order_date" not in batch.columns:
        batch = batch.withColumn("order_date", lit(None).cast("string"))
    with publish(spark, output_dir) as outputs:
        scored = outputs.write("scored_rows", model.score(batch))
        outputs.write_all(
            quarantine=lambda: model.rejected(batch),
            probability_histogram=lambda: histogram(scored, "probability"),
            churn_rate_by_month=_rate_by_month(scored),
            churn_by_category=churn.churn_by_category(scored, model.text_features),
        )
    return scored.select(
        *(name for name in ID_COLUMNS if name in scored.columns), *SCORE_COLUMNS
    )


@report
def churn_scores(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the churn probability and prediction for every snapshot that can be scored."""
    return _score_snapshots(spark, input_dir, model_dir).select(
        *ID_COLUMNS, *SCORE_COLUMNS
    )


@report
def churn_rate_by_month(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the predicted churn rate by the month of each snapshot's latest order."""
    return _rate_by_month(_score_snapshots(spark, input_dir, model_dir))


@report
def churn_by_category(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count predicted churners for each value of each text feature."""
    model = load_batch_model(spark, input_dir, model_dir)
    scored = model.score(read_snapshots(spark, input_dir))
    return churn.churn_by_category(scored, model.text_features)


@report
def churn_probability_histogram(
    spark: SparkSession, input_dir: str, model_dir: str | None = None, bins: int = 30
) -> DataFrame:
    """Compute a histogram of predicted churn probabilities."""
    return histogram(_score_snapshots(spark, input_dir, model_dir), "probability", bins)


def _score_snapshots(
    spark: SparkSession, input_dir: str, model_dir: str | None
) -> DataFrame:
    return load_batch_model(spark, input_dir, model_dir).score(
        read_snapshots(spark, input_dir)
    )


def _rate_by_month(scored: DataFrame) -> DataFrame:
    return churn.churn_rate_by_month(scored, parse_date("order_date"))
