"""Streaming churn scoring for account snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from tillscope.commands import stream
from tillscope.plans.churn.scenarios import as_scenarios
from tillscope.plans.retail.churn import load_what_if_model
from tillscope.sources.catalog import CHURN_FEATURES
from tillscope.sources.state import KeyedTable, StateStore
from tillscope.streaming.runner import CATCH_UP, Stream, StreamSettings

ACCOUNT_SCORES = KeyedTable("account_scores", keys=("account_id",))


@stream
def stream_churn_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StreamSettings = CATCH_UP,
    model_dir: str | None = None,
) -> Stream:
    """Score snapshots as they arrive and upsert each account's latest churn score.

    The latest snapshot is the one with the highest `row_id`, regardless of arrival order. Snapshots
    that cannot be scored are quarantined with a rejection reason.
    """
    model = load_what_if_model(spark, model_dir)
    job = Stream(spark, output_dir, settings, view=current_scores)
    snapshots = as_scenarios(job.read(input_dir, CHURN_FEATURES))
    job.append(model.rejected(snapshots), "quarantine")
    latest_scores = (
        model.score(snapshots)
        .groupBy("account_id")
        .agg(
            F.max("row_id").alias("row_id"),
            max_by("probability", "row_id").alias("probability"),
            max_by("prediction", "row_id").alias("prediction"),
            count("*").alias("scored_count"),
        )
    )
    job.upsert(latest_scores, ACCOUNT_SCORES)
    return job


def current_scores(state: StateStore) -> DataFrame:
    """Read each account's latest churn score from the state store."""
    return state.read(ACCOUNT_SCORES)
