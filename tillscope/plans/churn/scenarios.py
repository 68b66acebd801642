"""What-if churn scoring, with missing scenario features imputed from defaults.

Scenarios are read from a CSV file containing any subset of the model's features and an optional
`row_id`. If no file is given, every account snapshot is scored as a scenario.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillscope.commands import report
from tillscope.functions.columns import cast_columns
from tillscope.operators.churn import ChurnModel, score_scenarios
from tillscope.operators.customers import compute_rfm
from tillscope.operators.distributions import quantiles
from tillscope.operators.joins import with_summary
from tillscope.plans.churn.features import churn_feature_defaults, read_snapshots
from tillscope.plans.churn.model import load_batch_model
from tillscope.plans.churn.uploads import read_partial_upload
from tillscope.plans.retail.churn import FEATURES, load_what_if_model
from tillscope.plans.retail.lines import read_identified_lines

DEFAULT_TENURE = 90

# Inclusive feature ranges within which the what-if model is considered reliable.
VALID_RANGES = {
    "recency": (0, 1000),
    "frequency": (1, 1000),
    "monetary": (1, 50000),
    "tenure": (0, 1000),
}


def as_scenarios(snapshots: DataFrame) -> DataFrame:
    """Copy `monetary_value` to `monetary`, the column name the what-if model expects."""
    return snapshots.withColumn("monetary", col("monetary_value"))


@report
def scenario_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute integer defaults from retail customers: median recency, mean frequency and spend."""
    customers = compute_rfm(read_identified_lines(spark, input_dir))
    means = customers.agg(
        expr("sum(frequency) div count(*)").alias("frequency"),
        expr("sum(monetary) div count(*)").alias("monetary"),
        lit(DEFAULT_TENURE).alias("tenure"),
    )
    defaults = with_summary(quantiles(customers, "recency", {"recency": 0.5}), means)
    return cast_columns(defaults, dict.fromkeys(FEATURES, "bigint"))


@report
def churn_scenario_scoring(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    scenarios: str | None = None,
) -> DataFrame:
    """Score scenarios with the retail model, imputing missing values from retail defaults."""
    model = load_what_if_model(spark, model_dir)
    defaults = scenario_defaults(spark, input_dir).first().asDict()
    df = _read_scenarios(spark, input_dir, scenarios, model)
    return _select_output_columns(
        score_scenarios(df, model, defaults, VALID_RANGES), model
    )


@report
def account_scenario_scoring(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    scenarios: str | None = None,
) -> DataFrame:
    """Score scenarios with the batch model, imputing missing values from training set defaults."""
    model = load_batch_model(spark, input_dir, model_dir)
    defaults = {
        row.feature: (
            row.default_text
            if row.feature in model.text_features
            else row.default_number
        )
        for row in churn_feature_defaults(spark, input_dir).collect()
    }
    df = _read_scenarios(spark, input_dir, scenarios, model)
    numeric_columns = {*model.features} & {*df.columns} - {*model.text_features}
    df = cast_columns(df, dict.fromkeys(numeric_columns, "double"))
    return _select_output_columns(
        score_scenarios(df, model, defaults, ranges={}), model
    )


def _read_scenarios(
    spark: SparkSession, input_dir: str, path: str | None, model: ChurnModel
) -> DataFrame:
    if path:
        return read_partial_upload(spark, path, model)
    return as_scenarios(read_snapshots(spark, input_dir))


def _select_output_columns(scored: DataFrame, model: ChurnModel) -> DataFrame:
    keys = ["row_id"] if "row_id" in scored.columns else []
    return scored.select(
        *keys, *model.features, "in_range", "probability", "prediction"
    )
