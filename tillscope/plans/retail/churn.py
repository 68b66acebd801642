"""Retail customer churn: labels, training data, model training and at-risk customer ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.commands import job, report
from tillscope.operators import churn, cohorts, customers
from tillscope.operators.churn import Algorithm, ChurnModel
from tillscope.operators.customers import CHURN_THRESHOLD_DAYS
from tillscope.operators.evaluation import classification_metrics
from tillscope.operators.linear import LinearModel
from tillscope.operators.scaling import Scaler
from tillscope.plans.retail.lines import read_all_lines, read_identified_lines
from tillscope.sources.models import resolve_model_folder
from tillscope.sources.outputs import publish
from tillscope.sources.workspace import checkpointed

LONG_CHURN_DAYS = 450
FEATURES = ("recency", "frequency", "monetary", "tenure")

# Fallback what-if model, used until one is trained. Expects unscaled inputs in FEATURES order.
DEFAULT_MODEL = ChurnModel(
    FEATURES,
    LinearModel(
        Scaler.identity(FEATURES), (0.0092, -0.072, -0.00001, -0.0011), intercept=0.21
    ),
)


def load_what_if_model(spark: SparkSession, model_dir: str | None) -> ChurnModel:
    """Load the model from `model_dir` if given; otherwise save and reload the default model."""
    return ChurnModel.load(spark, model_dir) if model_dir else DEFAULT_MODEL.save(spark)


@job
def customer_churn_summary_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold_days: int = LONG_CHURN_DAYS,
) -> DataFrame:
    """Write one summary row per retail customer, with a churn label based on days of inactivity."""
    summary = customers.customer_summary(read_all_lines(spark, input_dir))
    labelled = customers.churn_labels(summary, threshold_days)
    with publish(spark, output_dir) as outputs:
        return outputs.write("customer_summary", labelled)


@report
def customer_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return purchases, spend, first/last purchase, cohort, age and recency per retail customer."""
    return customers.customer_summary(read_all_lines(spark, input_dir))


@report
def churn_labels(
    spark: SparkSession, input_dir: str, threshold_days: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Label each retail customer as churned if inactive for longer than the threshold."""
    summary = customers.customer_summary(read_all_lines(spark, input_dir))
    return customers.churn_labels(
        summary.select("customer_id", "recency"), threshold_days
    )


@report
def cohort_churn_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the churn rate of each monthly cohort at the 180-day and 450-day thresholds."""
    summary = customers.customer_summary(read_all_lines(spark, input_dir))
    return cohorts.compute_cohort_churn_rates(
        summary, [CHURN_THRESHOLD_DAYS, LONG_CHURN_DAYS]
    )


@job
def retail_churn_training_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    horizon_days: int = CHURN_THRESHOLD_DAYS,
    cutoffs: int = 4,
) -> DataFrame:
    """Write point-in-time features and subsequent churn labels at cutoffs one horizon apart."""
    days_back = [horizon_days * step for step in range(1, cutoffs + 1)]
    examples = _build_training_examples(spark, input_dir, days_back, horizon_days).drop(
        "days_back"
    )
    with publish(spark, output_dir) as outputs:
        return outputs.write("churn_examples", examples)


@job
def retail_churn_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    algorithm: Algorithm = "logistic",
    horizon_days: int = CHURN_THRESHOLD_DAYS,
) -> DataFrame:
    """Train and save the what-if churn model, then evaluate it on an out-of-time test set.

    The training cutoff is two horizons before the latest line, and the test cutoff is one horizon
    before it. Returns the scored test rows. The model is saved to `model_dir`, which defaults to
    `model` inside the output folder.
    """
    examples = checkpointed(
        _build_training_examples(
            spark, input_dir, [2 * horizon_days, horizon_days], horizon_days
        )
    )
    is_test = col("days_back") == horizon_days
    model = churn.train_churn_model(examples.filter(~is_test), FEATURES, algorithm)
    predictions = model.save(spark, resolve_model_folder(model_dir, output_dir)).score(
        examples.filter(is_test)
    )
    with publish(spark, output_dir) as outputs:
        outputs.write("test_metrics", classification_metrics(predictions, "churn"))
    return predictions.select("customer_id", *FEATURES, "churn", "probability")


@report
def churn_feature_importance(
    spark: SparkSession,
    input_dir: str,
    algorithm: Algorithm = "logistic",
    horizon_days: int = CHURN_THRESHOLD_DAYS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return feature importances for a saved churn model, or else a newly trained retail model."""
    if model_dir:
        return churn.compute_feature_importance(
            spark, ChurnModel.load(spark, model_dir)
        )
    training = checkpointed(
        _build_training_examples(spark, input_dir, [2 * horizon_days], horizon_days)
    )
    return churn.compute_feature_importance(
        spark, churn.train_churn_model(training, FEATURES, algorithm)
    )


@report
def valuable_customers_at_risk(
    spark: SparkSession, input_dir: str, model_dir: str | None = None, n: int = 100
) -> DataFrame:
    """Return the top n retail customers likely to churn, ranked by value at risk."""
    model = load_what_if_model(spark, model_dir)
    scored = model.score(customers.compute_rfm(read_identified_lines(spark, input_dir)))
    top_at_risk = churn.get_top_value_at_risk(scored, "monetary", "customer_id", n)
    return top_at_risk.select(
        "place", "customer_id", *FEATURES, "probability", "value_at_risk"
    )


def _build_training_examples(
    spark: SparkSession, input_dir: str, days_back: Sequence[int], horizon_days: int
) -> DataFrame:
    lines = read_identified_lines(spark, input_dir)
    return (
        customers.customer_snapshots(lines, days_back, horizon_days)
        .withColumnsRenamed({"order_count": "frequency", "revenue": "monetary"})
        .select("days_back", "cutoff", "customer_id", *FEATURES, "churn")
    )
