"""Default weights, training and evaluation for the batch churn model."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from tillscope.commands import job, report
from tillscope.functions.columns import hash_fraction
from tillscope.operators.churn import (
    LEARNERS,
    Algorithm,
    ChurnModel,
    fit_encoder,
    train_churn_model,
)
from tillscope.operators.evaluation import classification_metrics
from tillscope.operators.filters import drop_missing
from tillscope.operators.linear import LinearModel
from tillscope.operators.scaling import Scaler
from tillscope.parallel import run_concurrently
from tillscope.plans.churn.features import (
    MODEL_FEATURES,
    filter_labelled,
    read_snapshots,
)
from tillscope.sources.delimited import union_batches
from tillscope.sources.models import resolve_model_folder
from tillscope.sources.outputs import publish

# Coefficients used until a model is trained. They apply to the z-scores of MODEL_FEATURES in order.
DEFAULT_WEIGHTS = (2.4, -0.3, -0.1, -0.25, 0.05, 0.2)
DEFAULT_INTERCEPT = 0.5


def build_default_model(snapshots: DataFrame) -> ChurnModel:
    """Build a model with the default weights, fitting its encoder and scaler on labelled rows."""
    training = filter_labelled(snapshots)
    encoder, input_columns = fit_encoder(training, MODEL_FEATURES)
    scaler = Scaler.fit(encoder.transform(training), input_columns)
    classifier = LinearModel(scaler, DEFAULT_WEIGHTS, DEFAULT_INTERCEPT)
    return ChurnModel(MODEL_FEATURES, classifier, encoder)


def load_batch_model(
    spark: SparkSession, input_dir: str, model_dir: str | None
) -> ChurnModel:
    """Load the model from `model_dir`. If that is None, save and reload the default model."""
    if model_dir is None:
        return build_default_model(read_snapshots(spark, input_dir)).save(spark)
    return ChurnModel.load(spark, model_dir)


@job
def churn_model_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    algorithm: Algorithm = "logistic",
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Train and save the batch churn model, then evaluate it on held-out accounts.

    Splits by account to avoid leakage, since an account's snapshots are correlated. Returns every
    complete labelled row with its fold and score. The model is saved to `model_dir`, which defaults
    to `model` under `output_dir`.
    """
    examples, is_test = _read_examples_with_holdout(spark, input_dir, test_share, seed)
    fitted = train_churn_model(examples.filter(~is_test), MODEL_FEATURES, algorithm)
    model = fitted.save(spark, resolve_model_folder(model_dir, output_dir))
    scored = model.score(examples, unseen_as_average=True)
    with publish(spark, output_dir) as outputs:
        outputs.write(
            "test_metrics", classification_metrics(scored.filter(is_test), "churn")
        )
    fold = when(is_test, "test").otherwise("train").alias("fold")
    return scored.select(
        "row_id", "account_id", "churn", fold, "probability", "prediction"
    )


@report
def churn_model_comparison(
    spark: SparkSession, input_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Compare the churn algorithms on the same train/test split for model selection."""
    examples, is_test = _read_examples_with_holdout(spark, input_dir, test_share, seed)

    def evaluate(algorithm: Algorithm) -> DataFrame:
        model = train_churn_model(examples.filter(~is_test), MODEL_FEATURES, algorithm)
        scored = model.score(examples.filter(is_test), unseen_as_average=True)
        metrics = classification_metrics(scored, "churn")
        return metrics.select(lit(algorithm).alias("algorithm"), "*")

    return union_batches(
        *run_concurrently(spark, (partial(evaluate, name) for name in LEARNERS))
    )


@report
def churn_model_evaluation(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute a churn model's confusion matrix, accuracy and ROC AUC on the labelled snapshots."""
    model = load_batch_model(spark, input_dir, model_dir)
    scored = model.score(filter_labelled(read_snapshots(spark, input_dir)))
    return classification_metrics(scored, "churn").drop("brier_score")


def _read_examples_with_holdout(
    spark: SparkSession, input_dir: str, test_share: float, seed: int
) -> tuple[DataFrame, Column]:
    """Return labelled snapshots with no missing features, and a predicate for held-out accounts."""
    examples = drop_missing(
        read_snapshots(spark, input_dir), ["churn", *MODEL_FEATURES]
    )
    return examples, hash_fraction("account_id", seed) <= test_share
