"""Linear and logistic regression, fitted with MLlib and scored as native column expressions.

Scoring needs no vectors or model object on the executors, and works on streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from tillscope.operators.scaling import Scaler, weighted_sum
from tillscope.sources.models import Parameters, StoredModel
from tillscope.sources.outputs import Outputs


@dataclass(frozen=True)
class LinearModel(StoredModel):
    """A linear model with an intercept and one weight per scaled feature."""

    kind: ClassVar[str] = "linear"
    scaler: Scaler
    weights: tuple[float, ...]
    intercept: float

    def __post_init__(self) -> None:
        if len(self.weights) != len(self.scaler.features):
            raise ValueError("a linear model needs one weight per feature")

    @classmethod
    def constant(cls, features: Sequence[str], value: float) -> Self:
        """Create an intercept-only model, the fallback for empty or degenerate training data."""
        return cls(Scaler.identity(features), (0.0,) * len(features), value)

    @classmethod
    def restore(cls, params: Parameters, artifacts: Outputs) -> Self:
        scaler = Scaler.restore(params["scaler"], artifacts)
        return cls(
            scaler, tuple(map(float, params["weights"])), float(params["intercept"])
        )

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of z-scores; null if any feature is null."""
        return weighted_sum(self.scaler.z_scores(), self.weights, self.intercept)

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add `probability`, the logistic function of the score."""
        return df.withColumn("probability", 1 / (1 + exp(-self.score())))


def fit_least_squares(
    training: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept. Training rows must not contain nulls."""
    scaler = Scaler.fit(training, features)
    if None in scaler.means:
        return LinearModel.constant(features, 0.0)
    return _fit(LinearRegression(labelCol=label), training, scaler)


def fit_logistic(
    training: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression. Training data must have both labels (0 and 1) and no nulls."""
    return _fit(
        LogisticRegression(labelCol=label), training, Scaler.fit(training, features)
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    training: DataFrame,
    scaler: Scaler,
) -> LinearModel:
    label = col(estimator.getLabelCol()).cast("double")
    model = estimator.fit(training.select(scaler.vector().alias("features"), label))
    return LinearModel(scaler, tuple(map(float, model.coefficients)), model.intercept)
