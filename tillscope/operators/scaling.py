"""Z-score standardization (population standard deviation) and principal component analysis."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    lit,
    stddev_pop,
    when,
    zeroifnull,
)

from tillscope.functions.columns import all_not_null
from tillscope.sources.models import Parameters, StoredModel
from tillscope.sources.outputs import Outputs


@dataclass(frozen=True)
class Scaler(StoredModel):
    """A standard scaler holding an ordered list of features and the mean and scale of each.

    A feature with no training values has a mean of None, and its z-scores are null.
    """

    kind: ClassVar[str] = "scaler"
    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    def __post_init__(self) -> None:
        if not len(self.features) == len(self.means) == len(self.scales):
            raise ValueError("a scaler needs one mean and one scale per feature")
        if not all(scale > 0 for scale in self.scales):
            raise ValueError("scales must be positive")

    @classmethod
    def fit(cls, training: DataFrame, features: Sequence[str]) -> Self:
        """Compute each feature's mean and scale, ignoring nulls. Constant features get scale 1."""

        def mean_and_scale(name: str) -> Column:
            value = col(name).cast("double")
            # Comparing min and max is exact, while the stddev of a constant may not be exactly 0.
            has_variance = F.min(value) < F.max(value)
            return array(
                when(has_variance, avg(value)).otherwise(F.min(value)),
                when(has_variance, stddev_pop(value)).otherwise(1.0),
            )

        means, scales = zip(*training.agg(*map(mean_and_scale, features)).collect()[0])
        return cls(tuple(features), means, scales)

    @classmethod
    def identity(cls, features: Sequence[str]) -> Self:
        """Create a no-op scaler for models that use unscaled features."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    @classmethod
    def restore(cls, params: Parameters, artifacts: Outputs) -> Self:
        return cls(
            tuple(params["features"]), tuple(params["means"]), tuple(params["scales"])
        )

    def z_scores(self) -> list[Column]:
        """Return one z-score expression per feature, in feature order."""
        return [
            (col(name).cast("double") - lit(mean)) / scale
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def is_complete(self) -> Column:
        """Return a predicate that is true when every feature is non-null."""
        return all_not_null(self.features)

    def vector(self) -> Column:
        """Assemble the z-scores into an MLlib vector, replacing nulls with 0."""
        return array_to_vector(array(*map(zeroifnull, self.z_scores())))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `<feature>_z` column for every feature."""
        return df.withColumns(
            {f"{name}_z": z for name, z in zip(self.features, self.z_scores())}
        )


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a scaler on the DataFrame and add its z-scores. The input is scanned twice."""
    return Scaler.fit(df, features).transform(df)


def weighted_sum(
    values: Sequence[Column], weights: Sequence[float], start: float = 0.0
) -> Column:
    """Return `start` plus the weighted sum of the values, accumulated from left to right."""
    terms = (
        value * float(weight) for value, weight in zip(values, weights, strict=True)
    )
    return sum(terms, lit(float(start)))


def pca_projection(df: DataFrame, scaler: Scaler, n_components: int = 2) -> DataFrame:
    """Project the centred, scaled features onto their principal components as `pc1`, `pc2`, etc.

    The covariance matrix, with one entry per feature pair, is computed in a single aggregation.
    Each component is signed so that its largest loading is positive. Features must not be null.
    """
    values = scaler.z_scores()
    if not 1 <= n_components <= len(values):
        raise ValueError(f"components must be from 1 to {len(values)}")
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    means, upper_triangle = df.agg(
        array(*(zeroifnull(avg(value)) for value in values)),
        array(*(zeroifnull(covar_pop(values[i], values[j])) for i, j in pairs)),
    ).collect()[0]
    covariance = np.zeros((len(values), len(values)))
    covariance[tuple(zip(*pairs))] = upper_triangle
    principal_axes = np.linalg.eigh(covariance, UPLO="U").eigenvectors.T[::-1]

    centred = [value - mean for value, mean in zip(values, means)]
    return df.withColumns(
        {
            f"pc{index}": weighted_sum(
                centred, axis * np.sign(axis[np.abs(axis).argmax()])
            )
            for index, axis in enumerate(principal_axes[:n_components], start=1)
        }
    )
