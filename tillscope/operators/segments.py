"""Customer and order segmentation: model fitting, persistence, assignment and profiling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, when

from tillscope.functions.money import total
from tillscope.operators.kmeans import (
    MAX_ITERATIONS,
    fit_kmeans,
    nearest_centre,
    refine_kmeans,
)
from tillscope.operators.ranking import with_share
from tillscope.operators.scaling import Scaler
from tillscope.sources.models import Parameters, StoredModel
from tillscope.sources.outputs import Outputs

ELBOW_KS = range(2, 10)
NO_SEGMENT = -1


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """A scaler and cluster centres in original feature units. Segment IDs are centre indices."""

    kind: ClassVar[str] = "segment"
    scaler: Scaler
    centres: tuple[tuple[float, ...], ...]

    def __post_init__(self) -> None:
        if {len(centre) for centre in self.centres} != {len(self.scaler.features)}:
            raise ValueError("every centre needs one value per feature")

    def segment(self) -> Column:
        """Return the nearest centre's index (the lowest on a tie); null if any feature is null."""
        return when(
            self.scaler.is_complete(), nearest_centre(self.scaler, self.centres).number
        )

    def assign(self, df: DataFrame, name: str = "segment") -> DataFrame:
        """Add a segment ID column. Each row is assigned independently of the others."""
        return df.withColumn(name, self.segment())

    def refit(self, df: DataFrame, max_iterations: int = MAX_ITERATIONS) -> Self:
        """Return a model refitted from the current centres, keeping the scaler and segment IDs."""
        fit = refine_kmeans(
            df, self.scaler, np.array(self.centres, float), max_iterations
        )
        return type(self)(self.scaler, _as_tuples(fit.centres))

    @classmethod
    def restore(cls, params: Parameters, artifacts: Outputs) -> Self:
        return cls(
            Scaler.restore(params["scaler"], artifacts), _as_tuples(params["centres"])
        )


@dataclass(frozen=True)
class SegmentFits:
    """The fitted model and its cost (within-cluster sum of squares) for each candidate k."""

    models: Mapping[int, SegmentModel]
    costs: Mapping[int, float]

    def elbow(self) -> int:
        """Return the k furthest below the line joining the cost curve's endpoints.

        Ties resolve to the smallest k.
        """
        min_k, *inner_ks = sorted(self.costs)
        if len(inner_ks) < 2:
            return min_k
        max_k = inner_ks.pop()
        slope = (self.costs[max_k] - self.costs[min_k]) / (max_k - min_k)
        gaps = {
            k: self.costs[min_k] + slope * (k - min_k) - self.costs[k] for k in inner_ks
        }
        best_k = max(inner_ks, key=gaps.get)
        return best_k if gaps[best_k] > 0 else min_k

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the elbow curve as one row per `k`, with `cost` and `is_elbow`."""
        elbow = self.elbow()
        rows = [
            {"k": k, "cost": cost, "is_elbow": k == elbow}
            for k, cost in self.costs.items()
        ]
        schema = "k int, cost double, is_elbow boolean"
        return spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(1)


def fit_segments(
    df: DataFrame,
    key: str,
    scaler: Scaler,
    ks: Sequence[int],
    rank_by: str,
    starts: int = 10,
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> SegmentFits:
    """Fit k-means for each k, numbering segments from 0 by ascending mean of `rank_by`."""
    fits = fit_kmeans(df, key, scaler, ks, starts, seed, max_iterations)
    models = {}
    for k, fit in fits.items():
        sorted_ids = np.argsort(
            fit.means[:, scaler.features.index(rank_by)], kind="stable"
        )
        non_empty_ids = [
            cluster_id for cluster_id in sorted_ids if fit.sizes[cluster_id]
        ] or [0]
        models[k] = SegmentModel(scaler, _as_tuples(fit.centres[non_empty_ids]))
    return SegmentFits(models, {k: fit.cost for k, fit in fits.items()})


def segment_sizes(customers: DataFrame, segment: str = "segment") -> DataFrame:
    """Return `customer_count` and `customer_share` per segment."""
    sizes = customers.groupBy(segment).agg(count("*").alias("customer_count"))
    return with_share(sizes, "customer_count", "customer_share")


def segment_profile(customers: DataFrame, means: Mapping[str, str]) -> DataFrame:
    """Return the customer count and share, `total_revenue` and feature means per segment.

    `means` maps output column names to features. Means are rounded half-to-even to two decimals.
    """

    def rounded_mean(feature: str) -> Column:
        # Round to 12 decimals first to remove floating-point error that would hide an exact half.
        decimal_mean = avg(col(feature).cast("decimal(34,14)"))
        return bround(F.round(decimal_mean, 12), 2).cast("double")

    profile = customers.groupBy("segment").agg(
        count("*").alias("customer_count"),
        total("revenue").alias("total_revenue"),
        *(rounded_mean(feature).alias(name) for name, feature in means.items()),
    )
    return with_share(profile, "customer_count", "customer_share").select(
        "segment", "customer_count", "customer_share", "total_revenue", *means
    )


def segment_migration(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the customer count and current revenue for each segment transition.

    New customers have a `from_segment` of -1.
    """
    previous_segments = previous.select(key, col("segment").alias("from_segment"))
    transitions = (
        current.join(previous_segments, key, "left")
        .fillna(NO_SEGMENT, ["from_segment"])
        .groupBy("from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("customer_count"), total("revenue").alias("revenue"))
    )
    return with_share(
        transitions, "customer_count", "from_share", by=["from_segment"]
    ).select("from_segment", "to_segment", "customer_count", "from_share", "revenue")


def _as_tuples(centres: Sequence[Sequence[float]]) -> tuple[tuple[float, ...], ...]:
    return tuple(tuple(map(float, centre)) for centre in centres)
