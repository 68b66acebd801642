"""K-means on scaled features: multi-start MLlib fits and warm starts from stored centres.

Distances are Euclidean after dividing each feature by its scale, while centres are kept in the
original feature units. Rows with a null feature are excluded.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
)

from tillscope.operators.scaling import Scaler
from tillscope.parallel import run_concurrently
from tillscope.sources.workspace import cached, checkpointed

MAX_ITERATIONS = 300
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster centres and the statistics from assigning each row to its nearest centre.

    `means` holds the resulting cluster means; an empty cluster keeps its centre. `moved` counts the
    rows reassigned since the previous iteration, or all rows on the first iteration.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float
    moved: int


def nearest_centre(scaler: Scaler, centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the nearest centre's squared `distance` and index (`number`).

    Ties resolve to the lowest index.
    """
    values = _feature_columns(scaler)

    def squared_distance(centre: Sequence[float]) -> Column:
        diffs = [
            (v - float(c)) / s
            for v, c, s in zip(values, centre, scaler.scales, strict=True)
        ]
        return sum((diff * diff for diff in diffs[1:]), diffs[0] * diffs[0])

    candidates = (
        struct(
            squared_distance(centre).alias("distance"), lit(cluster_id).alias("number")
        )
        for cluster_id, centre in enumerate(centres)
    )
    return array_min(array(*candidates))


def fit_kmeans(
    df: DataFrame,
    key: str,
    scaler: Scaler,
    ks: Sequence[int],
    starts: int = 10,
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, ClusteringResult]:
    """Return the lowest-cost fit out of `starts` initializations for each k.

    The initializations run concurrently, each on all rows until convergence. Fewer than k distinct
    points yield fewer centres. `key` uniquely identifies a row and makes the result independent of
    the input partitioning.
    """
    if min(ks) < 2 or starts < 1:
        raise ValueError("k must be at least 2 and starts at least 1")
    spark = df.sparkSession
    points = df.filter(scaler.is_complete()).select(key, *scaler.features)
    with cached(points):
        partitions = math.ceil(points.count() / ROWS_PER_TASK)
        if not partitions:
            return dict.fromkeys(
                ks,
                _assign_clusters(points, scaler, np.zeros((1, len(scaler.features)))),
            )
        sorted_points = points.repartition(partitions, key).sortWithinPartitions(key)
        # MLlib persists the deserialized vectors of an uncached input, but deserializes a cached
        # input on every pass.
        features = checkpointed(sorted_points.select(scaler.vector().alias("features")))
        estimators = [
            KMeans(k=k, seed=seed + run, maxIter=max_iterations)
            for k in ks
            for run in range(starts)
        ]
        fits = run_concurrently(
            spark, (partial(_fit, kmeans, features) for kmeans in estimators)
        )
        best_centres = (
            min(fits[offset : offset + starts], key=lambda fit: fit[0])[1]
            for offset in range(0, len(fits), starts)
        )
        unscaled = (centres * scaler.scales + scaler.means for centres in best_centres)
        assign_jobs = (
            partial(_assign_clusters, points, scaler, centres) for centres in unscaled
        )
        return dict(zip(ks, run_concurrently(spark, assign_jobs)))


def refine_kmeans(
    df: DataFrame,
    scaler: Scaler,
    centres: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
) -> ClusteringResult:
    """Run Lloyd's algorithm from the given centres until convergence, preserving cluster IDs.

    MLlib does not accept initial centres, so each iteration runs as a single aggregation.
    """
    with cached(df.filter(scaler.is_complete()).select(*scaler.features)) as points:
        result = _assign_clusters(points, scaler, centres)
        for _ in range(max_iterations - 1):
            if not result.moved:
                break
            result = _assign_clusters(
                points, scaler, result.means, previous=result.centres
            )
        return result


def _fit(estimator: KMeans, features: DataFrame) -> tuple[float, np.ndarray]:
    """Fit one estimator and return its training cost and scaled centres."""
    model = estimator.fit(features)
    return model.summary.trainingCost, np.array(model.clusterCenters())


def _feature_columns(scaler: Scaler) -> list[Column]:
    return [col(name).cast("double") for name in scaler.features]


def _assign_clusters(
    points: DataFrame,
    scaler: Scaler,
    centres: np.ndarray,
    previous: np.ndarray | None = None,
) -> ClusteringResult:
    previous_cluster = (
        lit(-1) if previous is None else nearest_centre(scaler, previous).number
    )
    clusters = (
        points.withColumn("nearest", nearest_centre(scaler, centres))
        .groupBy("nearest.number")
        .agg(
            count("*"),
            count_if(col("nearest.number") != previous_cluster),
            F.sum("nearest.distance"),
            *map(avg, _feature_columns(scaler)),
        )
    )
    stats = np.column_stack([np.zeros((len(centres), 3)), centres])
    for cluster_id, *values in clusters.collect():
        stats[cluster_id] = values
    sizes, reassigned, costs = stats[:, :3].T
    return ClusteringResult(
        centres, sizes, stats[:, 3:], float(costs.sum()), int(reassigned.sum())
    )
