"""NumPy reference implementations of the model evaluation metrics."""

import numpy as np
from pyspark.sql import DataFrame


def matrix(df: DataFrame, *columns: str) -> np.ndarray:
    """Collect the given columns into a float64 array of shape (rows, columns)."""
    table = df.select(*(df[name].cast("double") for name in columns)).toArrow()
    return np.column_stack([column.to_numpy() for column in table.columns])


def z_scores(points: np.ndarray) -> np.ndarray:
    std = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(std > 0, std, 1)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iterations: int = 300
) -> np.ndarray:
    """Run Lloyd's algorithm and return the cluster labels. Empty clusters keep their centroids."""
    centroids, labels = centroids.copy(), None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = nearest(points, centroids)
        if np.array_equal(previous_labels, labels):
            break
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_known_cost(points: np.ndarray, k: int, num_restarts: int = 40) -> float:
    """Return the lowest within-cluster sum of squares across k-means++ restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        costs.append(cost(points, run_lloyd_kmeans(points, centroids)))
    return min(costs)


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC over all positive-negative pairs, counting ties as 0.5."""
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
