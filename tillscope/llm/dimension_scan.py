"""Inverted list scan with early pruning of unlikely nearest neighbour candidates.

Vectors are normalised, randomly rotated and stored in column blocks. After rotation, the fraction
of a squared distance in the first d of D dimensions follows a Beta(d / 2, (D - d) / 2)
distribution. After each block, a hypothesis test on the partial distance checks whether a candidate
could still enter the query's top k, and later blocks are read only for the remaining candidates
(Gao and Long, "ADSampling", 2023). Candidates that pass every test are scored exactly.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

SEGMENT_ROWS = 512
QUERY_BATCH_SIZE = 512
MAX_BATCH_CELLS = 1 << 20
# Allows for rounding error in partial distances, which are accumulated in single precision.
ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Rotation:
    """A random rotation with block end offsets and an upper bound on the distance share at each."""

    matrix: np.ndarray
    block_ends: np.ndarray
    plausible_shares: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, block_size: int, significance: float, seed: int
    ) -> "Rotation":
        """Create a rotation. Each test prunes a true neighbour with probability <= `significance`."""
        matrix, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        )
        ends = np.arange(block_size, dimensions - 1, block_size)
        quantiles = [
            _beta_quantile(d / 2, (dimensions - d) / 2, 1 - significance) for d in ends
        ]
        return cls(
            matrix, np.append(ends, dimensions), np.array([*quantiles, 1], np.float32)
        )


class ColumnBlocks:
    """Vectors with their normalised, rotated column blocks and per-block squared norms."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: Rotation
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.norms = compute_norms(vectors)
        rotated = (vectors / self.norms[:, None] @ rotation.matrix).astype(np.float32)
        self.blocks = [
            block.copy() for block in np.hsplit(rotated, rotation.block_ends[:-1])
        ]
        self.squares = [np.einsum("ij,ij->i", block, block) for block in self.blocks]


class TopKNeighbours:
    """The running top k candidates per query, ordered by descending score, then ascending id."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge each scored candidate into the top k of the corresponding query in `query_idx`."""
        rows = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([query_idx, np.repeat(rows, k)])
        ids = np.append(ids, self.ids[rows])
        scores = np.append(scores, self.scores[rows])
        order = np.lexsort([ids, -scores, query_idx])
        top_k_idx = order[
            np.searchsorted(query_idx[order], rows)[:, None] + np.arange(k)
        ]
        self.ids[rows], self.scores[rows] = ids[top_k_idx], scores[top_k_idx]


def scan_inverted_list(
    queries: ColumnBlocks,
    query_rows: np.ndarray,
    candidates: ColumnBlocks,
    list_rows: np.ndarray,
    rotation: Rotation,
    top_k: TopKNeighbours,
) -> int:
    """Scan an inverted list and update `top_k` for the queries that probe it.

    Return the number of pairs scored exactly. Candidates with the same id as the query are skipped.
    """
    num_scored = 0
    segments = np.array_split(list_rows, -(-len(list_rows) // SEGMENT_ROWS))
    query_batches = np.array_split(query_rows, -(-len(query_rows) // QUERY_BATCH_SIZE))
    for segment, query_batch in product(segments, query_batches):
        query_idx, candidate_idx = _prune_candidates(
            queries,
            query_batch,
            candidates,
            segment,
            rotation,
            top_k.scores[query_batch, -1],
        )
        ids_differ = queries.ids[query_idx] != candidates.ids[candidate_idx]
        query_idx = query_idx[ids_differ]
        candidate_idx = candidate_idx[ids_differ]
        step = max(MAX_BATCH_CELLS // candidates.vectors.shape[1], 1)
        for start in range(0, len(query_idx), step):
            query_slice = query_idx[start : start + step]
            candidate_slice = candidate_idx[start : start + step]
            scores = inner_products(
                queries.vectors[query_slice], candidates.vectors[candidate_slice]
            )
            top_k.offer(query_slice, candidates.ids[candidate_slice], scores)
        num_scored += len(query_idx)
    return num_scored


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing left to right so equal vectors score identically."""
    return np.cumsum(left * right, axis=1)[:, -1]


def compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, avoiding intermediate overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _prune_candidates(
    queries: ColumnBlocks,
    query_batch: np.ndarray,
    candidates: ColumnBlocks,
    segment: np.ndarray,
    rotation: Rotation,
    kth_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    # dot(a, b) = |a| * |b| * (1 - d^2 / 2), where d is the distance between the unit vectors.
    min_cosines = np.outer(
        kth_scores / queries.norms[query_batch], 1 / candidates.norms[segment]
    )
    max_sq_dist = (2 - 2 * min_cosines.clip(-1e9, 1e9)).astype(np.float32)
    partial_sq_dist = (
        queries.squares[0][query_batch, None] + candidates.squares[0][segment]
    )
    partial_sq_dist -= (
        2 * queries.blocks[0][query_batch] @ candidates.blocks[0][segment].T
    )
    keep_idx = np.flatnonzero(
        partial_sq_dist
        <= max_sq_dist * rotation.plausible_shares[0] + ROUNDING_TOLERANCE
    )
    query_idx = query_batch[keep_idx // len(segment)]
    candidate_idx = segment[keep_idx % len(segment)]
    partial_sq_dist = partial_sq_dist.take(keep_idx)
    max_sq_dist = max_sq_dist.take(keep_idx)
    for block_idx, max_share in enumerate(rotation.plausible_shares[1:], 1):
        query_block = queries.blocks[block_idx].take(query_idx, 0)
        candidate_block = candidates.blocks[block_idx].take(candidate_idx, 0)
        partial_sq_dist += (
            queries.squares[block_idx][query_idx]
            + candidates.squares[block_idx][candidate_idx]
        )
        partial_sq_dist -= 2 * np.einsum("ij,ij->i", query_block, candidate_block)
        keep_idx = np.flatnonzero(
            partial_sq_dist <= max_sq_dist * max_share + ROUNDING_TOLERANCE
        )
        query_idx = query_idx[keep_idx]
        candidate_idx = candidate_idx[keep_idx]
        partial_sq_dist = partial_sq_dist[keep_idx]
        max_sq_dist = max_sq_dist[keep_idx]
    return query_idx, candidate_idx


def _beta_quantile(
    a: float, b: float, probability: float, num_bins: int = 20_000
) -> float:
    midpoints = (np.arange(num_bins) + 0.5) / num_bins
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return (
        np.searchsorted(cumulative_mass, probability * cumulative_mass[-1]) + 1
    ) / num_bins
