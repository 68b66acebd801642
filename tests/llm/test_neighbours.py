"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.helpers import rows
from tillscope.llm import corpus, queries
from tillscope.llm.dimension_scan import (
    ColumnBlocks,
    TopKNeighbours,
    Rotation,
    scan_inverted_list,
)
from tillscope.llm.neighbours import SearchConfig, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Compute recall@k, asserting that the returned scores are exact and correctly ranked."""
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and sorted(
            actual_scores, reverse=True
        ) == list(actual_scores)
        np.testing.assert_allclose(
            actual_scores, scores[list(ids)], rtol=1e-12, atol=1e-14
        )
        hits += np.sum(scores[list(set(ids))] >= np.sort(scores)[-k] - 1e-12)
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(
    "kind", ["isotropic", "clustered", "uneven norms", "one common vector"]
)
def test_recall_across_multiple_shards_and_query_batches(frame, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 64))
    if kind == "clustered":
        vectors += 2 * rng.normal(size=(30, 64))[np.arange(3000) % 29]
    elif kind == "uneven norms":
        vectors *= rng.lognormal(0, 1, (3000, 1))
    elif kind == "one common vector":
        vectors[::3] = vectors[0]
    vectors_df = frame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    config = SearchConfig(
        shard_rows=700, task_queries=60, block_dimensions=16, test_queries=64
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, config
    )
    assert compute_recall(rows(neighbours_df), vectors, range(0, 3000, 20), 10) >= 0.9


def test_prunes_most_candidates_with_minimal_recall_loss():
    vectors = np.random.default_rng(1).normal(size=(20_000, 128))
    rotation = Rotation.random(128, 32, significance=0.002, seed=0)
    blocks = ColumnBlocks(np.arange(len(vectors)), vectors, rotation)
    top_k = TopKNeighbours(50, 10)
    query_indices = np.arange(50)
    assert scan_inverted_list(
        blocks, query_indices, blocks, blocks.ids, rotation, top_k
    ) < 0.05 * 50 * len(vectors)
    ground_truth = np.argsort(-vectors[:50] @ vectors.T, axis=1)[:, 1:11]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, top_k.ids)
            ]
        )
        >= 0.98
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(frame):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, -1.0]),
        (5, [-1.0]),
        (5, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    input_rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = frame(
        [(*row, "x", "y") for row in input_rows],
        f"{VECTORS_SCHEMA}, list string, score string",
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    )
    assert rows(neighbours_df) == [
        (0, 1, 4, 2),
        (0, 2, 9, 2),
        (0, 3, 5, -1),
        (0, 4, 5, -1),
    ]


def test_returns_k_neighbours_for_outlier_query(frame):
    rng = np.random.default_rng(2)
    vectors = np.repeat(np.eye(64)[:30], 40, axis=0) + rng.normal(0, 0.001, (1200, 64))
    vectors[0] = -vectors[1:].mean(axis=0)
    vectors_df = frame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df, 20, SearchConfig(list_recall=0.5)
    )
    assert rows(
        neighbours_df.groupBy("query_id").count().select("count").distinct()
    ) == [(20,)]
    assert neighbours_df.count() == 20 * len(vectors)


def test_skips_unprobed_shards(frame):
    noise = np.random.default_rng(3).normal(0, 0.01, (400, 8))
    vectors = np.repeat(np.eye(8), 50, axis=0) + noise
    vectors_df = frame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), 5, SearchConfig(shard_rows=30)
    )
    assert compute_recall(rows(neighbours_df), vectors, range(1), 5) == 1


def test_returns_no_neighbours_for_empty_or_single_vector_input(frame):
    single_row_df = frame([(0, [1.0])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert rows(find_nearest_neighbours(vectors_df, queries_df)) == []


def test_similar_embeddings_query_meets_recall_target(spark, larger_sample_dir):
    embedding_rows = rows(
        corpus.read(spark, larger_sample_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([embedding for _, embedding in embedding_rows])
    results = rows(queries.similar_embeddings(spark, larger_sample_dir))
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9
