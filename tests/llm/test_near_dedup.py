"""Tests for near-duplicate detection against exact all-pairs Jaccard, and for index guarantees."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_table, sort_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_edge_case_rows,
    generate_text,
)
from tillscope.llm import minhash, near_dedup, queries, queries_sql
from tillscope.llm.components import connected_components
from tillscope.llm.minhash import Similarity, Sketches
from tillscope.llm.near_dedup import drop_near_duplicates, find_near_duplicates

COMPONENT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text: str | None) -> set[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_components(num_nodes: int, edges) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return [min(component) for component in components]


def brute_force_near_duplicates(
    texts: list[str | None], threshold: str
) -> list[tuple[int, int, int]]:
    shingle_sets = list(map(shingles, texts))
    min_jaccard = Fraction(threshold)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and len(a & b) >= min_jaccard * len(a | b)
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            brute_force_components(len(shingle_sets), edges),
        )
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> list[str | None]:
    """Generate many near-threshold variants, small clusters, a long chain and edge-case texts."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(150, 0), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(200, seed), num_edits, rng)
        for seed in range(1, 15)
        for num_edits in (0, 3, 5)
    ]
    chain_words = generate_text(800, 20).split()
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 600, 10)]
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ttwo ",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("threshold", "block_nodes"), [("0.85", 1024), ("0.8", 16)])
def test_components_match_brute_force(numbered, families, threshold, block_nodes):
    docs = numbered(families).repartition(4)
    components_df = find_near_duplicates(
        docs, Similarity(float(threshold)), block_nodes
    )
    assert rows(components_df, *COMPONENT_COLUMNS) == brute_force_near_duplicates(
        families, threshold
    )


def test_similarity_threshold_is_inclusive(numbered):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    docs = numbered(
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 1000),
            make_text("b", 849),
        ]
    )
    actual = rows(find_near_duplicates(docs, Similarity(0.85)), *COMPONENT_COLUMNS)
    assert actual == [(0, 100, 0), (1, 85, 0), (2, 1000, 2), (3, 849, 3)]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_always_share_a_key(chunk_errors):
    similarity = Similarity(0.85, chunk_errors=chunk_errors)
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 1 << 16, (3000, similarity.symbols), dtype=np.uint16)
    # Evenly spaced mismatches are the worst case for the pigeonhole bound.
    base_positions = np.linspace(
        0, similarity.symbols, similarity.radius, endpoint=False
    )
    error_positions = (
        base_positions + rng.uniform(0, 3, (len(signatures), len(base_positions)))
    ).astype(int)
    perturbed = signatures.copy()
    perturbed[np.arange(len(signatures))[:, None], error_positions] ^= 1
    assert (similarity.keys(signatures) == similarity.keys(perturbed)).any(axis=1).all()
    assert not np.isin(
        similarity.keys(signatures), similarity.keys(signatures ^ 1)
    ).any()


def test_signature_distances_match_binomial_assumption():
    def make_text(pair_id: int, num_shingles: int) -> str:
        return " ".join(f"{pair_id}-{i}" for i in range(num_shingles + 4))

    texts = pa.array(
        [
            make_text(pair_id, num_shingles)
            for pair_id in range(1500)
            for num_shingles in (100, 85)
        ]
    )
    similarity = Similarity(0.85)
    sketches = Sketches.of(
        *minhash.hash_shingles(minhash.split_words(texts), 5), similarity
    )
    distances = (sketches.signatures[::2] != sketches.signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(120 * 0.15, rel=0.03)
    assert distances.var() == pytest.approx(120 * 0.15 * 0.85, rel=0.15)
    left_indices = np.arange(0, len(texts), 2)
    assert len(sketches.may_be_near(left_indices, left_indices + 1, similarity)) == len(
        left_indices
    )


def test_large_cluster_requires_few_pair_verifications(numbered, monkeypatch):
    original_confirmed = near_dedup._confirmed
    candidate_counts = []

    def confirmed_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    docs = numbered([f"{generate_text(100, 0)} copy{i}" for i in range(3000)])
    assert rows(find_near_duplicates(docs).groupBy("component_id").count()) == [
        (0, 3000)
    ]
    assert sum(candidate_counts) < 3 * 3000


def make_word_range(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def make_two_duplicate_clusters(cluster_size: int) -> list[str]:
    """Build two near-duplicate clusters with a cross-cluster Jaccard similarity of 352 / 442."""
    base_texts = [make_word_range(0, 400), make_word_range(44, 444)]
    return [f"{base_texts[i // cluster_size]} copy{i}" for i in range(2 * cluster_size)]


def test_avoids_pair_explosion_between_clusters_just_below_threshold(
    numbered, monkeypatch
):
    docs = numbered(make_two_duplicate_clusters(200))
    intermediate_dfs = []
    original_map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(*args):
        intermediate_dfs.append(original_map_in_arrow(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    assert rows(find_near_duplicates(docs).groupBy("component_id").count()) == [
        (0, 200),
        (200, 200),
    ]
    assert max(df.count() for df in intermediate_dfs) < 15 * 400


def test_merges_clusters_connected_by_single_edge(numbered):
    texts = [
        *make_two_duplicate_clusters(100),
        make_word_range(0, 400),
        make_word_range(44, 444),
    ]
    expected = brute_force_near_duplicates(texts, "0.8")
    assert {component for _, _, component in expected} == {0}
    assert (
        rows(find_near_duplicates(numbered(texts), block_nodes=64), *COMPONENT_COLUMNS)
        == expected
    )


def test_returns_one_row_per_edge_case_document(awkward, no_docs):
    expected = [
        (doc_id, len(shingles(text)), doc_id)
        for doc_id, text in generate_edge_case_rows()
    ]
    assert rows(find_near_duplicates(awkward), *COMPONENT_COLUMNS) == sort_rows(
        expected
    )
    assert rows(drop_near_duplicates(no_docs)) == []


def test_keeps_one_row_per_cluster(frame):
    text = generate_text(200, 1)
    input_rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, ""),
        (8, None),
    ]
    docs = frame(
        [(*row, "kept") for row in input_rows], f"{DOCUMENTS_SCHEMA}, row_key string"
    )
    assert rows(drop_near_duplicates(docs)) == [
        (2, f"{text} more", "kept"),
        (7, "", "kept"),
        (8, None, "kept"),
    ]


def test_merges_components_across_partitions(frame):
    nodes = random.Random(2).sample(range(300), 300)
    edges = [*pairwise(nodes[:120]), *((nodes[120], leaf) for leaf in nodes[120:250])]
    edges += zip(nodes[250::2], nodes[251::2])
    components_df = connected_components(
        frame(edges, "a long, b long"), links_per_task=40
    )
    roots = enumerate(brute_force_components(300, edges))
    assert rows(components_df) == [(node, root) for node, root in roots if root != node]


def test_near_duplicates_query_matches_sql(spark, larger_sample_dir, documents_sql):
    expected = documents_sql(larger_sample_dir, queries_sql.NEAR_DUPLICATES)
    assert_same_table(
        queries.near_duplicates(spark, larger_sample_dir).toArrow(), expected
    )
