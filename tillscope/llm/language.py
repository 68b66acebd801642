"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Training
texts are clustered per language to support multiple scripts or registers, and a text is assigned
the language of the centroid with the highest cosine similarity. It is rejected as unknown if its
distance to that centroid exceeds a high quantile of the language's training distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when, xxhash64

from tillscope.errors import require_columns
from tillscope.llm import corpus
from tillscope.llm.batches import (
    WorkerSingleton,
    list_parent_indices,
    run_start_mask,
    slice_text_batches,
)
from tillscope.llm.letters import SPACE, code_points, folding_table
from tillscope.operators.ranking import top_n

Batches = Iterator[pa.RecordBatch]

UNDETERMINED = "und"
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
SLICE_BYTES = 1 << 18
KMEANS_ITERATIONS = 10
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting the centroids.

    Document frequencies are computed over all labelled texts. Centroids are fitted on at most
    `sample_rows` texts per language, with a minimum cluster size of `texts_per_centroid`.
    `rejected_share` is the fraction of that sample beyond the language's rejection threshold.
    """

    sample_rows: int = 1000
    centroids: int = 3
    texts_per_centroid: int = 20
    rejected_share: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids (one per column), each with a language and rejection threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    max_distances: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `nearest_lang`, cosine `score`, `rejected` and `lang` for each row.

        `lang` is the nearest language, or `und` if the text is rejected. Texts that are null or
        contain no letters are rejected with score 0 and `und` as the nearest language, as are all
        texts if the model has no centroids. Ties are broken by language in ascending order.
        """
        spark = docs.sparkSession
        broadcast_model = spark.sparkContext.broadcast(vars(self))
        texts = corpus.texts(docs).select(
            "doc_id", when(_has_letter(), col("text")).otherwise("").alias("text")
        )
        predictions = texts.mapInArrow(
            partial(_classify, WorkerSingleton(spark, folding_table), broadcast_model),
            "doc_id long, nearest_lang string, score double, rejected boolean",
        )
        lang = when(col("rejected"), UNDETERMINED).otherwise(col("nearest_lang"))
        return predictions.withColumn("lang", lang)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on rows with a non-null `lang` and at least one letter in `text`."""
    require_columns(docs.columns, ["text", "lang"], "The table of training documents")
    spark = docs.sparkSession
    folding = WorkerSingleton(spark, folding_table)
    labelled = docs.select(
        col("lang").cast("string"), corpus.text_or_empty().alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter())
    sample = _sample_per_language(labelled, config.sample_rows)
    feature_counts = (
        labelled.select("text")
        .mapInArrow(
            partial(_count_document_frequencies, folding),
            "feature long, documents long",
        )
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts[
        "documents"
    ].to_numpy()
    idf = (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        return _fit_language_centroids(texts, folding.get(), idf, config)

    centroid_rows = (
        sample.groupBy("lang")
        .applyInArrow(
            fit_centroids,
            "lang string, number int, centroid binary, max_distance double",
        )
        .collect()
    )
    centroid_rows.sort(key=lambda row: (row.lang, row.number))
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.reshape(-1, NUM_FEATURES).T),
        [row.lang for row in centroid_rows],
        np.array([row.max_distance for row in centroid_rows]),
    )


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR layout: `offsets` delimits each vector's features and weights."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_grams(cls, texts: pa.Array, folding: np.ndarray) -> "Vectors":
        """Count hashed n-grams per text, collapsing consecutive non-letters into one space."""
        codepoints, offsets = code_points(texts)
        folded = folding[codepoints]
        keep_mask = (folded != SPACE) | np.append(False, folded[:-1] != SPACE)
        row_bits = (
            list_parent_indices(offsets)[keep_mask].astype(np.uint32) << FEATURE_BITS
        )
        chars = np.append(np.uint32(SPACE), folded[keep_mask])
        hashes, flat_indices = chars, []
        for length in range(2, MAX_NGRAM_LENGTH + 1):
            hashes = hashes[:-1] * 0x01000193 + chars[length - 1 :]
            # A text's trailing space is also the next text's leading space; n-grams must not cross it.
            end_row_bits = row_bits[length - 2 :]
            within_text = end_row_bits == row_bits[: len(end_row_bits)]
            flat_indices.append(
                (end_row_bits | hashes * 0x9E3779B1 >> 32 - FEATURE_BITS)[within_text]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        run_starts = np.flatnonzero(run_start_mask(flat_indices))
        counts = np.diff(run_starts, append=len(flat_indices))
        flat_indices = flat_indices[run_starts]
        offsets = np.searchsorted(
            flat_indices, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        )
        return cls(flat_indices % NUM_FEATURES, counts.astype(np.float32), offsets)

    def unit_tf_idf(self, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's features and L2-normalised TF-IDF weights, with sublinear TF scaling."""
        weights = (1 + np.log(self.weights)) * idf.take(self.features)
        for start, end in pairwise(self.offsets):
            row_weights = weights[start:end]
            yield self.features[start:end], row_weights / np.sqrt(
                row_weights @ row_weights
            )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_per_language(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct texts per language, taking those with the smallest hashes."""
    hashed = labelled.withColumn("lot", xxhash64("text"))
    distinct_hashes = corpus.materialise(hashed.select("lang", "lot").distinct())
    lang_counts = corpus.materialise(
        distinct_hashes.groupBy("lang").agg(count("*").alias("texts"))
    )
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds {MAX_LANGUAGES} languages at most")
    # Hashes are uniformly distributed, so only the low end of the range needs ranking. With this
    # margin, the probability that the filter leaves too few rows is below 1e-20.
    expected_rank = (col("lot") / 2.0**64 + 0.5) * col("texts")
    candidates = distinct_hashes.join(broadcast(lang_counts), "lang").filter(
        expected_rank <= 2 * max_rows + 64
    )
    sampled_keys = top_n(
        candidates.select("lang", "lot"), ["lot"], max_rows, by=["lang"]
    )
    return hashed.join(broadcast(sampled_keys), ["lang", "lot"]).distinct()


def _cosine_similarities(
    vectors: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _count_document_frequencies(
    folding: WorkerSingleton[np.ndarray], batches: Batches
) -> Batches:
    """Count documents per feature, emitting the total document count as feature `NUM_FEATURES`."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in slice_text_batches(batches, SLICE_BYTES):
        ngrams = Vectors.of_grams(batch["text"], folding.get())
        doc_freqs += np.append(
            np.bincount(ngrams.features, minlength=NUM_FEATURES), len(batch)
        )
    nonzero_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"feature": nonzero_features, "documents": doc_freqs[nonzero_features]}
    )


def _fit_language_centroids(
    texts: pa.Table, folding: np.ndarray, idf: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Run spherical k-means on one language's sample, initialised round-robin in hash order."""
    vectors = [
        vector
        for batch in slice_text_batches(
            texts.sort_by("place").to_batches(), SLICE_BYTES
        )
        for vector in Vectors.of_grams(batch["text"], folding).unit_tf_idf(idf)
    ]
    num_clusters = max(
        min(config.centroids, len(vectors) // config.texts_per_centroid), 1
    )
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)
        sums = sums[
            cluster_sizes >= min(config.texts_per_centroid, cluster_sizes.max())
        ]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = _cosine_similarities(vectors, np.ascontiguousarray(centroids.T))
        assignments = similarities.argmax(axis=1)
    max_distance = np.quantile(
        1.0 - similarities.max(axis=1), 1 - config.rejected_share
    )
    return pa.table(
        {
            "lang": [texts["lang"][0].as_py()] * len(centroids),
            "number": np.arange(len(centroids), dtype=np.int32),
            "centroid": [centroid.tobytes() for centroid in centroids],
            "max_distance": np.full(len(centroids), float(max_distance) + 1e-6),
        }
    )


def _classify(
    folding: WorkerSingleton[np.ndarray], shared: Broadcast, batches: Batches
) -> Batches:
    model = LanguageModel(**shared.value)
    # Append a fallback centroid for `und`, selected only when the text or the model is empty.
    languages = pa.array([*model.languages, UNDETERMINED])
    max_distances = np.append(model.max_distances, 0)
    for batch in slice_text_batches(batches, SLICE_BYTES):
        ngrams = Vectors.of_grams(batch["text"], folding.get())
        similarities = _cosine_similarities(
            list(ngrams.unit_tf_idf(model.idf)), model.centroids
        )
        similarities = np.column_stack([similarities, np.zeros(len(batch))]).clip(0, 1)
        nearest = np.where(
            np.diff(ngrams.offsets) > 0, similarities.argmax(axis=1), len(languages) - 1
        )
        score = similarities.max(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "nearest_lang": languages.take(nearest),
                "score": score,
                "rejected": 1 - score > max_distances[nearest],
            }
        )
