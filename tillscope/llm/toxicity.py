"""Toxicity detection with multiple-instance learning: train on document labels, score sentences.

Each sentence is scored by a logistic model over its words and their stems, and a document is toxic
if any of its sentences is (noisy-or). Maximising the likelihood of the document labels attributes
them to the toxic sentences, so the model can locate those sentences and their scores are not
diluted by surrounding harmless text. A single leak term per document accounts for labels that no
sentence explains. Harmless sentences therefore contribute nothing, and length alone never makes a
document toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tillscope.errors import require_columns
from tillscope.llm import corpus
from tillscope.llm.batches import (
    WorkerSingleton,
    to_list_array,
    list_offsets,
    list_parent_indices,
    run_start_mask,
    slice_text_batches,
)
from tillscope.llm.letters import SPACE, code_points, folding_table

Batches = Iterator[pa.RecordBatch]

STEM_LENGTHS = (4, 5, 6)
# Sentence terminators: STOPS apply only when followed by whitespace, BREAKS always apply.
STOPS, BREAKS = ".!?", "\n。！？"
SLICE_BYTES = 2 << 20
# The log-odds of a sentence with no features.
SENTENCE_BIAS = -12.0
# The prior mean of a weight is PRIOR_SLOPE * max(feature's log odds ratio - PRIOR_FLOOR, 0).
PRIOR_SLOPE, PRIOR_FLOOR = 3.0, 1.7
ASSESSMENT_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Training uses at most `sample_rows` labelled documents. The features are the `max_features`
    words and stems most associated with toxic documents, among those with a G statistic of at least
    `min_evidence`. `penalty` is the L2 regularisation strength towards a prior based on the odds
    ratio, so an insult keeps its weight even if it always co-occurs with others in the examples.
    """

    sample_rows: int = 30_000
    max_features: int = 4096
    min_evidence: float = 8.0
    penalty: float = 0.03
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model with a sentence log-odds weight per word or stem. Stems end in `-`.

    `leak` is the probability that a document is toxic when none of its sentences indicates it.
    """

    features: list[str]
    weights: np.ndarray
    leak: float

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return each row's `doc_id`, `score`, and the sentences scoring at least `threshold`.

        `offending` holds each such sentence's `start` and exclusive `end` in code points, and its
        `score`. Texts without words, including null and empty ones, have no sentences and score
        `leak`.
        """
        scored = corpus.texts(docs).select(
            "doc_id", self._assess(docs, threshold).alias("found")
        )
        return scored.select("doc_id", "found.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        return docs.filter(self._assess(docs, threshold)["score"] < threshold)

    def _assess(self, docs: DataFrame, threshold: float) -> Column:
        folding = WorkerSingleton(docs.sparkSession, folding_table)

        def assess(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches(
                [pa.record_batch({"text": texts})], SLICE_BYTES
            )
            parsed = (Sentences.of(batch["text"], folding.get()) for batch in batches)
            return pa.concat_arrays(
                [self._assessed(sentences, threshold) for sentences in parsed]
            )

        return arrow_udf(assess, ASSESSMENT_SCHEMA)(corpus.text_or_empty())

    def _assessed(self, sentences: "Sentences", threshold: float) -> pa.StructArray:
        sentence_ids, feature_ids = sentences.matches(self.features)
        hazards = _hazards(
            np.bincount(sentence_ids, self.weights[feature_ids], len(sentences.text))
        )
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= threshold)
        offending = pa.StructArray.from_arrays(
            [sentences.start[flagged], sentences.end[flagged], scores[flagged]],
            ["start", "end", "score"],
        )
        offsets = np.searchsorted(
            sentences.text[flagged], np.arange(sentences.texts + 1)
        )
        prob_all_clean = np.exp(-np.bincount(sentences.text, hazards, sentences.texts))
        doc_scores = 1 - (1 - self.leak) * prob_all_clean
        return pa.StructArray.from_arrays(
            [doc_scores, to_list_array(offending, offsets)], ["score", "offending"]
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Conflicting labels resolve to toxic, and only one text is used per `doc_id`. If either class
    has no examples, the returned model scores every document as non-toxic.
    """
    folding = WorkerSingleton(docs.sparkSession, folding_table)
    examples = _sample_training_examples(corpus.texts(docs), labels, config.sample_rows)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel([], np.zeros(0), leak=0.0)
    counts = (
        examples.mapInArrow(
            partial(_count_features, folding), "feature string, n long, toxic long"
        )
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    )
    log_odds = _select_predictive_features(
        counts, class_counts[1] / (class_counts[0] + class_counts[1]), config
    )
    features = list(log_odds)
    prior = PRIOR_SLOPE * (np.array(list(log_odds.values())) - PRIOR_FLOOR).clip(0)
    bags = examples.mapInArrow(
        partial(_build_feature_bags, folding, features),
        "toxic int, matches array<struct<sentence: int, feature: int>>",
    )
    return ToxicityModel(features, *_fit_noisy_or(bags.toArrow(), prior, config))


@dataclass(frozen=True)
class Sentences:
    """Sentence spans and words for a batch of texts. Each span runs from first to last word."""

    texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: pa.DictionaryArray
    sentence_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, folding: np.ndarray) -> "Sentences":
        chars, offsets = code_points(texts)
        folded = folding.take(chars)
        word_bounds = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
        word_starts = word_bounds[::2]
        word_ends = word_bounds[1::2]
        decoded = pa.array([folded.tobytes().decode("utf-32-le").strip(" ")])
        words = (
            pc.ascii_split_whitespace(decoded)
            .flatten()[: len(word_starts)]
            .dictionary_encode()
        )
        stops = _find_char_positions(chars, STOPS)
        terminators = np.concatenate(
            [stops[chars[stops + 1] <= SPACE], _find_char_positions(chars, BREAKS)]
        )
        is_sentence_start = np.zeros(len(word_starts) + 1, bool)
        is_sentence_start[np.append(np.searchsorted(word_starts, terminators), 0)] = (
            True
        )
        sentence_bounds = np.flatnonzero(is_sentence_start)
        start = word_starts[sentence_bounds[:-1]]
        end = word_ends[sentence_bounds[1:] - 1]
        text_ids = np.searchsorted(offsets, start, "right") - 1
        start = start - offsets[text_ids]
        end = end - offsets[text_ids]
        return cls(
            len(texts),
            text_ids,
            start,
            end,
            words,
            list_parent_indices(sentence_bounds),
        )

    def word_features(self) -> Iterator[pa.StringArray]:
        """Yield the distinct words, then their stems per length (null if a word is too short)."""
        vocabulary = self.words.dictionary
        yield vocabulary
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(vocabulary, stem_length, 1 << 31, "-")
            yield pc.if_else(
                pc.greater_equal(pc.utf8_length(vocabulary), stem_length), stems, None
            )

    def matches(self, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, feature index) matches as two arrays."""
        feature_set = pa.array(features, pa.string())
        pairs = []
        for candidates in self.word_features():
            feature_ids = (
                pc.index_in(candidates, value_set=feature_set).fill_null(-1).to_numpy()
            )
            feature_ids = feature_ids.take(self.words.indices.to_numpy())
            hits = np.flatnonzero(feature_ids >= 0)
            pairs.append(
                self.sentence_of_word[hits].astype(np.int64) << 32 | feature_ids[hits]
            )
        return np.divmod(_distinct_values(np.concatenate(pairs)), 1 << 32)


def _find_char_positions(chars: np.ndarray, targets: str) -> np.ndarray:
    return np.concatenate([np.flatnonzero(chars == ord(target)) for target in targets])


def _distinct_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash and return one `toxic` label per `text`."""
    require_columns(labels.columns, ["doc_id", "toxic"], "The table of labels")
    valid_labels = corpus.materialise(
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter by hash bucket so the task that applies the limit does not receive every label.
    bucket = pmod(xxhash64("doc_id"), lit(valid_labels.count() + 1))
    sampled = (
        valid_labels.filter(bucket < 2 * max_rows)
        .orderBy(bucket, "doc_id")
        .limit(max_rows)
    )
    return corpus.materialise(
        texts.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_features(folding: WorkerSingleton[np.ndarray], batches: Batches) -> Batches:
    """Yield each feature's document frequency per batch, overall and among toxic documents."""
    for batch in slice_text_batches(batches, SLICE_BYTES):
        sentences = Sentences.of(batch["text"], folding.get())
        word_text_ids = sentences.text[sentences.sentence_of_word]
        for features in sentences.word_features():
            encoded = features.dictionary_encode(null_encoding="encode")
            codes = encoded.indices.take(sentences.words.indices).to_numpy()
            text_ids, feature_ids = np.divmod(
                _distinct_values(word_text_ids << 32 | codes), 1 << 32
            )
            toxic_feature_ids = feature_ids[batch["toxic"].to_numpy()[text_ids] == 1]
            yield pa.record_batch(
                {
                    "feature": encoded.dictionary,
                    "n": np.bincount(feature_ids, minlength=len(encoded.dictionary)),
                    "toxic": np.bincount(
                        toxic_feature_ids, minlength=len(encoded.dictionary)
                    ),
                }
            ).drop_null()


def _select_predictive_features(
    counts: DataFrame, base_rate: float, config: TrainingConfig
) -> dict[str, float]:
    """Return smoothed log odds ratios of significant features that at least triple toxic odds."""
    n_toxic = col("toxic")
    n_clean = col("n") - col("toxic")

    def g_test_term(count: Column, rate: float) -> Column:
        return when(count > 0, 2 * count * log(count / (col("n") * rate))).otherwise(0)

    g_statistic = g_test_term(n_toxic, base_rate) + g_test_term(n_clean, 1 - base_rate)
    selected = (
        counts.filter(n_toxic * (1 - base_rate) >= 3 * n_clean * base_rate)
        .filter(g_statistic >= config.min_evidence)
        .orderBy(g_statistic.desc(), "feature")
        .limit(config.max_features)
    )
    odds_ratio = (n_toxic / base_rate + 2) / (n_clean / (1 - base_rate) + 2)
    return dict(selected.select("feature", log(odds_ratio)).collect())


def _build_feature_bags(
    folding: WorkerSingleton[np.ndarray], features: list[str], batches: Batches
) -> Batches:
    """Yield each example's label and its (sentence, feature) matches."""
    for batch in slice_text_batches(batches, SLICE_BYTES):
        sentences = Sentences.of(batch["text"], folding.get())
        sentence_ids, feature_ids = sentences.matches(features)
        matches = pa.StructArray.from_arrays(
            [sentence_ids.astype(np.int32), feature_ids.astype(np.int32)],
            ["sentence", "feature"],
        )
        offsets = np.searchsorted(
            sentences.text[sentence_ids], np.arange(len(batch) + 1)
        )
        yield pa.record_batch(
            {"toxic": batch["toxic"], "matches": to_list_array(matches, offsets)}
        )


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return -log(1 - p) per sentence, which is additive over a document and 0 with no features."""
    return np.logaddexp(0, SENTENCE_BIAS + weight_sums) - np.logaddexp(0, SENTENCE_BIAS)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_noisy_or(
    bags: pa.Table, prior: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak by maximising the noisy-or likelihood with Adam."""
    matches = bags["matches"].combine_chunks()
    match_bag_ids = list_parent_indices(list_offsets(matches))
    feature_ids = matches.flatten().field("feature").to_numpy()
    is_new_sentence = run_start_mask(match_bag_ids) | run_start_mask(
        matches.flatten().field("sentence").to_numpy()
    )
    sentence_ids = np.cumsum(is_new_sentence) - 1
    bag_ids = match_bag_ids[is_new_sentence]
    is_toxic = bags["toxic"].to_numpy() == 1

    def compute_gradient(weights: np.ndarray, leak_logit: float) -> np.ndarray:
        weight_sums = np.bincount(sentence_ids, weights[feature_ids], len(bag_ids))
        bag_hazards = np.bincount(
            bag_ids, _hazards(weight_sums), len(bags)
        ) + np.logaddexp(0, leak_logit)
        grad_hazards = np.where(is_toxic, -1 / np.expm1(bag_hazards.clip(1e-9, 50)), 1)
        grad_sums = grad_hazards[bag_ids] * _sigmoid(SENTENCE_BIAS + weight_sums)
        grad_weights = np.bincount(feature_ids, grad_sums[sentence_ids], len(prior))
        grad_leak = grad_hazards.sum() * _sigmoid(leak_logit)
        return np.append(grad_weights + config.penalty * (weights - prior), grad_leak)

    params = np.append(prior, -6.0)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.05 * (grad**2 - moment2)
        lr = 0.3 * (1 - step / (config.steps + 1))
        params -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        params[:-1] = params[:-1].clip(0)
    return params[:-1], float(_sigmoid(params[-1]))
