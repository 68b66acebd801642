"""Tests for language identification on synthetic languages and accuracy on held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import rows
from tests.llm.corpora import generate_edge_case_rows, generate_text
from tillscope.llm import corpus, queries
from tillscope.llm.language import (
    NUM_FEATURES,
    TrainingConfig,
    Vectors,
    train_language_model,
)
from tillscope.llm.letters import folding_table

LABELLED_SCHEMA = "text string, lang string"
# The second language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi ren tu"),
    ("bb", "sch ung ver ei"),
    ("bb", "жа ло ви ски"),
]


@pytest.fixture(scope="module")
def model(frame):
    train_rows = [
        (generate_text(80, seed, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES
        for seed in range(60)
    ]
    train_rows += [
        (None, "aa"),
        ("123", "cc"),
        (generate_text(80, 0), None),
        train_rows[0],
    ]
    return train_language_model(frame(train_rows, LABELLED_SCHEMA))


def test_tf_idf_weights_match_reference_ngram_counts():
    texts = ["Abc, abc  AB!", "", "7", "é", "the theme.\n"]
    vectors = Vectors.of_grams(pa.array(texts), folding_table()).unit_tf_idf(
        np.ones(NUM_FEATURES)
    )
    for text, (_, weights) in zip(texts, vectors, strict=True):
        normalised = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        ngram_counts = Counter(
            normalised[i : i + n]
            for n in (2, 3)
            for i in range(len(normalised) - n + 1)
        )
        expected = np.array(
            sorted(1 + math.log(count) for count in ngram_counts.values())
        )
        np.testing.assert_allclose(
            np.sort(weights), expected / np.linalg.norm(expected), rtol=1e-6
        )


def test_learns_separate_centroid_per_script(model, numbered):
    predictions_df = model.predict(
        numbered(
            [generate_text(300, 99, syllables) for _, syllables in LANGUAGE_SYLLABLES]
        )
    )
    assert rows(predictions_df, "doc_id", "lang") == [(0, "aa"), (1, "bb"), (2, "bb")]
    # A single centroid midway between two scripts would have cosine similarity <= 0.71 to each.
    assert min(rows(predictions_df, "score")) > (0.9,)
    assert set(model.languages) == {"aa", "bb"}


def test_rejects_unknown_language(model, numbered):
    predictions_df = model.predict(
        numbered([generate_text(80, 1, "xy qo ka pff"), "ωψχ"])
    )
    assert rows(predictions_df, "lang", "rejected") == [("und", True)] * 2
    assert predictions_df.filter("nearest_lang = 'und'").isEmpty()


def test_nearest_language_is_undetermined_only_for_texts_without_letters(
    model, awkward, no_docs
):
    predictions_df = model.predict(awkward)
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(
        generate_edge_case_rows()
    )
    non_alpha_texts = [
        text
        for _, text in generate_edge_case_rows()
        if not any(map(str.isalpha, text or ""))
    ]
    undetermined = rows(
        predictions_df.filter("nearest_lang = 'und'"), "score", "rejected"
    )
    assert undetermined == [(0, True)] * len(non_alpha_texts)
    assert rows(model.predict(no_docs)) == []


def test_predicts_undetermined_with_empty_training_set(frame, numbered):
    model = train_language_model(frame([], LABELLED_SCHEMA))
    assert rows(model.predict(numbered(["text"]))) == [(0, "und", 0, True, "und")]


def test_trains_on_duplicate_texts_and_breaks_ties_by_language_order(frame, numbered):
    train_rows = [("same text", "bb"), ("same text", "aa")] * 50
    model = train_language_model(
        frame(train_rows, LABELLED_SCHEMA), TrainingConfig(sample_rows=1)
    )
    assert model.languages == ["aa", "bb"]
    assert rows(model.predict(numbered(["Same text!"])), "lang") == [("aa",)]


def test_sampling_includes_rare_language_regardless_of_partitioning(frame):
    (_, common), (_, rare), _ = LANGUAGE_SYLLABLES
    train_rows = [(generate_text(10, seed, common), "aa") for seed in range(3000)] + [
        (generate_text(10, 0, rare), "bb")
    ]
    first_model, second_model = (
        train_language_model(
            frame(train_rows, LABELLED_SCHEMA).repartition(num_partitions),
            TrainingConfig(sample_rows=5),
        )
        for num_partitions in (1, 7)
    )
    assert first_model.languages == second_model.languages == ["aa", "bb"]
    np.testing.assert_array_equal(first_model.centroids, second_model.centroids)


def test_raises_on_too_many_languages(frame):
    with pytest.raises(ValueError, match="languages at most"):
        train_language_model(
            frame([("text", f"{i}") for i in range(300)], LABELLED_SCHEMA)
        )


def test_meets_accuracy_target_on_held_out_documents(spark, larger_sample_dir):
    predictions_df = queries.document_languages(spark, larger_sample_dir)
    for doc_id, held_out in rows(predictions_df, "doc_id", "held_out"):
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
    held_out_df = predictions_df.filter("held_out").join(
        corpus.read(spark, larger_sample_dir), "doc_id"
    )
    assert held_out_df.filter("lang = lang_pred").count() >= 0.98 * held_out_df.count()
    assert held_out_df.filter("rejected").count() <= 0.05 * held_out_df.count()


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    lang = when(corpus.in_fold(*queries.LANGUAGE_TEST_FOLD), "leak").otherwise(
        col("lang")
    )
    relabelled_df = corpus.read(spark, sample_dir).withColumn("lang", lang)
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.document_languages(spark, str(tmp_path))
    assert rows(predictions_df) == rows(queries.document_languages(spark, sample_dir))
