"""Tests for the toxicity model trained on document-level labels. The toxic words are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import when

from tests.brute_force import area_under_curve, matrix
from tests.helpers import data_folder, rows
from tests.llm.corpora import generate_edge_case_rows, generate_text
from tillscope.llm import corpus, queries
from tillscope.llm.toxicity import (
    SENTENCE_BIAS,
    ToxicityModel,
    TrainingConfig,
    train_toxicity_model,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("zorbnik", "Fnaggle", "vux")


@pytest.fixture(scope="module")
def examples(frame, numbered):
    """Documents and labels; every fifth document has one toxic word at an unlabelled position."""
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(rng.randint(20, 300), doc_id).split(" ")
        if doc_id % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (400, 0), (401, 1), (9999, 1), labels[5]]
    return numbered([*texts, None, ""]), frame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples) -> ToxicityModel:
    return train_toxicity_model(*examples)


def test_document_score_is_noisy_or_of_sentence_scores(numbered):
    model = ToxicityModel(["vux"], np.array([-SENTENCE_BIAS]), leak=0.1)
    result = model.score(
        numbered(["Fine. So VUX vux!\n\n\U0001f600 vux, 3.5 times"])
    ).first()
    assert result.score == pytest.approx(1 - 0.9 * 0.5 * 0.5, abs=1e-4)
    spans = [(start, end, round(score, 4)) for start, end, score in result.offending]
    assert spans == [(6, 16, 0.5), (21, 35, 0.5)]


def test_locates_single_toxic_sentence_in_long_text(model, numbered):
    clean_text = generate_text(20_000, 1)
    sentence = "Lo zorbnik kami"
    text = f"{clean_text}. {sentence}! {clean_text}"
    toxic, clean = model.score(numbered([text, clean_text])).orderBy("doc_id").collect()
    assert toxic.score > 0.9 and [text[s.start : s.end] for s in toxic.offending] == [
        sentence
    ]
    assert clean.score < 0.3 and clean.offending == []


def test_detects_unseen_word_form_by_stem(model, numbered):
    assert model.score(numbered(["Ka zorbniks lo."])).first().score > 0.3


def test_edge_case_rows_are_scored_and_retained(model, awkward, no_docs, numbered):
    assert model.score(awkward).filter("score BETWEEN 0 AND 0.3").count() == len(
        generate_edge_case_rows()
    )
    assert rows(model.drop_toxic(awkward)) == rows(awkward)
    no_word_scores = rows(model.score(numbered([None, "", "?!"])), "score", "offending")
    assert no_word_scores == [(pytest.approx(model.leak), [])] * 3
    assert rows(model.drop_toxic(numbered(["vux", "ka"]))) == [(1, "ka")]
    assert rows(model.score(no_docs)) == []


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0)]])
def test_training_without_both_classes_predicts_non_toxic(
    examples, frame, numbered, labels
):
    model = train_toxicity_model(examples[0], frame(labels, LABELS_SCHEMA))
    assert model.score(numbered(["vux"])).first().score < 0.001


def test_predicts_base_rate_without_informative_features(frame, numbered):
    docs = numbered([f"same words {doc_id}" for doc_id in range(10)])
    model = train_toxicity_model(
        docs, frame([(n, int(n < 2)) for n in range(10)], LABELS_SCHEMA)
    )
    assert model.score(docs).first().score == pytest.approx(0.2, abs=0.01)


def test_model_trained_on_label_sample_detects_toxic_words(examples, numbered):
    model = train_toxicity_model(*examples, TrainingConfig(sample_rows=150))
    assert rows(model.drop_toxic(numbered([*TOXIC_WORDS, "ka"]))) == [(3, "ka")]


def test_held_out_auc_and_f1_meet_thresholds(spark):
    data_dir = data_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    test_df = scores_df.join(corpus.read(spark, data_dir, "labels"), "doc_id")
    doc_ids, score, predicted, toxic = matrix(
        test_df, "doc_id", "score", "predicted", "toxic"
    ).T
    assert all(zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in doc_ids)
    assert np.array_equal(predicted, score >= 0.3)
    assert area_under_curve(score, toxic) >= 0.95
    assert 2 * (predicted * toxic).sum() / (predicted + toxic).sum() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, larger_sample_dir):
    docs, labels = (
        corpus.read(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = corpus.in_fold(*queries.TOXICITY_TEST_FOLD)
    flipped = labels.withColumn(
        "toxic", when(is_held_out, 1 - labels.toxic).otherwise(labels.toxic)
    )
    base_model, flipped_model = (
        queries.fit_toxicity_on_training_folds(docs, df) for df in (labels, flipped)
    )
    assert base_model.features == flipped_model.features
    np.testing.assert_allclose(base_model.weights, flipped_model.weights)
