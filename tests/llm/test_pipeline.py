"""Tests for the corpus pipeline using injected cases. The toxic word and email are synthetic."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm.corpora import generate_text
from tillscope.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_TEXTS = {doc_id: generate_text(60 + doc_id, doc_id) for doc_id in range(60)}
TOXIC_TEXTS = {
    doc_id: f"{generate_text(40, doc_id)} zorbnik {generate_text(9, 0)}"
    for doc_id in range(100, 125)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1].replace(" ", "  "),
    201: CLEAN_TEXTS[2],
    202: f"{CLEAN_TEXTS[50]} postscript",
    203: "write to kami@example.org today",
    204: None,
    205: generate_text(3000, 205),
}


def write_tables(
    frame, data_dir, texts: dict[int, str | None], labelled_ids: list[int]
) -> str:
    docs = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    frame(docs + docs[:1], DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = frame(
        [(n, int(n in TOXIC_TEXTS)) for n in labelled_ids], "doc_id long, toxic int"
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    return write_tables(
        frame,
        path,
        CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS,
        [*CLEAN_TEXTS, *range(100, 120)],
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs, dropped_ids = corpus.read(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = corpus.materialise(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids[name], docs = [doc_id for (doc_id,) in rows(dropped_df)], output_df
    assert dropped_ids == {
        "toxicity": list(TOXIC_TEXTS),
        "exact_dedup": [0, 1, 201],
        "near_dedup": [202],
        "pii": [],
    }
    assert rows(docs.filter("doc_id = 203"), "text", "n_chars") == [
        ("write to [email] today", 22)
    ]


def test_run_packs_filtered_and_redacted_documents(
    spark, folder, word_tokenizer, library_ids
):
    packed_df = corpus_pipeline.run(spark, folder)
    expected_doc_ids = sorted({*CLEAN_TEXTS, *INJECTED_TEXTS} - {1, 201, 202})
    assert [
        doc_id for (doc_id,) in rows(packed_df.filter("piece = 0"), "doc_id")
    ] == expected_doc_ids
    token_ids = np.array(
        library_ids(word_tokenizer, "write to [email] today") + [0], "<u4"
    )
    assert rows(packed_df.filter("doc_id = 203"), "ids_crc32") == [
        (zlib.crc32(token_ids),)
    ]


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(frame, tmp_path, {}, []))) == []
