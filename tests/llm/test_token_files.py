"""Tests for ORC token files: lossless round trip, file layout and data skipping by document ID."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import sort_rows, get_records_read_per_stage, rows
from tests.llm.corpora import generate_edge_case_rows
from tillscope.llm import corpus, queries
from tillscope.llm.token_files import OrcLayout, read_token_files, write_token_files
from tillscope.sources import editions


def test_round_trip_preserves_all_rows_in_doc_id_order(
    spark, as_if_large, awkward, word_tokenizer, library_ids, tmp_path
):
    write_token_files(awkward, word_tokenizer, str(tmp_path), end_id=1)
    actual = rows(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    offsets, lengths, doc_ids, token_ids = map(list, zip(*actual))
    expected = [
        (n, library_ids(word_tokenizer, text) + [1])
        for n, text in generate_edge_case_rows()
    ]
    assert sort_rows(zip(doc_ids, token_ids)) == sort_rows(expected)
    assert doc_ids == [doc_id for doc_id, _ in sort_rows(expected)]
    assert lengths == list(map(len, token_ids)) and offsets == [
        0,
        *accumulate(lengths[:-1]),
    ]


def test_rerun_overwrites_files(spark, numbered, no_docs, word_tokenizer, tmp_path):
    for docs, expected in [(numbered([""]), [(0, 0, 1, [7])]), (no_docs, [])]:
        write_token_files(docs, word_tokenizer, str(tmp_path), end_id=7)
        assert rows(read_token_files(spark, str(tmp_path))) == expected


@pytest.fixture(scope="module")
def even_ids(spark, word_tokenizer, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    docs = spark.range(0, 60_000, 2).select(
        col("id").alias("doc_id"), F.hash("id").alias("text")
    )
    write_token_files(
        docs, word_tokenizer, output_dir, 1, OrcLayout(stripe_bytes=64 << 10)
    )
    return output_dir


def test_files_have_stripes_and_row_indexes(even_ids, spark):
    paths = Path(editions.current(spark, even_ids)).glob("tokens.orc/*.orc")
    files = [orc.ORCFile(path) for path in paths]
    assert sum(file.nrows for file in files) == 30_000
    assert sum(file.nstripes for file in files) > len(files)
    # ORC 0.12 and later encode integers with RLE v2.
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }


def test_stripes_are_read_in_parallel(even_ids, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    tokens_df = read_token_files(session, even_ids)
    assert tokens_df.select(spark_partition_id()).distinct().count() > len(
        tokens_df.inputFiles()
    )


@pytest.mark.parametrize(("doc_id", "most"), [(30_500, 1100), (30_501, 100)])
def test_lookup_skips_row_groups_using_index_and_bloom_filter(
    even_ids, spark, doc_id, most
):
    lookup_df = read_token_files(spark, even_ids).filter(col("doc_id") == doc_id)
    assert sum(get_records_read_per_stage(spark, lookup_df.collect)) < most
    assert lookup_df.count() == (doc_id % 2 == 0)


def test_query_reports_offsets_and_checksums(
    spark, sample_dir, word_tokenizer, library_ids
):
    expected, offset = [], 0
    for doc_id, text in rows(corpus.read(spark, sample_dir), "doc_id", "text"):
        token_ids = np.array(library_ids(word_tokenizer, text) + [1], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert rows(queries.token_file_round_trip(spark, sample_dir)) == expected
