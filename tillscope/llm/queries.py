"""Queries that run each corpus operator with production settings on an input directory's tables.

Large outputs such as token ids are reported as digests, so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from tillscope.llm import (
    bpe,
    corpus,
    exact_dedup,
    language,
    near_dedup,
    neighbours,
    packing,
    pii,
    pii_patterns,
    token_counts,
    token_files,
    toxicity,
)
from tillscope.llm.minhash import Similarity
from tillscope.llm.tokenizer import tokenizer_path
from tillscope.sources.workspace import make_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Test folds excluded from training, as (number of folds, held-out fold).
LANGUAGE_TEST_FOLD = (3, 1)
TOXICITY_TEST_FOLD = (4, 2)


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which one to keep."""
    groups_df = exact_dedup.find_exact_duplicates(corpus.read(spark, input_dir))
    return groups_df.drop("row_key").withColumnRenamed("digest", "text_sha256")


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode(
        corpus.read(spark, input_dir), tokenizer, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(
    spark: SparkSession, input_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups_df = near_dedup.find_near_duplicates(
        corpus.read(spark, input_dir), Similarity(threshold)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def similar_embeddings(
    spark: SparkSession, input_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Return the k nearest neighbours of each embedding whose id is divisible by `every`."""
    vectors = corpus.read(spark, input_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % every == 0), k
    )


def packed_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(corpus.read(spark, input_dir), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Pack the documents and return their pieces, with token ids replaced by a checksum."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(docs, tokenizer, capacity, end_id)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and the spans that would be redacted."""
    detected_df = pii.detect_pii(corpus.texts(corpus.read(spark, input_dir)))
    kinds = pii_patterns.PII_KINDS
    return detected_df.select(
        "row.doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(kinds), 256).alias("base_sha256"),
        _format_spans(kinds + pii.WORD_KINDS).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    counts_df = token_counts.count_tokens(corpus.read(spark, input_dir), tokenizer)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = corpus.read(spark, input_dir)
    is_held_out = corpus.in_fold(*LANGUAGE_TEST_FOLD)
    model = language.train_language_model(docs.filter(~is_held_out))
    return model.predict(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def token_file_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write token ids as ORC, read them back and return each document's position and checksum.

    If `output_dir` is not set, the files are written to a scratch directory.
    """
    target_dir = output_dir or make_scratch_folder(spark, "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        corpus.read(spark, input_dir), tokenizer, target_dir, end_id
    )
    tokens_df = token_files.read_token_files(spark, target_dir)
    return tokens_df.withColumn("ids_crc32", token_files.ids_crc32(col("ids"))).drop(
        "ids"
    )


def toxicity_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score, prediction at `threshold` and offending sentences."""
    docs = corpus.read(spark, input_dir)
    scores_df = fit_toxicity_on_training_folds(
        docs, corpus.read(spark, input_dir, "labels")
    ).score(docs, threshold)
    return scores_df.select(
        "doc_id",
        corpus.in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        to_json("offending").alias("offending_sentences"),
    )


def fit_toxicity_on_training_folds(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the test fold."""
    return toxicity.train_toxicity_model(
        docs, labels.filter(~corpus.in_fold(*TOXICITY_TEST_FOLD))
    )


def _filter_spans_by_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span["kind"] == kind)


def _format_spans(kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, ordered by kind, then by start."""
    spans = concat(*map(_filter_spans_by_kind, kinds))
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
