"""Count tokens per document without materialising token ids.

A tokenizer first splits a text into pre-tokens (roughly words), then splits each pre-token into
subword pieces. A document's token count is therefore the sum of frequency * piece count over its
pre-tokens, and piece counts only need computing once per distinct pre-token in the corpus.

Frequencies are joined to piece counts in two ways to handle skew. The most frequent pre-tokens are
broadcast and aggregated map-side, which removes most rows and all hot keys from the shuffle. The
long tail uses a shuffle join.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from tokenizers import Tokenizer

from tillscope.llm import corpus
from tillscope.llm.batches import (
    WorkerSingleton,
    to_list_array,
    list_offsets,
    list_parent_indices,
    slice_text_batches,
    get_values_and_offsets,
)
from tillscope.llm.tokenizer import (
    WordCache,
    concat_lists_by_index,
    is_wordwise,
    load_tokenizer,
    read_definition,
)

Batches = Iterator[pa.RecordBatch]

FREQUENCIES_SCHEMA = """doc_id long, n_bytes long, common_tokens long,
    rare array<struct<pre_token: string, frequency: int>>"""


class PreTokenizer:
    """Runs a tokenizer's normalizer and pre-tokenizer, and counts subword pieces with its model."""

    def __init__(self, definition: str) -> None:
        tokenizer = load_tokenizer(definition)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            t.lstrip or t.rstrip or t.single_word or t.normalized for t in added_tokens
        ):
            raise ValueError(
                "Counting needs a tokenizer whose added tokens are matched literally"
            )
        self._model = tokenizer.model
        self._added = {token.content for token in added_tokens}
        split_words = _make_word_splitter(tokenizer, self._added)
        self._words = WordCache(split_words, pa.string(), is_wordwise(definition))

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Pre-tokenize texts and return the pre-token dictionary, indices and per-text offsets."""
        by_word, word_indices, offsets = self._words.split(texts)
        encoded = by_word.flatten().dictionary_encode()
        by_text = concat_lists_by_index(
            to_list_array(encoded.indices, list_offsets(by_word)), word_indices, offsets
        )
        return encoded.dictionary, *get_values_and_offsets(by_text)

    def pieces(self, pre_token: str) -> int:
        """Return the number of tokens the model produces for a pre-token."""
        return 1 if pre_token in self._added else len(self._model.tokenize(pre_token))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_rows: int = 300_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` per row, without adding special tokens.

    `tokenizer_path` points to a tokenizer file. At most `broadcast_rows` pre-tokens of up to 64
    bytes are broadcast; this does not affect the counts. A special token in the text counts as one
    token. Null or empty texts have 0 bytes and 0 tokens. Duplicate rows are counted separately.
    """
    spark = docs.sparkSession
    texts = corpus.texts(docs)
    splitter = WorkerSingleton(spark, PreTokenizer, read_definition(tokenizer_path))
    vocabulary = corpus.materialise(
        texts.select("text")
        .mapInArrow(partial(_count_pre_tokens, splitter), "pre_token string, uses long")
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            partial(_count_pieces, splitter), "pre_token string, uses long, pieces long"
        )
    )
    common = spark.sparkContext.broadcast(
        _select_frequent_pre_tokens(vocabulary, broadcast_rows).toArrow()
    )
    # Materialise so that the generated row ids stay stable if tasks are rerun.
    frequencies = corpus.materialise(
        texts.mapInArrow(
            partial(_compute_frequencies, splitter, common), FREQUENCIES_SCHEMA
        ).withColumn("row", monotonically_increasing_id())
    )
    rare_counts = (
        frequencies.select("row", inline("rare"))
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("common_tokens") + zeroifnull("rare_tokens")
    return frequencies.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _make_word_splitter(
    tokenizer: Tokenizer, added_tokens: set[str]
) -> Callable[[list[str]], list[list[str]]]:
    """Build a function that splits words into pre-tokens, keeping added tokens intact."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    split_on_added = re.compile(f"({added_pattern or '(?!)'})").split

    def split(part: str) -> list[str]:
        if part in added_tokens:
            return [part]
        if normalizer is not None:
            part = normalizer.normalize_str(part)
        if pre_tokenizer is None or not part:
            return [part]
        return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(part)]

    def split_words(words: list[str]) -> list[list[str]]:
        return [
            [token for part in split_on_added(word) for token in split(part)]
            for word in words
        ]

    return split_words


def _select_frequent_pre_tokens(vocabulary: DataFrame, max_rows: int) -> DataFrame:
    """Select up to `max_rows` frequent short pre-tokens, using a histogram to avoid a sort."""
    candidates = vocabulary.filter(octet_length("pre_token") <= 64)
    candidates = candidates.withColumn("level", floor(8 * log2("uses")))
    histogram = sorted(candidates.groupBy("level").count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (level for (level, _), total in zip(histogram, totals) if total > max_rows), -1
    )
    return candidates.filter(col("level") > cutoff).select("pre_token", "pieces")


def _count_pre_tokens(
    splitter: WorkerSingleton[PreTokenizer], batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        pre_tokens, indices, _ = splitter.get().split(batch["text"])
        counts = np.bincount(indices, minlength=len(pre_tokens))
        yield pa.record_batch({"pre_token": pre_tokens, "uses": counts})


def _count_pieces(splitter: WorkerSingleton[PreTokenizer], batches: Batches) -> Batches:
    for batch in batches:
        piece_counts = map(splitter.get().pieces, batch["pre_token"].to_pylist())
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _compute_frequencies(
    splitter: WorkerSingleton[PreTokenizer], common: Broadcast, batches: Batches
) -> Batches:
    """Yield per-document token totals for common pre-tokens and frequencies for rare ones."""
    for batch in slice_text_batches(batches):
        pre_tokens, indices, offsets = splitter.get().split(batch["text"])
        common_indices = pc.index_in(pre_tokens, value_set=common.value["pre_token"])
        piece_counts = (
            common.value["pieces"]
            .take(common_indices)
            .fill_null(-1)
            .to_numpy()[indices]
        )
        row_indices = list_parent_indices(offsets)
        is_rare = piece_counts < 0
        pairs, frequencies = np.unique(
            row_indices[is_rare].astype(np.int64) << 32 | indices[is_rare],
            return_counts=True,
        )
        rare = pa.StructArray.from_arrays(
            [pre_tokens.take(pairs & 0xFFFFFFFF), frequencies.astype(np.int32)],
            ["pre_token", "frequency"],
        )
        common_tokens = np.bincount(
            row_indices, np.maximum(piece_counts, 0), len(batch)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "common_tokens": common_tokens.astype(np.int64),
                "rare": to_list_array(
                    rare, np.searchsorted(pairs >> 32, np.arange(len(batch) + 1))
                ),
            }
        )
