"""Tokenization with the `tokenizers` library, cached per distinct word.

Supported tokenizers never merge across the end of a word followed by whitespace, a comma or a full
stop. A text's ids are therefore the concatenation of its words' ids, and most words are cache hits.
Cache misses are encoded by the library, so the ids match its output. Other tokenizers fall back to
caching whole texts, which is slower but still exact.
"""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillscope.errors import ModelError
from tillscope.llm.batches import (
    WorkerSingleton,
    to_list_array,
    to_string_array,
    get_bytes_and_offsets,
    list_offsets,
    get_values_and_offsets,
)

WORD_CACHE_SIZE = 1_000_000
NEW_WORD_BATCH_SIZE = 512

# Tokenizer pipeline steps that are known to process each word independently.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORDWISE_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ModelError(f"Give the folder of {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the driver."""
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise ModelError(f"Cannot read the tokenizer {path}: {error}") from error


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON, disabling truncation, padding and (by default) parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_wordwise(definition: str) -> bool:
    """Return whether encoding word by word is known to match encoding the whole text."""
    spec = json.loads(definition)
    normalizer = spec["normalizer"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_pre_tokenizer = next(
        iter(pre_tokenizer.get("pretokenizers", [pre_tokenizer])), {}
    )
    return (
        all(step in WORDWISE_NORMALIZERS for step in normalizers)
        and any(
            config.items() <= first_pre_tokenizer.items()
            for config in WORDWISE_SPLITTERS
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in spec["added_tokens"]
        )
    )


class WordCache:
    """Splits texts into words and maps each word to a list, caching results with LFU eviction."""

    def __init__(
        self,
        compute: Callable[[list[str]], list[list]],
        item_type: pa.DataType,
        wordwise: bool,
    ) -> None:
        self._compute, self._wordwise = compute, wordwise
        self._words = pa.array([], pa.string())
        self._lists = pa.array([], pa.list_(item_type))
        self._uses = np.zeros(0, np.int32)

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offsets of word boundaries. Words include leading whitespace."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._wordwise:
            spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
            is_boundary[spaces[_follows_non_whitespace(data, spaces)]] = True
            punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
            prev_lower = data[punctuation - 1] | 0x20
            is_boundary[
                punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
            ] = True
        return np.flatnonzero(is_boundary)

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """Return one list per distinct word, each occurrence's list index, and per-text offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = self.word_offsets(data, offsets)
        words = to_string_array(data, boundaries).dictionary_encode()
        return (
            self._lookup(words.dictionary),
            words.indices,
            np.searchsorted(boundaries, offsets),
        )

    def _lookup(self, words: pa.StringArray) -> pa.ListArray:
        # It is cheaper to build the hash table on the few requested words and probe with the cache.
        request_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[hits]] = hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        starts = range(0, len(new_words), NEW_WORD_BATCH_SIZE)
        batches = (
            new_words.slice(start, NEW_WORD_BATCH_SIZE).to_pylist() for start in starts
        )
        new_lists = (
            pa.array(self._compute(batch), self._lists.type) for batch in batches
        )
        self._lists = pa.concat_arrays([self._lists, *new_lists])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        lists = self._lists.take(cache_indices)
        while (
            len(self._words) > WORD_CACHE_SIZE
            or self._words.nbytes > 32 * WORD_CACHE_SIZE
        ):
            self._forget_least_used()
        return lists

    def _forget_least_used(self) -> None:
        keep_indices = np.sort(
            np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
        )
        self._words, self._lists = self._words.take(keep_indices), self._lists.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]


def concat_lists_by_index(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather `lists` by `indices` and concatenate them within each range given by `offsets`."""
    gathered = lists.take(indices)
    return to_list_array(gathered.values, list_offsets(gathered)[offsets])


class Codec:
    """Encodes and decodes Arrow text arrays like `tokenizers`, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        # A bound method would create a reference cycle, keeping the worker's cache after the job.
        encode_words = partial(_encode_words, self._tokenizer)
        self.words = WordCache(encode_words, pa.int32(), is_wordwise(definition))
        max_id = max(self._tokenizer.get_vocab().values())
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return concat_lists_by_index(*self.words.split(texts))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids, including special tokens. Null lists are treated as empty."""
        if self._tokenizer.decoder is None:
            # Without a decoder, the library joins the tokens with spaces.
            tokens = to_list_array(self._tokens.take(ids.flatten()), list_offsets(ids))
            return pc.binary_join(tokens, " ")
        rows = (row.values.to_numpy().tolist() if row.is_valid else [] for row in ids)
        decoded = [
            self._tokenizer.decode(row, skip_special_tokens=False) for row in rows
        ]
        return pa.array(decoded, pa.string())


def broadcast_codec(spark: SparkSession, path: str) -> WorkerSingleton[Codec]:
    """Return a per-worker `Codec` for a tokenizer file, for use inside tasks."""
    return WorkerSingleton(spark, Codec, read_definition(path))


def append_end_id(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each list of ids and return the flattened values and offsets."""
    values, offsets = get_values_and_offsets(ids)
    return np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))


def serialise_ids(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise each list of ids as little-endian uint32, so Spark transfers it as one value."""
    return to_string_array(values.astype("<u4"), 4 * offsets).view(pa.binary())


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    ]


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    return (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 > 0xC2) & (prev2 < 0xE0))
        | (prev3 > 0xE3)
    )
