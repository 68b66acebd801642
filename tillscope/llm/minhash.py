"""B-bit MinHash signatures of word shingles, and LSH keys for a multi-index Hamming join.

For two texts with Jaccard similarity J, each signature symbol differs with probability about
1 - J, so similar texts lie within a Hamming radius. The signature is split into enough chunks
that, by the pigeonhole principle, two signatures within the radius have a chunk with at most
`chunk_errors` differing symbols (Norouzi, Punjani and Fleet, 2012). One key is generated for each
way of omitting that many symbols from a chunk, so such signatures are guaranteed to share a key.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillscope.llm.batches import (
    list_offsets,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
)

PARITY_BITS = 2048


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold, signature and index parameters for near-duplicate detection.

    `miss_rate` bounds the false negative rate: the probability that two texts exactly at the
    threshold have signatures outside the Hamming radius. It drops sharply as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    symbols: int = 120
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 1 <= self.bits <= 16 and self.shingle_words >= 1
        ):
            raise ValueError(
                "Similarity needs 0 < threshold <= 1, 1 to 16 bits and some words"
            )
        if not all(self.key_symbols):
            raise ValueError(
                "This threshold needs more symbols or bits, or more chunk errors"
            )

    @cached_property
    def radius(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""
        p_mismatch = (1 - self.threshold) * (1 - 0.5**self.bits)
        num_symbols = self.symbols
        p_tail = 0.0
        for distance in range(num_symbols, 0, -1):
            p_pattern = p_mismatch**distance * (1 - p_mismatch) ** (
                num_symbols - distance
            )
            p_tail += math.comb(num_symbols, distance) * p_pattern
            if p_tail > self.miss_rate:
                return distance
        return 0

    @cached_property
    def key_symbols(self) -> list[tuple[int, ...]]:
        """The signature positions hashed into each LSH key."""
        chunks = np.array_split(
            range(self.symbols), self.radius // (self.chunk_errors + 1) + 1
        )
        return [
            positions
            for chunk in chunks
            for positions in combinations(
                chunk.tolist(), max(len(chunk) - self.chunk_errors, 0)
            )
        ]

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the 64-bit LSH keys, one row per signature."""
        by_position = np.ascontiguousarray(signatures.T, np.uint64)
        keys = np.empty((len(self.key_symbols), len(signatures)), np.uint64)
        for key_index, positions in enumerate(self.key_symbols):
            keys[key_index] = key_index << 16
            for position in positions:
                keys[key_index] = splitmix64_finalise(
                    keys[key_index] ^ by_position[position]
                )
        return keys.T.view(np.int64)

    def are_near(self, text_a: bytes, text_b: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two UTF-8 texts meets the threshold."""
        return self.sets_are_near(self.shingles(text_a), self.shingles(text_b))

    def sets_are_near(
        self, a: set[tuple[bytes, ...]], b: set[tuple[bytes, ...]]
    ) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(a & b)
        return overlap > 0 and overlap >= self._least * (len(a) + len(b) - overlap)

    @cached_property
    def _least(self) -> Fraction:
        return Fraction(str(self.threshold))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full set of word shingles for a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )


@dataclass(frozen=True)
class Sketches:
    """Shingle counts, MinHash signatures and parity bitmaps, one row per text.

    A parity bit is set when an odd number of a text's shingles hash to it. The number of differing
    parity bits is a lower bound on the number of differing shingles, so it can prune pairs with no
    false negatives and without rereading the texts.
    """

    sizes: np.ndarray
    signatures: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(
        cls, shingles: np.ndarray, offsets: np.ndarray, similarity: Similarity
    ) -> "Sketches":
        """Build sketches from a flat array of shingle hashes and per-text offsets."""
        sizes = np.diff(offsets)
        non_empty = sizes > 0
        starts = offsets[:-1][sizes > 0]
        multipliers = (
            splitmix64_finalise(
                np.arange(1, similarity.symbols + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        hashes32 = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.zeros((similarity.symbols, len(sizes)), np.uint64)
        permuted = np.empty_like(hashes32)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts
            )
        signatures = (
            splitmix64_finalise(min_hashes.T) >> (64 - similarity.bits)
        ).astype("<u2", order="C")
        bit_indices = list_parent_indices(offsets) * PARITY_BITS + (
            shingles % PARITY_BITS
        ).astype(np.int32)
        parities = (
            np.bincount(bit_indices, minlength=len(sizes) * PARITY_BITS).astype(
                np.uint8
            )
            & 1
        )
        return cls(
            sizes, signatures, np.packbits(parities).view("<u8").reshape(len(sizes), -1)
        )

    def may_be_near(
        self, a: np.ndarray, b: np.ndarray, similarity: Similarity
    ) -> np.ndarray:
        """Return the indices of row pairs that pass the size, parity and Hamming radius filters."""
        max_diff_ratio = (1 - similarity.threshold) / (1 + similarity.threshold)
        max_diff = max_diff_ratio * (self.sizes[a] + self.sizes[b]) + 1e-6
        candidates = np.flatnonzero(np.abs(self.sizes[a] - self.sizes[b]) <= max_diff)
        parity_diffs = np.bitwise_count(
            self.parities[a[candidates]] ^ self.parities[b[candidates]]
        )
        candidates = candidates[
            parity_diffs.sum(axis=1, dtype=np.uint16) <= max_diff[candidates]
        ]
        distances = (
            self.signatures[a[candidates]] != self.signatures[b[candidates]]
        ).sum(axis=1)
        return candidates[distances <= similarity.radius]


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Lowercase ASCII letters and split on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[list_offsets(tokens)]
    return pa.LargeListArray.from_arrays(offsets, tokens.flatten().filter(is_word))


def compute_digests(words: pa.LargeListArray) -> list[bytes]:
    """Return the SHA-256 digest of each word sequence, truncated to 128 bits."""
    joined = pc.binary_join(words, " ").cast(pa.binary()).to_pylist()
    return [hashlib.sha256(text).digest()[:16] for text in joined]


def hash_shingles(
    words: pa.LargeListArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    encoded = words.flatten().dictionary_encode()
    word_offsets = list_offsets(words)
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = hashes[encoded.indices.to_numpy()]
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(hashes, np.repeat(word_offsets[1:], width), 0)
    rolling = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling *= 0x9E3779B97F4A7C15
        rolling += padded[shift : shift + len(rolling)]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = lengths_to_offsets(sizes)
    shingles = splitmix64_finalise(
        rolling[concat_ranges(word_offsets[:-1] + width * np.arange(len(sizes)), sizes)]
    )
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][sizes > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
