"""Content-defined chunking and correction of token ids at chunk boundaries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillscope.llm.batches import (
    to_list_array,
    to_string_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    get_values_and_offsets,
)
from tillscope.llm.tokenizer import Codec, concat_lists_by_index

HASH_WINDOW = 16
GEAR_SEED = 1


@dataclass(frozen=True)
class Chunks:
    """Concatenated UTF-8 texts with the byte offsets of each text and chunk."""

    data: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, mean_bytes: int) -> "Chunks":
        """Split texts wherever the rolling Gear hash of the last 16 bytes is below a threshold.

        A passage therefore splits the same way regardless of its position. A split never falls
        inside a character, or less than 16 bytes after another candidate boundary or the start of
        the text. Empty texts produce no chunks.
        """
        data, text_offsets = get_bytes_and_offsets(texts)
        gear_table = np.random.default_rng(GEAR_SEED).integers(
            0, 1 << 16, 256, dtype=np.uint16
        )
        hashes, span = gear_table[data], 1
        while span < HASH_WINDOW:
            hashes[span:] += hashes[:-span] << span
            span *= 2
        cut_points = np.flatnonzero(hashes[:-1] < (1 << 16) // mean_bytes) + 1
        candidates = np.union1d(
            cut_points[(data[cut_points] & 0xC0) != 0x80], text_offsets
        )
        boundaries = candidates[1:][np.diff(candidates) >= HASH_WINDOW]
        return cls(data, text_offsets, np.union1d(boundaries, text_offsets))

    @property
    def strings(self) -> pa.StringArray:
        return to_string_array(self.data, self.offsets)

    @property
    def per_text(self) -> np.ndarray:
        """The index of each text's first chunk, followed by the total chunk count."""
        return np.searchsorted(self.offsets, self.text_offsets)


@dataclass(frozen=True)
class _BoundaryWindows:
    """Text windows around chunk boundaries. A window may span several boundaries and chunks."""

    of_join: np.ndarray
    first_chunk: np.ndarray
    last_chunk: np.ndarray
    start: np.ndarray
    end: np.ndarray


def merge_chunk_tokens(
    chunks: Chunks, chunk_tokens: pa.ListArray, codec: Codec
) -> pa.ListArray:
    """Merge independently encoded chunks into the exact token ids of each text.

    A chunk boundary usually splits a word, so the adjacent ids are wrong. A window of whole words
    around each boundary is re-encoded and widened until it is consistent with both chunks: its two
    halves must match the chunks' trailing and leading ids, and encoding the full window must leave
    its first and last ids unchanged. The window's ids then replace those of its halves.
    """
    ids, id_offsets = get_values_and_offsets(chunk_tokens)
    word_offsets = codec.words.word_offsets(chunks.data, chunks.text_offsets)
    boundaries = np.flatnonzero(~np.isin(chunks.offsets, chunks.text_offsets))
    if not len(boundaries):
        return to_list_array(ids, id_offsets[chunks.per_text])
    radius = np.ones(len(boundaries), np.int64)
    while True:
        windows = _build_boundary_windows(chunks, boundaries, word_offsets, radius)
        tails, heads, merged = _encode_windows(chunks, windows, codec)
        tail_starts = id_offsets[windows.first_chunk + 1] - np.diff(tails[1])
        head_starts = id_offsets[windows.last_chunk]
        is_consistent = (
            _matches_at(ids, tail_starts, *tails)
            & _matches_at(ids, head_starts, *heads)
            & (
                (_first_elements(*merged) == _first_elements(*tails))
                | np.isin(windows.start, chunks.text_offsets)
            )
            & (
                (_last_elements(*merged) == _last_elements(*heads))
                | np.isin(windows.end, chunks.text_offsets)
            )
        )
        if is_consistent.all():
            break
        if radius.max() > len(word_offsets):
            raise ValueError("The tokenizer gives different ids for the same text")
        radius[~is_consistent[windows.of_join]] *= 2

    head_ends = head_starts + np.diff(heads[1])
    return _splice_window_ids(
        chunks, windows, ids, id_offsets, tail_starts, head_ends, to_list_array(*merged)
    )


def _build_boundary_windows(
    chunks: Chunks, boundaries: np.ndarray, word_offsets: np.ndarray, radius: np.ndarray
) -> _BoundaryWindows:
    """Build windows of `radius` words per side, clipping them to the text and merging overlaps."""
    cut_points = chunks.offsets[boundaries]
    text_end_idx = np.searchsorted(chunks.text_offsets, cut_points, "right")
    start = word_offsets.take(
        np.searchsorted(word_offsets, cut_points) - radius, mode="clip"
    )
    end = word_offsets.take(
        np.searchsorted(word_offsets, cut_points, "right") + radius - 1, mode="clip"
    )
    start = np.minimum.accumulate(
        np.maximum(start, chunks.text_offsets[text_end_idx - 1])[::-1]
    )[::-1]
    end = np.maximum.accumulate(np.minimum(end, chunks.text_offsets[text_end_idx]))
    is_disjoint = start[1:] >= end[:-1]
    is_first = np.append(True, is_disjoint)
    is_last = np.append(is_disjoint, True)
    return _BoundaryWindows(
        is_first.cumsum() - 1,
        boundaries[is_first] - 1,
        boundaries[is_last],
        start[is_first],
        end[is_last],
    )


def _encode_windows(
    chunks: Chunks, windows: _BoundaryWindows, codec: Codec
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encode each window's overlap with its first chunk, with its last, and the full window."""
    starts = np.concatenate(
        [windows.start, chunks.offsets[windows.last_chunk], windows.start]
    )
    ends = np.concatenate(
        [chunks.offsets[windows.first_chunk + 1], windows.end, windows.end]
    )
    sizes = ends - starts
    num_windows = len(windows.start)
    encoded = codec.encode(
        to_string_array(
            chunks.data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        )
    )
    return [
        get_values_and_offsets(encoded.slice(i * num_windows, num_windows))
        for i in range(3)
    ]


def _matches_at(
    ids: np.ndarray, starts: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Check whether each list matches `ids` at the corresponding start position."""
    mismatch_counts = lengths_to_offsets(
        ids.take(concat_ranges(starts, np.diff(offsets)), mode="clip") != values
    )
    return np.diff(mismatch_counts[offsets]) == 0


def _first_elements(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.where(np.diff(offsets) > 0, np.append(values, -1)[offsets[:-1]], -1)


def _last_elements(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.where(np.diff(offsets) > 0, np.append(values, -1)[offsets[1:] - 1], -1)


def _splice_window_ids(
    chunks: Chunks,
    windows: _BoundaryWindows,
    ids: np.ndarray,
    id_offsets: np.ndarray,
    tail_starts: np.ndarray,
    head_ends: np.ndarray,
    window_tokens: pa.ListArray,
) -> pa.ListArray:
    """Replace the token ids inside each window with its re-encoded ids and concatenate per text."""
    num_chunks = len(id_offsets) - 1
    keep_from = id_offsets[:-1].copy()
    keep_to = id_offsets[1:].copy()
    keep_to[windows.first_chunk], keep_from[windows.last_chunk] = tail_starts, head_ends
    covered_chunks = concat_ranges(
        windows.first_chunk + 1, windows.last_chunk - windows.first_chunk - 1
    )
    keep_to[covered_chunks] = keep_from[covered_chunks]
    # Segment 2i holds chunk i's retained ids. The empty last one is used where no window starts.
    segments = to_list_array(
        ids, np.append(np.column_stack([keep_from, keep_to]), keep_to[-1])
    )
    order = np.column_stack(
        [2 * np.arange(num_chunks), np.full(num_chunks, len(segments) - 1)]
    )
    order[windows.first_chunk, 1] = len(segments) + np.arange(len(window_tokens))
    return concat_lists_by_index(
        pa.concat_arrays([segments, window_tokens]), order.ravel(), 2 * chunks.per_text
    )
