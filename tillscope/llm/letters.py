"""Unicode code point utilities for word- and character-level classifiers."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.batches import lengths_to_offsets

SPACE = ord(" ")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat code point array and per-text offsets, with a newline after each text."""
    joined = "\n".join([*texts.to_pylist(), ""])
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def folding_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lowercase and other code points to a space."""
    codepoints = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = pa.array([codepoints.tobytes().decode("utf-32-le")])
    folded = pc.replace_substring_regex(pc.utf8_lower(all_chars), r"[^\p{L}\p{M}]", " ")
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    table[codepoints] = np.frombuffer(folded[0].as_py().encode("utf-32-le"), "<u4")
    return table
