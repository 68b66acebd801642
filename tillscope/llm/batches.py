"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_SLICE_ROWS = 4096


class WorkerSingleton(Generic[T]):
    """An object built lazily, once per Python worker, from broadcast arguments of bounded size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ) -> None:
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` of `text` to bound task memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        costs = sizes + target_bytes // MAX_SLICE_ROWS + 1
        for start, end in split_ranges_by_cost(costs, target_bytes):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def split_ranges_by_cost(
    costs: np.ndarray, target_cost: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges costing at most `target_cost`, excluding their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(costs)[:-1] // target_cost)
    )
    return pairwise([*starts.tolist(), len(costs)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets, without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def get_values_and_offsets(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), list_offsets(lists)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of a list array into its flattened values."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Return a binary array holding the raw bytes of each matrix row."""
    offsets = matrix.shape[1] * matrix.itemsize * np.arange(len(matrix) + 1)
    return to_string_array(matrix.ravel(), offsets).view(pa.binary())
