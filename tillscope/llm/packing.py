"""Pack documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Spark builds a histogram of piece lengths, the
packing plan is computed from it (see `packing_plan`), and Spark then assigns each piece to a slot
of its length. The plan's size depends only on the capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tillscope.llm import corpus
from tillscope.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    list_parent_indices,
    slice_text_batches,
)
from tillscope.llm.packing_plan import Configuration, plan_sequences
from tillscope.llm.tokenizer import Codec, serialise_ids, broadcast_codec, append_end_id
from tillscope.operators.ranking import with_position

Batches = Iterator[pa.RecordBatch]

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the ids into pieces of `capacity` tokens.

    A row's last piece may be shorter. Returns `doc_id`, `piece`, `start`, `length` and `ids`, with
    `ids` serialised as little-endian uint32. A null or empty text yields one piece containing only
    `end_id`. Rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    codec = broadcast_codec(docs.sparkSession, tokenizer)
    return corpus.texts(docs).mapInArrow(
        partial(_tokenize_and_split, codec, capacity, end_id), PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, replacing any columns with those names.

    Each piece's `length` must be between 1 and `capacity`. Pieces of equal length are assigned
    slots in `order_by` order, and tied rows still get distinct slots. Sequences are numbered from 0
    and filled without gaps.
    """
    pieces = corpus.materialise(pieces.drop("sequence_id", "offset"))
    # There are only `capacity` valid lengths, so one extra row is enough to detect an invalid one.
    histogram_df = (
        pieces.groupBy("length").count().orderBy("length").limit(capacity + 1)
    )
    plan = plan_sequences(dict(histogram_df.collect()), capacity)
    slots = pieces.sparkSession.sparkContext.broadcast(_build_slot_runs(plan))
    rows_df = pieces.select(struct("*").alias("row"))
    ranked_df = with_position(
        rows_df, [col("row")[name] for name in ("length", *order_by)], "position"
    )
    schema = (
        StructType([rows_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    assigned_df = ranked_df.mapInArrow(partial(_assign_slots, slots), schema)
    return assigned_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids`, with the `doc_ids` and `offsets` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    codec: WorkerSingleton[Codec], capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        ids, offsets = append_end_id(codec.get().encode(batch["text"]), end_id)
        first_pieces = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        row_idx = list_parent_indices(first_pieces)
        piece_idx = np.arange(len(row_idx)) - first_pieces[row_idx]
        boundaries = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(boundaries),
                "ids": serialise_ids(ids, boundaries),
            }
        )


def _build_slot_runs(
    plan: Counter[Configuration],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first position, first sequence id and offset of each slot run, by slot length.

    A run is one slot of a configuration, repeated across the consecutive sequences that use it.
    """
    runs = sorted(
        (length, first_sequence, offset, count)
        for (lengths, count), first_sequence in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for length, offset in zip(lengths, accumulate(lengths, initial=0))
    )
    _, first_sequences, offsets, counts = np.array(runs, np.int64).reshape(-1, 4).T
    return lengths_to_offsets(counts), first_sequences, offsets


def _assign_slots(slots: Broadcast, batches: Batches) -> Batches:
    first_positions, first_sequences, offsets = slots.value
    for batch in batches:
        positions = batch["position"].to_numpy()
        run_idx = np.searchsorted(first_positions, positions, "right") - 1
        sequence_ids = first_sequences[run_idx] + positions - first_positions[run_idx]
        yield pa.record_batch(
            {
                "row": batch["row"],
                "sequence_id": sequence_ids,
                "offset": offsets[run_idx],
            }
        )
