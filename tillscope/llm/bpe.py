"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split into content-defined chunks, and chunk fingerprints are counted across the corpus.
Each shared chunk is encoded once, and its token ids are joined back to every document containing
it. Each document's remaining chunks are then encoded and the chunk boundaries re-encoded (see
`chunks`), so the token ids exactly match those of the `tokenizers` library.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    posexplode,
    struct,
)

from tillscope.llm import corpus
from tillscope.llm.batches import (
    WorkerSingleton,
    to_list_array,
    to_string_array,
    get_bytes_and_offsets,
    list_offsets,
    lengths_to_offsets,
    list_parent_indices,
    split_ranges_by_cost,
    slice_text_batches,
    get_values_and_offsets,
)
from tillscope.llm.chunks import Chunks, merge_chunk_tokens
from tillscope.llm.tokenizer import Codec, broadcast_codec

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20
ESCAPE = 0xFFFF


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, without adding special tokens.

    `tokenizer_path` points to a tokenizer file. `chunk_bytes` is the mean chunk size and does not
    affect the ids. If `with_decoded` is set, the same tasks also add the `decoded` text. Null or
    empty text produces no ids, and duplicate rows are preserved.
    """
    if not 16 <= chunk_bytes <= 1 << 16:
        raise ValueError("chunk_bytes must be between 16 and 65,536")
    codec = broadcast_codec(docs.sparkSession, tokenizer_path)
    keyed_docs = corpus.texts(docs).select(corpus.row_key().alias("row_key"), "text")
    key_ddl = f"row_key {keyed_docs.schema['row_key'].dataType.simpleString()}"
    occurrences = corpus.materialise(
        keyed_docs.mapInArrow(
            partial(_fingerprint_chunks, chunk_bytes),
            f"{key_ddl}, fingerprints array<binary>",
        )
    ).select("row_key", posexplode("fingerprints").alias("chunk", "fingerprint"))
    # Compress the texts to reduce shuffle size when joining them to their shared chunks' token ids.
    compressed_docs = keyed_docs.mapInArrow(
        partial(_compress_batches, chunk_bytes),
        f"{key_ddl}, packed binary, sizes array<int>",
    )

    chunks_to_encode = (
        occurrences.groupBy("fingerprint")
        .agg(F.min(struct("row_key", "chunk")).alias("first"), count("*").alias("uses"))
        .filter(col("uses") > 1)
        .groupBy(col("first.row_key").alias("row_key"))
        .agg(collect_list(struct("first.chunk", "fingerprint")).alias("wanted"))
    )
    shared_tokens = corpus.materialise(
        compressed_docs.dropDuplicates(["row_key"])
        .join(corpus.materialise(chunks_to_encode), "row_key")
        .mapInArrow(
            partial(_encode_shared_chunks, codec), "fingerprint binary, ids binary"
        )
    )
    shared_tokens_by_doc = corpus.materialise(
        occurrences.join(shared_tokens, "fingerprint")
        .groupBy("row_key")
        .agg(collect_set(struct("chunk", "ids")).alias("shared"))
    )
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return (
        compressed_docs.join(shared_tokens_by_doc, "row_key", "left")
        .select("row_key.doc_id", "packed", "sizes", "shared")
        .mapInArrow(partial(_assemble_token_ids, codec, with_decoded), schema)
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return `doc_id` and `decoded`.

    Null or empty `ids` decode to an empty string.
    """
    codec = broadcast_codec(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded = codec.get().decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return rows.mapInArrow(decode_batches, "doc_id long, decoded string")


def _fingerprint_chunks(chunk_bytes: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        chunks = Chunks.of(batch["text"], chunk_bytes)
        contents = chunks.strings.cast(pa.binary()).to_pylist()
        digests = [
            hashlib.blake2b(content, digest_size=16).digest() for content in contents
        ]
        fingerprints = to_list_array(pa.array(digests, pa.binary()), chunks.per_text)
        yield pa.record_batch(
            {"row_key": batch["row_key"], "fingerprints": fingerprints}
        )


def _compress_batches(chunk_bytes: int, batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_text_batches(batches):
        chunks = Chunks.of(batch["text"], chunk_bytes)
        compressed = pa.array(
            map(compress, batch["text"].cast(pa.binary()).to_pylist()), pa.binary()
        )
        sizes = to_list_array(np.diff(chunks.offsets).astype(np.int32), chunks.per_text)
        yield pa.record_batch(
            {"row_key": batch["row_key"], "packed": compressed, "sizes": sizes}
        )


def _decompress_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Chunks]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        sizes, row_offsets = get_values_and_offsets(batch["sizes"])
        for start, end in split_ranges_by_cost(
            np.diff(lengths_to_offsets(sizes)[row_offsets]), SLICE_BYTES
        ):
            batch_slice = batch.slice(start, end - start)
            data = b"".join(map(decompress, batch_slice["packed"].to_pylist()))
            offsets = lengths_to_offsets(sizes[row_offsets[start] : row_offsets[end]])
            text_offsets = offsets[row_offsets[start : end + 1] - row_offsets[start]]
            yield batch_slice, Chunks(
                np.frombuffer(data, np.uint8), text_offsets, offsets
            )


def _pack_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    """Serialise id lists as uint16: `id // ESCAPE` escape markers, then `id % ESCAPE`, per id."""
    ids, offsets = get_values_and_offsets(id_lists)
    escape_counts, remainders = np.divmod(ids, ESCAPE)
    unit_offsets = lengths_to_offsets(escape_counts + 1)
    units = np.full(unit_offsets[-1], ESCAPE, "<u2")
    units[unit_offsets[1:] - 1] = remainders
    return to_string_array(units, 2 * unit_offsets[offsets]).view(pa.binary())


def _unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(packed)
    units = np.frombuffer(data, "<u2")
    remainder_idx = np.flatnonzero(units != ESCAPE)
    ids = units[remainder_idx] + ESCAPE * (np.diff(remainder_idx, prepend=-1) - 1)
    return to_list_array(
        ids.astype(np.int32), np.searchsorted(remainder_idx, offsets // 2)
    )


def _get_chunk_indices(chunks: Chunks, chunk_refs: pa.ListArray) -> np.ndarray:
    """Convert each struct's per-document `chunk` index to an index within the batch slice."""
    local_idx = chunk_refs.flatten().field("chunk").to_numpy()
    return chunks.per_text[list_parent_indices(list_offsets(chunk_refs))] + local_idx


def _encode_shared_chunks(codec: WorkerSingleton[Codec], batches: Batches) -> Batches:
    for batch, chunks in _decompress_batches(batches):
        chunk_texts = chunks.strings.take(_get_chunk_indices(chunks, batch["wanted"]))
        yield pa.record_batch(
            {
                "fingerprint": batch["wanted"].flatten().field("fingerprint"),
                "ids": _pack_ids(codec.get().encode(chunk_texts)),
            }
        )


def _assemble_token_ids(
    shared: WorkerSingleton[Codec], with_decoded: bool, batches: Batches
) -> Batches:
    for batch, chunks in _decompress_batches(batches):
        codec = shared.get()
        shared_idx = _get_chunk_indices(chunks, batch["shared"])
        unshared_idx = np.setdiff1d(np.arange(len(chunks.offsets) - 1), shared_idx)
        chunk_tokens = pa.concat_arrays(
            [
                _unpack_ids(batch["shared"].flatten().field("ids")),
                codec.encode(chunks.strings.take(unshared_idx)),
            ]
        )
        _, chunk_order = np.unique(
            np.concatenate([shared_idx, unshared_idx]), return_index=True
        )
        ids = merge_chunk_tokens(chunks, chunk_tokens.take(chunk_order), codec)
        decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})
