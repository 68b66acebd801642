"""Token ids in ORC files, for training jobs that read in parallel or look documents up by id.

    tokens.orc/   doc_id, shard, offset, n_tokens, ids   one file per shard, ascending by doc_id
    shards.orc/   shard, first_doc_id, last_doc_id, documents, tokens, start

ORC stores the ids and their list lengths as run-length encoded integers, in stripes that tasks can
read in parallel. Every stripe has a row index and a Bloom filter on `doc_id`, so predicates on
`doc_id` skip the files, stripes and row groups that cannot match.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from tillscope.llm import corpus
from tillscope.llm.batches import (
    WorkerSingleton,
    to_list_array,
    slice_text_batches,
    get_values_and_offsets,
)
from tillscope.llm.tokenizer import Codec, broadcast_codec, append_end_id
from tillscope.sources import editions, files

TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC options. Reads are parallelised per stripe and skip data in groups of `index_rows`."""

    stripe_bytes: int = 16 << 20
    index_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize every row, append `end_id`, and publish the ids as a new edition of `folder`.

    Null or empty texts produce only `end_id`. Rows sharing a `doc_id`, including duplicates, are
    adjacent and deterministically ordered. Null ids sort last. Empty input produces empty tables.
    """
    spark = docs.sparkSession
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    # Sort before tokenizing: texts are smaller than their token ids and are cheap to sample.
    tokens = (
        corpus.texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(
            partial(_encode_shard, broadcast_codec(spark, tokenizer_path), end_id),
            TOKENS_SCHEMA,
        )
    )
    with editions.new_edition(spark, folder) as edition_path:
        tokens.write.options(**layout.options()).orc(
            files.join_path(edition_path, "tokens.orc")
        )
        shards = (
            _read_orc(spark, edition_path, "tokens.orc", TOKENS_SCHEMA)
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("documents"),
                F.sum("n_tokens").alias("tokens"),
            )
        )
        start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        shards.withColumn("start", start).write.orc(
            files.join_path(edition_path, "shards.orc")
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes and Bloom filters.
    """
    edition_path = editions.current(spark, folder)
    starts = _read_orc(spark, edition_path, "shards.orc", SHARDS_SCHEMA).select(
        "shard", "start"
    )
    return (
        _read_orc(spark, edition_path, "tokens.orc", TOKENS_SCHEMA)
        .join(starts, "shard")
        .select(
            "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
        )
    )


def ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of a list of ids serialised as little-endian unsigned 32-bit integers."""

    def checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = get_values_and_offsets(id_lists)
        data = values.astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(data[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return arrow_udf(checksums, "long")(ids)


def _read_orc(
    spark: SparkSession, edition_path: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(files.join_path(edition_path, name))


def _encode_shard(
    codec: WorkerSingleton[Codec], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in slice_text_batches(batches):
        ids, offsets = append_end_id(codec.get().encode(batch["text"]), end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
        )
        tokens_written += len(ids)
