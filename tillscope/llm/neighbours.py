"""Approximate nearest neighbour search by inner product, for any number of queries.

Vectors are stored in an inverted file (IVF) index, each in the list of its nearest centroid. The
lists are concatenated and split into equal-sized shards, so a skewed list is spread over several
tasks. Each query is routed to the shards that hold the lists it probes, which `dimension_scan`
then scans. The probe count is tuned against a brute-force search on a sample of the queries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    ceil,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tillscope.errors import require_columns
from tillscope.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
    get_values_and_offsets,
)
from tillscope.llm.corpus import materialise
from tillscope.llm.dimension_scan import (
    MAX_BATCH_CELLS,
    ColumnBlocks,
    TopKNeighbours,
    Rotation,
    scan_inverted_list,
)
from tillscope.operators.ranking import top_n

log = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and searching the index.

    The number of inverted lists is the square root of the vector count, capped at `max_lists`.
    Centroids are fitted on at most `sample_rows` vectors. The probe count is tuned to reach
    `list_recall` on a sample of `test_queries` queries. Each task processes about `shard_rows`
    vectors and at most about `task_queries` queries.
    """

    list_recall: float = 0.97
    test_queries: int = 256
    max_lists: int = 4096
    sample_rows: int = 50_000
    block_dimensions: int = 32
    significance: float = 0.002
    shard_rows: int = 8192
    task_queries: int = 4096
    seed: int = 7


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top k: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

    Both inputs need `vec_id` and `embedding` columns. Ties are broken by the smaller id, and rows
    with the query's own id are excluded from its results. A row is ignored if its id is null, or
    its vector is null, zero or has a null or non-finite component. Shorter vectors are zero-padded.
    Duplicate vectors are separate candidates, while queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = materialise(_filter_valid_vectors(queries).distinct())
    (vector_count, vector_dims), (query_count, query_dims) = _get_shape(
        vectors
    ), _get_shape(queries)
    if not vector_count or not query_count:
        return spark.createDataFrame([], NEIGHBOURS_SCHEMA)
    dimensions = max(vector_dims, query_dims)
    centres = spark.sparkContext.broadcast(
        _fit_centroids(vectors, vector_count, dimensions, config)
    )
    indexed_df = materialise(
        vectors.mapInArrow(
            partial(_assign_to_lists, centres), f"{VECTORS_SCHEMA}, list long"
        )
    )
    list_sizes = np.zeros(len(centres.value), np.int64)
    for list_id, size in indexed_df.groupBy("list").count().collect():
        list_sizes[list_id] = size
    layout = _IndexLayout(
        centres,
        lengths_to_offsets(list_sizes),
        config.shard_rows,
        len(list_sizes),
        k + 1,
    )
    layout = replace(
        layout, probes=_tune_probe_count(indexed_df, queries, layout, k, config)
    )

    sharded_df, routed_df = _plan_search_tasks(
        indexed_df, queries, layout, config.task_queries
    )
    rotation = Rotation.random(
        dimensions, config.block_dimensions, config.significance, config.seed
    )

    def search_shard(shard_vectors: pa.Table, shard_queries: pa.Table) -> pa.Table:
        return _search_shard(shard_vectors, shard_queries, rotation, k)

    candidates_df = (
        sharded_df.groupBy("shard", "turn")
        .cogroup(routed_df.groupBy("shard", "turn"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    return _select_top_k(candidates_df, k).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


@dataclass(frozen=True)
class _IndexLayout:
    """The centroids, inverted list offsets and probe count of the index.

    A query probes additional lists until they contain at least `least_rows` vectors in total.
    """

    centres: Broadcast
    offsets: np.ndarray
    shard_rows: int
    probes: int
    least_rows: int

    def probe_order(self, embeddings: pa.Array) -> np.ndarray:
        """Return all list ids for each query, by descending inner product with the centroid."""
        centres = self.centres.value
        scores = _to_matrix(embeddings, centres.shape[1]) @ centres.T
        return np.argsort(-scores, axis=1, kind="stable")

    def shard_vectors(self, batches: Batches) -> Batches:
        for batch in batches:
            list_ids = batch["list"].to_numpy()
            positions = (
                self.offsets[list_ids]
                + batch["lot"].to_numpy() % np.diff(self.offsets)[list_ids]
            )
            shard_ids = pa.array(positions // self.shard_rows)
            yield batch.drop_columns(["lot"]).append_column("shard", shard_ids)

    def route_queries(self, batches: Batches) -> Batches:
        """Yield one row per query and shard, with the probed lists that overlap that shard."""
        first_shards = self.offsets[:-1] // self.shard_rows
        list_sizes = np.diff(self.offsets)
        shard_counts = (
            (self.offsets[1:] - 1) // self.shard_rows - first_shards + 1
        ) * (list_sizes > 0)
        for batch in _slice_batches(
            batches, shard_counts.sum() * self.centres.value.shape[1]
        ):
            list_ids = self.probe_order(batch["embedding"])
            is_probed = (
                np.cumsum(list_sizes[list_ids], axis=1) - list_sizes[list_ids]
                < self.least_rows
            )
            is_probed[:, : self.probes] = True
            list_ids = list_ids[is_probed]
            probe_idx = list_parent_indices(lengths_to_offsets(shard_counts[list_ids]))
            shard_ids = concat_ranges(first_shards[list_ids], shard_counts[list_ids])
            query_idx = is_probed.nonzero()[0][probe_idx]
            order = np.lexsort([shard_ids, query_idx])
            shard_ids = shard_ids[order]
            query_idx = query_idx[order]
            starts = np.flatnonzero(
                run_start_mask(shard_ids) | run_start_mask(query_idx)
            )
            shard_lists = to_list_array(
                list_ids[probe_idx[order]], np.append(starts, len(order))
            )
            routed = batch.take(query_idx[starts]).append_column("lists", shard_lists)
            yield routed.append_column("shard", pa.array(shard_ids[starts]))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    require_columns(df.columns, ["vec_id", "embedding"], "The table of vectors")
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed_df.filter(
        col("vec_id").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )


def _get_shape(df: DataFrame) -> tuple[int, int | None]:
    return tuple(df.agg(count("*"), F.max(F.size("embedding"))).first())


def _sample_vectors(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id", "embedding")).limit(max_rows)


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_n(candidates_df, [desc("score"), "vec_id"], k, by=["query_id"])


def _fit_centroids(
    vectors: DataFrame, vector_count: int, dimensions: int, config: SearchConfig
) -> np.ndarray:
    """Fit k-means on a sample of normalised vectors and return unit-length centroids."""
    num_lists = max(min(math.isqrt(vector_count), config.max_lists), 2)
    sample_size = min(config.sample_rows, 64 * num_lists)
    sample_df = _sample_vectors(
        vectors.filter(pmod(xxhash64("vec_id"), lit(vector_count)) < 2 * sample_size),
        sample_size,
    )
    padding = array_repeat(lit(0.0), dimensions - F.size("embedding"))
    # Always include one row, since hash sampling can return nothing when there are few distinct ids.
    training_df = materialise(sample_df.union(_sample_vectors(vectors, 1))).select(
        concat("embedding", padding).alias("values"),
        greatest(array_max("embedding"), -array_min("embedding")).alias("largest"),
    )
    features = array_to_vector(
        transform("values", lambda value: value / col("largest"))
    )
    normaliser = Normalizer(inputCol="scaled", outputCol="features")
    kmeans = KMeans(k=num_lists, maxIter=8, initMode="random", seed=config.seed)
    model = kmeans.fit(
        normaliser.transform(training_df.select(features.alias("scaled")))
    )
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True).clip(1e-12)


def _tune_probe_count(
    indexed_df: DataFrame,
    queries: DataFrame,
    layout: _IndexLayout,
    k: int,
    config: SearchConfig,
) -> int:
    """Return the smallest probe count that reaches the target recall on a sample of queries."""
    test_embeddings = (
        _sample_vectors(queries, config.test_queries)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    test_matrix = _to_matrix(test_embeddings, layout.centres.value.shape[1])
    # Fetch k + 1 neighbours, since a query may match itself.
    candidates_df = indexed_df.mapInArrow(
        partial(_brute_force_top_k, test_matrix, k + 1),
        "query_id long, vec_id long, list long, score double",
    )
    ground_truth = _select_top_k(candidates_df, k + 1).toArrow()
    list_ranks = np.argsort(layout.probe_order(test_embeddings), axis=1)
    required_probes = (
        list_ranks[ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()]
        + 1
    )
    num_probes = int(np.quantile(required_probes, config.list_recall, method="higher"))
    recall = np.mean(required_probes <= num_probes)
    log.info(
        "%d of %d lists hold %.3f of the true neighbours",
        num_probes,
        layout.probes,
        recall,
    )
    return num_probes


def _plan_search_tasks(
    indexed_df: DataFrame,
    queries: DataFrame,
    layout: _IndexLayout,
    queries_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Return vectors and queries keyed by `shard` and `turn`, a salt that splits hot shards."""
    sharded_df = indexed_df.withColumn(
        "lot", xxhash64("vec_id", "embedding")
    ).mapInArrow(layout.shard_vectors, f"{VECTORS_SCHEMA}, list long, shard long")
    routed_df = queries.mapInArrow(
        layout.route_queries, f"{VECTORS_SCHEMA}, lists array<long>, shard long"
    )
    salt_counts_df = materialise(
        routed_df.groupBy("shard").agg(
            ceil(count("*") / queries_per_task).alias("turns")
        )
    )
    all_salts = explode(sequence(lit(0), col("turns") - 1))
    return (
        sharded_df.join(salt_counts_df, "shard").withColumn("turn", all_salts),
        routed_df.join(salt_counts_df.toDF("shard", "of"), "shard").withColumn(
            "turn", pmod(xxhash64("vec_id"), "of")
        ),
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    values, offsets = get_values_and_offsets(embeddings)
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _slice_batches(batches: Batches, cells_per_row: int) -> Batches:
    max_rows = max(MAX_BATCH_CELLS // cells_per_row, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _assign_to_lists(centres: Broadcast, batches: Batches) -> Batches:
    for batch in _slice_batches(batches, len(centres.value)):
        scores = (
            _to_matrix(batch["embedding"], centres.value.shape[1]) @ centres.value.T
        )
        yield batch.append_column("list", pa.array(scores.argmax(axis=1)))


def _brute_force_top_k(tests: np.ndarray, k: int, batches: Batches) -> Batches:
    """Yield the rows that enter each test query's running top k within the partition."""
    top_scores = np.full((len(tests), k), -np.inf)
    for batch in _slice_batches(batches, len(tests)):
        scores = np.hstack(
            [top_scores, tests @ _to_matrix(batch["embedding"], tests.shape[1]).T]
        )
        top_idx = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        top_scores = np.take_along_axis(scores, top_idx, axis=1)
        is_new = top_idx >= k
        candidates = batch.select(["vec_id", "list"]).take(top_idx[is_new] - k)
        candidates = candidates.add_column(0, "query_id", pa.array(is_new.nonzero()[0]))
        yield candidates.append_column("score", pa.array(top_scores[is_new]))


def _search_shard(
    vectors: pa.Table, queries: pa.Table, rotation: Rotation, k: int
) -> pa.Table:
    def to_blocks(table: pa.Table) -> ColumnBlocks:
        matrix = _to_matrix(table["embedding"].combine_chunks(), len(rotation.matrix))
        return ColumnBlocks(table["vec_id"].to_numpy(), matrix, rotation)

    vectors = vectors.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    vector_blocks = to_blocks(vectors)
    query_blocks = to_blocks(queries)
    top_k = TopKNeighbours(len(queries), k)
    probed_list_ids, offsets = get_values_and_offsets(queries["lists"].combine_chunks())
    query_idx = list_parent_indices(offsets)
    vector_list_ids = vectors["list"].to_numpy()
    for list_id in np.intersect1d(probed_list_ids, vector_list_ids):
        vector_idx = np.flatnonzero(vector_list_ids == list_id)
        scan_inverted_list(
            query_blocks,
            query_idx[probed_list_ids == list_id],
            vector_blocks,
            vector_idx,
            rotation,
            top_k,
        )
    is_filled = top_k.scores > -np.inf
    return pa.table(
        {
            "query_id": query_blocks.ids[is_filled.nonzero()[0]],
            "vec_id": top_k.ids[is_filled],
            "score": top_k.scores[is_filled],
        }
    )
