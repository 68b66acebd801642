"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures (see `minhash`).

Documents with identical word sequences map to one graph node. Nodes are bucketed by LSH key, and
every edge is verified against the full shingle sets. A skewed bucket may hold much of the corpus,
so its pairs are never materialised. It is split into blocks and searched in two passes:

1. Each node searches some of its blocks for similar signatures and verifies a few random matches.
   This takes linear time and leaves few edges between different components (Holm et al., 2019).
2. Each node outside a bucket's largest component is compared with the whole bucket, block by
   block. Nodes with a candidate in another component are then joined to their texts, and a task
   verifies each candidate pair unless it has already merged the two components. No edge needed
   for connectivity is missed, and tasks emit only edges that merge components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillscope.llm import corpus, minhash
from tillscope.llm.batches import (
    to_list_array,
    get_bytes_and_offsets,
    list_offsets,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    matrix_to_binary_array,
    split_ranges_by_cost,
    run_start_mask,
    slice_text_batches,
)
from tillscope.llm.components import connected_components
from tillscope.llm.corpus import materialise
from tillscope.llm.minhash import Similarity, Sketches
from tillscope.operators.ranking import top_n

Batches = Iterator[pa.RecordBatch]

FIRST_BLOCK_NODES = 64
FIRST_BLOCKS = 8
FIRST_TRIES = 2
BYSTANDERS = -1
RUN_NODES = 32
RUN_SHINGLES = 1 << 18
SKETCH_BYTES = 1 << 20
PAIRS_AT_ONCE = 1 << 15
MEMBERS_AT_ONCE = 1 << 13
MEMBER = ("node", "component", "n_shingles", "signature", "parity")


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_nodes: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `row_key` and `first_key` for each row.

    Near-duplicates are grouped into connected components. `component_id` is the component's
    smallest non-null id, and `first_key` is the key of that row. A null, empty or blank text has
    no shingles and forms its own component, shared only by duplicate rows. `block_nodes` bounds
    the work per task and does not affect the result.
    """
    texts = corpus.texts(docs).select(corpus.row_key().alias("row_key"), "text")
    schema = f"""row_key {texts.schema["row_key"].dataType.simpleString()}, digest binary,
        n_shingles long, signature binary, parity binary"""
    sketches = materialise(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    )
    # Materialise the nodes so their generated ids stay stable if tasks are rerun.
    nodes = materialise(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(struct("row_key", "n_shingles", "signature", "parity")).alias("first")
        )
        .select(monotonically_increasing_id().alias("node"), "digest", "first.*")
    )
    buckets = _build_lsh_buckets(nodes, similarity)

    initial_pairs = materialise(_find_initial_candidates(buckets, nodes, similarity))
    candidates = _get_candidate_texts(initial_pairs, buckets, nodes, texts)
    components = connected_components(_confirmed(initial_pairs, candidates, similarity))
    tiles = _build_cross_component_tiles(buckets, components, block_nodes)
    edges = _find_verified_edges(
        _collect_tile_sketches(tiles, nodes), candidates, similarity
    )
    components = connected_components(edges.union(components))

    labelled = materialise(
        _with_component(nodes, components).select("digest", "row_key", "component")
    )
    representatives = materialise(
        labelled.groupBy("component").agg(F.min("row_key").alias("first_key"))
    )
    first_key = coalesce("first_key", "row_key")
    return sketches.join(
        labelled.drop("row_key").join(representatives, "component"), "digest", "left"
    ).select(
        "row_key.doc_id",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        "row_key",
        first_key.alias("first_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate to one row per component, keeping the smallest id and all input columns."""
    representatives = (
        find_near_duplicates(docs, similarity)
        .select(col("first_key").alias("row_key"))
        .distinct()
    )
    return corpus.filter_by_row_keys(docs, materialise(representatives))


def _build_lsh_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `key`, `node` and bucket `size` for every LSH key shared by multiple nodes."""
    keys = (
        nodes.select("node", "signature")
        .mapInArrow(
            partial(_compute_lsh_keys, similarity), "node long, keys array<long>"
        )
        .select(explode("keys").alias("key"), "node")
    )
    bucket_sizes = (
        keys.groupBy("key").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return materialise(keys.join(materialise(bucket_sizes), "key"))


def _find_initial_candidates(
    buckets: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return first-pass candidate pairs (`a` < `b`), sampling at most `FIRST_TRIES` per node.

    Each node probes all of its single-block buckets and up to `FIRST_BLOCKS` larger ones. In the
    rest it is labelled `BYSTANDERS`: other nodes can match it, but it does not probe.
    """
    is_single_block = col("size") <= FIRST_BLOCK_NODES
    sample_window = Window.partitionBy("node", is_single_block).orderBy(
        xxhash64("node", "key")
    )
    should_probe = is_single_block | (row_number().over(sample_window) <= FIRST_BLOCKS)
    blocks = buckets.select(
        "key",
        _block_id(ceil(col("size") / FIRST_BLOCK_NODES)).alias("tile"),
        "node",
        when(should_probe, col("node")).otherwise(BYSTANDERS).alias("component"),
    )
    pairs = _collect_tile_sketches(blocks, nodes).mapInArrow(
        partial(_select_candidate_per_node, similarity), "a long, b long"
    )
    sampled = top_n(pairs.distinct(), [xxhash64("a", "b")], FIRST_TRIES, by=["a"])
    return sampled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _build_cross_component_tiles(
    buckets: DataFrame, components: DataFrame, size: int
) -> DataFrame:
    """Assign nodes to tiles so that every cross-component pair in a bucket shares a tile.

    A tile is a pair of blocks. Blocks of a bucket's largest component are already connected, so
    they are not paired with each other.
    """
    members = materialise(_with_component(buckets, components))
    largest_components = (
        members.groupBy("key", "size", "component")
        .count()
        .filter(col("count") < col("size"))
        .groupBy("key", "size")
        .agg(F.max(struct("count", "component")).alias("largest"))
        .select(
            "key",
            col("largest.component").alias("largest"),
            ceil((col("size") - col("largest.count")) / size).alias("outer"),
            ceil(col("largest.count") / size).alias("inner"),
        )
    )
    num_outer = col("outer")
    num_inner = col("inner")
    in_largest = col("component") == col("largest")
    block = when(in_largest, num_outer + _block_id(num_inner)).otherwise(
        _block_id(num_outer)
    )
    other_blocks = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        members.join(materialise(largest_components), "key")
        .select(
            "key",
            "node",
            "component",
            block.alias("block"),
            explode(other_blocks).alias("other"),
        )
        .filter(col("block") != col("other"))
        .select(
            "key",
            sort_array(array("block", "other")).alias("tile"),
            "node",
            "component",
        )
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("key", "node"), num_blocks)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _collect_tile_sketches(tiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per distinct tile: `key`, `tile` and `members` with their sketches."""
    # Near-duplicates share dozens of keys, so deduplicate tiles to compare each member set once.
    distinct_tiles = (
        tiles.groupBy("key", "tile")
        .agg(sort_array(collect_list(struct("node", "component"))).alias("members"))
        .groupBy("members")
        .agg(F.min("key").alias("key"))
    )
    return (
        distinct_tiles.select(
            "key", xxhash64("members").alias("tile"), inline("members")
        )
        .join(nodes, "node")
        .groupBy("key", "tile")
        .agg(collect_list(struct(*MEMBER)).alias("members"))
    )


def _find_verified_edges(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialise enough edges, verified on full texts, to connect each tile's near-duplicates."""
    schema = """key long, tile long, low long, high long,
        node long, component long, n_shingles long, signature binary, parity binary"""
    return materialise(
        materialise(tiles.mapInArrow(partial(_assign_run_pairs, similarity), schema))
        .join(candidates, "node")
        .groupBy("key", "tile", "low", "high")
        .agg(collect_list(struct(*MEMBER, "text")).alias("members"))
        .mapInArrow(partial(_link_components, similarity), "a long, b long")
    )


def _get_candidate_texts(
    initial_pairs: DataFrame, buckets: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch the `text` of every `node` either pass may need, so the corpus is joined only once.

    In a single-block bucket, any node with a candidate match is already in `initial_pairs`.
    """
    large_bucket_nodes = buckets.filter(col("size") > FIRST_BLOCK_NODES).select("node")
    candidate_nodes = (
        initial_pairs.select(explode(array("a", "b")).alias("node"))
        .union(large_bucket_nodes)
        .distinct()
    )
    row_keys = materialise(
        nodes.select("node", "row_key").join(candidate_nodes, "node")
    )
    return materialise(
        texts.dropDuplicates(["row_key"]).join(row_keys, "row_key").drop("row_key")
    )


def _confirmed(
    pairs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialise the node pairs whose full texts meet the Jaccard threshold."""
    return materialise(
        pairs.select("a", "b", explode(array("a", "b")).alias("node"))
        .join(candidates, "node")
        .groupBy("a", "b")
        .agg(collect_list("text").alias("texts"))
        .mapInArrow(partial(_verify_pairs, similarity), "a long, b long")
    )


def _compute_sketches(similarity: Similarity, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, SKETCH_BYTES):
        words = minhash.split_words(batch["text"])
        sketches = Sketches.of(
            *minhash.hash_shingles(words, similarity.shingle_words), similarity
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "digest": pa.array(minhash.compute_digests(words), pa.binary()),
                "n_shingles": sketches.sizes,
                "signature": matrix_to_binary_array(sketches.signatures),
                "parity": matrix_to_binary_array(sketches.parities),
            }
        )


def _to_matrix(binary_array: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(get_bytes_and_offsets(binary_array)[0], dtype).reshape(
        len(binary_array), -1
    )


def _compute_lsh_keys(similarity: Similarity, batches: Batches) -> Batches:
    for batch in batches:
        keys = similarity.keys(_to_matrix(batch["signature"], "<u2"))
        offsets = keys.shape[1] * np.arange(len(keys) + 1)
        yield pa.record_batch(
            {"node": batch["node"], "keys": to_list_array(keys.ravel(), offsets)}
        )


class _TileBatch:
    """Flattened members of a batch of tiles. Pairs are (2, n) arrays of member indices."""

    def __init__(self, batch: pa.RecordBatch, similarity: Similarity) -> None:
        self.rows, self.similarity = batch, similarity
        self.members = batch["members"].flatten()
        self.offsets = list_offsets(batch["members"])
        self.tile = list_parent_indices(self.offsets)
        self.node = self.members.field("node").to_numpy()
        self.component = self.members.field("component").to_numpy().copy()
        self.sketches = Sketches(
            self.members.field("n_shingles").to_numpy(),
            _to_matrix(self.members.field("signature"), "<u2"),
            _to_matrix(self.members.field("parity"), "<u8"),
        )

    def near_pairs(self) -> Iterator[np.ndarray]:
        """Yield chunks of cross-component pairs within each tile that pass the sketch filters."""
        tile_starts = self.offsets[self.tile]
        num_preceding = np.arange(len(self.node)) - tile_starts
        for start, end in split_ranges_by_cost(num_preceding, PAIRS_AT_ONCE):
            a = np.repeat(np.arange(start, end), num_preceding[start:end])
            pairs = np.stack(
                [a, concat_ranges(tile_starts[start:end], num_preceding[start:end])]
            )
            pairs = pairs.compress(
                self.component[pairs[0]] != self.component[pairs[1]], axis=1
            )
            yield pairs[:, self.sketches.may_be_near(*pairs, self.similarity)]

    def own_pairs(self) -> Iterator[np.ndarray]:
        """Yield candidate pairs, skipping those already covered by a bucket with a smaller key."""
        keys = np.ascontiguousarray(self.similarity.keys(self.sketches.signatures))
        is_smaller = keys < self.rows["key"].to_numpy()[self.tile, None]
        for pairs in self.near_pairs():
            a, b = pairs
            yield pairs[:, ~((keys[a] == keys[b]) & is_smaller[a]).any(axis=1)]


def _iter_tile_batches(
    batches: Batches, similarity: Similarity
) -> Iterator[_TileBatch]:
    for batch in batches:
        for start, end in split_ranges_by_cost(
            np.diff(list_offsets(batch["members"])), MEMBERS_AT_ONCE
        ):
            yield _TileBatch(batch[start:end], similarity)


def _select_candidate_per_node(similarity: Similarity, batches: Batches) -> Batches:
    for tiles in _iter_tile_batches(batches, similarity):
        pairs = np.hstack(list(tiles.near_pairs()))
        pairs = np.hstack([pairs, pairs[::-1]])
        a, b = tiles.node[pairs[:, tiles.component[pairs[0]] != BYSTANDERS]]
        order = np.lexsort(
            [
                minhash.splitmix64_finalise(
                    (a * 0x5851F42D4C957F2D + b).view(np.uint64)
                ),
                a,
            ]
        )
        selected = order[run_start_mask(a[order])]
        yield pa.record_batch({"a": a[selected], "b": b[selected]})


def _assign_run_pairs(similarity: Similarity, batches: Batches) -> Batches:
    """Emit each member once per run it has a candidate in; `low` and `high` identify the run pair."""
    for tiles in _iter_tile_batches(batches, similarity):
        pair_chunks, num_members = list(tiles.own_pairs()), len(tiles.node)
        run_ids = _assign_runs(
            tiles,
            sum(
                np.bincount(pairs.ravel(), minlength=num_members)
                for pairs in pair_chunks
            ),
        )
        member_run_keys = [
            np.unique(pairs * num_members + run_ids[pairs[::-1]])
            for pairs in pair_chunks
        ]
        member_indices, other_run_ids = np.divmod(
            np.unique(np.concatenate(member_run_keys)), num_members
        )
        yield pa.record_batch(
            {
                **{
                    name: tiles.rows[name].take(tiles.tile[member_indices])
                    for name in ("key", "tile")
                },
                "low": tiles.node[np.minimum(run_ids[member_indices], other_run_ids)],
                "high": tiles.node[np.maximum(run_ids[member_indices], other_run_ids)],
                **{
                    name: tiles.members.field(name).take(member_indices)
                    for name in MEMBER
                },
            }
        )


def _assign_runs(tiles: _TileBatch, partners: np.ndarray) -> np.ndarray:
    """Partition paired members into runs for the text shuffle and return each member's run id.

    `partners` holds the candidate count per member. A run id is the index of its first member.
    Short runs spread a tile across tasks. When members have many candidates, the run length grows
    to the mean candidate count to limit text replication. `RUN_SHINGLES` bounds memory per run.
    """
    order = np.lexsort([tiles.node, tiles.component, tiles.tile])
    paired = order[partners[order] > 0]
    tile_ids = tiles.tile[paired]
    mean_degree = (
        np.bincount(tile_ids, partners[paired])[tile_ids].astype(np.int64)
        // np.bincount(tile_ids)[tile_ids]
    )
    costs = np.maximum(
        tiles.sketches.sizes[paired], RUN_SHINGLES // np.maximum(mean_degree, RUN_NODES)
    )
    cost_offsets = lengths_to_offsets(costs)[:-1]
    run_numbers = (
        cost_offsets - cost_offsets[np.searchsorted(tile_ids, tile_ids)]
    ) // RUN_SHINGLES
    is_run_start = run_start_mask(tile_ids) | run_start_mask(run_numbers)
    run_ids = np.zeros(len(partners), np.int64)
    run_ids[paired] = paired[is_run_start][np.cumsum(is_run_start) - 1]
    return run_ids


def _link_components(similarity: Similarity, batches: Batches) -> Batches:
    for tiles in _iter_tile_batches(batches, similarity):
        a, b = np.array(list(_spanning_pairs(tiles)), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": tiles.node[a], "b": tiles.node[b]})


def _spanning_pairs(tiles: _TileBatch) -> Iterator[tuple[int, int]]:
    """Yield verified near-duplicate pairs, skipping those whose components are already merged."""
    similarity = tiles.similarity
    component = tiles.component
    texts = tiles.members.field("text")
    candidate_pairs = (pair for pairs in tiles.own_pairs() for pair in pairs.T.tolist())
    for _, pairs in groupby(candidate_pairs, lambda pair: tiles.tile[pair[0]]):
        shingle_cache = {}
        for a, b in pairs:
            if component[a] == component[b]:
                continue
            for member in (a, b):
                if member not in shingle_cache:
                    shingle_cache[member] = similarity.shingles(
                        texts[member].as_buffer().to_pybytes()
                    )
            if similarity.sets_are_near(shingle_cache[a], shingle_cache[b]):
                component[component == component[a]] = component[b]
                yield a, b


def _verify_pairs(similarity: Similarity, batches: Batches) -> Batches:
    for batch in batches:
        pairs = batch["texts"].cast(pa.list_(pa.binary()))
        is_near_duplicate = [similarity.are_near(*pair.as_py()) for pair in pairs]
        yield batch.select(["a", "b"]).filter(pa.array(is_near_duplicate, pa.bool_()))
