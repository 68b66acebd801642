"""Distributed connected components for graphs too large for one machine.

Each iteration first contracts the components within each partition. One large-star and one
small-star step (Kiveris et al., 2014) then propagate the merges across partitions. No step
increases the edge count, and a path of n nodes converges in about log n iterations. High-degree
nodes are only aggregated and joined, so partial aggregation and AQE skew handling spread the load.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tillscope.llm.corpus import materialise


def connected_components(
    input_edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node id it is connected to.

    The smallest node of each component is omitted from the result. `input_edges` has the long
    columns `a` and `b`. It is read twice, so it should be materialised first.
    """
    edges = input_edges.select(col("a").alias("node"), col("b").alias("component"))
    num_partitions = edges.count() // links_per_task + 1
    while True:
        edges = materialise(
            edges.repartition(num_partitions).mapInArrow(
                _contract_partition, edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialise(_large_star(edges)))


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[label_components(*node_idx, len(nodes))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "component": roots[roots < nodes]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every source node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("node", "component")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).count() == 0


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour, materialised so that AQE can split skewed joins."""
    return materialise(edges.groupBy("node").agg(F.min("component").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "component")
    return edges.join(min_neighbours, "component", "left").select(
        "node", coalesce("lowest", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("component") == col("lowest")
    source_node = when(is_min_neighbour, col("node")).otherwise(col("component"))
    return (
        edges.join(_get_min_neighbours(edges), "node")
        .select(source_node.alias("node"), col("lowest").alias("component"))
        .distinct()
    )
