"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.lookup import lookup
from starcast.sources.tables import Table, drop_scratch_tables, store

# Number of edges that a task buffers before contracting them.
EDGES_PER_CONTRACTION = 1_000_000


def connected_components(edges_df: DataFrame) -> Table:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes themselves are omitted.

    Each iteration rewires every edge towards the smallest known neighbours of its endpoints, halving the depth
    of all trees, until only star graphs remain (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components"). Each task first contracts its own edges locally. The edge count never grows,
    and high-degree nodes are pre-aggregated or salted, so their edges are never collected in one task.

    Args:
        edges_df: Two non-null ``bigint`` columns. Duplicate edges and self-loops are allowed.
    """
    scratch_tables = []
    while True:
        oriented_df = edges_df.toDF("a", "b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS below"
        )
        contracted = store(
            oriented_df.hint("rebalance", "below").mapInArrow(
                _contract_edges, "node bigint, below bigint"
            )
        )
        roots = store(
            contracted.df.groupBy("node").agg(F.min("below").alias("root")), "node"
        )
        neighbour_roots = Table(
            roots.df.toDF("below", "further"), ("below",), roots.n_rows, roots.n_bytes
        )
        rewired_df = lookup(contracted.df, roots, neighbour_roots).selectExpr(
            "if(below = root, node, root) AS a",
            "coalesce(further, below) AS b",
            "below != root OR further IS NOT NULL AS has_moved",
        )
        next_edges = store(rewired_df, n_moved=F.count_if("has_moved"))
        drop_scratch_tables(contracted, *scratch_tables)
        if not next_edges.metrics["n_moved"]:
            drop_scratch_tables(next_edges)
            return roots
        edges_df = next_edges.df.select("a", "b")
        scratch_tables = [next_edges, roots]


def with_root(nodes: DataFrame, roots: Table) -> DataFrame:
    """Add each ``node``'s ``root``, defaulting to the node itself if it has no match in ``roots``."""
    return lookup(nodes, roots).withColumn("root", F.coalesce("root", "node"))


def with_component_min(nodes: DataFrame, roots: Table, column: str) -> DataFrame:
    """Add a ``least`` column with the minimum of ``column`` over each ``node``'s component."""
    rooted_df = store(with_root(nodes, roots)).df
    return lookup(
        rooted_df,
        store(rooted_df.groupBy("root").agg(F.min(column).alias("least")), "root"),
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_batches(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(buffered)
        return pa.record_batch(
            list(spanning_edges(*map(np.asarray, edges.columns))), edges.schema.names
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= EDGES_PER_CONTRACTION:
            yield contract_batches(buffered)
            buffered = []
    if buffered:
        yield contract_batches(buffered)
