"""Connected components using the large-star and small-star steps of Kiveris et al. (2014).

Neither step increases the edge count, and path lengths shrink geometrically. High-degree nodes are handled with an
aggregation and a splittable join, without collecting adjacency lists.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import checkpoint, checkpoint_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the minimum connected node id) for edges of two bigint columns.

    The minimum node of each component is omitted. Converged components are excluded from later iterations,
    and most converge in the first if related edges are in adjacent rows.
    """
    active_edges = edges.toDF("node", "parent")
    converged = []
    while True:
        # Batch boundaries can change when a task is retried, so materialize the result before the shuffle.
        active_edges = checkpoint_as_table(_compress_paths_per_batch(active_edges))[
            0
        ].distinct()
        pending_parents, pending_count = checkpoint_as_table(
            _unconverged_parents(active_edges)
        )
        converged.append(
            lookup_join(active_edges, pending_parents, ["parent"], "left_anti")
            if pending_count
            else active_edges
        )
        if not pending_count:
            return reduce(DataFrame.union, converged).withColumnRenamed(
                "parent", "component"
            )
        pending_edges = checkpoint(
            lookup_join(active_edges, pending_parents, ["parent"], "left_semi")
        )
        active_edges = _small_star(checkpoint(_large_star(pending_edges)))


def merge_trees(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's root (minimum connected node) after adding ``edges``, which has one edge per column."""
    roots = roots.copy()
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the centres of the stars that share a node with another star."""
    memberships = edges.union(edges.select("parent", "parent"))
    shared_nodes = (
        memberships.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("shared"))
        .filter("shared")
    )
    return (
        lookup_join(memberships, shared_nodes, ["node"], "left_semi")
        .select("parent")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(edges, min_parents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    source_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return lookup_join(edges, min_parents, ["node"]).select(
        source_node.alias("node"), col("lowest").alias("parent")
    )


def _compress_paths_per_batch(edges: DataFrame) -> DataFrame:
    """Compress the edges of each Arrow batch into stars with the same connectivity, to reduce the iteration count."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate([batch["node"], batch["parent"]]), return_inverse=True
            )
            roots = merge_trees(np.arange(len(nodes)), endpoints.reshape(2, -1))
            has_parent = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
            )

    return edges.mapInArrow(compress_paths, "node bigint, parent bigint")
