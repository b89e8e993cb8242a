"""Connected components in a number of iterations logarithmic in the size of the graph.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Their small-star
step is extended to all edges in a partition, which merges at least as many nodes per shuffle.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its component, given two columns of bigint node IDs.

    Returns (node, component). The minimum node of each component is omitted.
    """
    endpoint_cols = edges.columns
    parent_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    ).filter("node != parent")
    while True:
        forest = materialize(_merge_within_partitions(parent_edges), "components")
        if _is_star_forest(forest):
            return forest.select("node", F.col("parent").alias("component")).distinct()
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        with_grandparents = lookup(forest, grandparents, ["parent"], "left")
        parent_edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def union_sets(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find locally. ``roots`` maps each element to its set's minimum; ``edges`` has shape (2, n_edges)."""
    roots = roots.copy()
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    undirected = forest.union(forest.select("parent", "node")).toDF("node", "neighbour")
    bounds = undirected.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
    )
    return bounds.filter("lowest < node AND lowest != highest").isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
            for batch in batches
        ]
        if not chunks:
            return
        node_ids, endpoint_indices = np.unique(
            np.concatenate(chunks, axis=1), return_inverse=True
        )
        roots = union_sets(np.arange(len(node_ids)), endpoint_indices.reshape(2, -1))
        has_parent = roots != np.arange(len(node_ids))
        yield pa.record_batch(
            {"node": node_ids[has_parent], "parent": node_ids[roots[has_parent]]}
        )

    # The rebalance hint co-locates each node's edges but still splits skewed partitions.
    return edges.hint("rebalance", "node").mapInArrow(
        link_to_roots, "node bigint, parent bigint"
    )
