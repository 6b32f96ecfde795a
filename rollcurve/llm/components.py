"""Distributed connected components for graphs too large to fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rollcurve.llm.text import mix64
from rollcurve.session import materialize

EDGES_PER_TASK = 500_000


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node ``0, ..., num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` (node, hub) with its ``component_id``, the smallest reachable node.

    Each task contracts its partition of the edges to local roots. A node that appears in several
    partitions connects their roots, and these cross-partition edges form the next, smaller graph.
    Edges are partitioned by ``node``, so a high-degree ``hub`` does not cause skew. Roots are chosen
    pseudo-randomly, which shrinks even a long chain by a constant factor per level.
    """
    graph = materialize(edges.selectExpr("node", "hub", "least(node, hub) AS lowest"))
    min_partitions = 4 * edges.sparkSession.sparkContext.defaultParallelism
    levels = []
    while num_edges := graph.count():
        num_partitions = max(
            math.ceil(num_edges / links_per_task), 1 if levels else min_partitions
        )
        forest = materialize(_contract_graph(graph, num_partitions, salt=len(levels)))
        largest_root = expr("max(struct(size, xxhash64(root), root)).root AS hub")
        assignments = materialize(
            forest.groupBy("node").agg(largest_root, F.min("lowest").alias("lowest"))
        )
        # Two tasks may choose the same root. A self-loop on that root then propagates the minimum node ID.
        memberships = forest.selectExpr("node", "root", "lowest AS lowest_there").join(
            assignments, "node"
        )
        cross_edges = memberships.filter("root != hub OR lowest_there != lowest")
        graph = materialize(
            cross_edges.groupBy(col("root").alias("node"), "hub").agg(
                F.min("lowest").alias("lowest")
            )
        )
        levels.append(assignments)
    labels = levels.pop() if levels else graph
    for assignments in reversed(levels):
        parent_labels = labels.selectExpr("node AS hub", "lowest AS final")
        labels = assignments.join(parent_labels, "hub", "left").selectExpr(
            "node", "coalesce(final, lowest) AS lowest"
        )
    return labels.selectExpr("node", "lowest AS component_id")


def _contract_graph(graph: DataFrame, num_partitions: int, salt: int) -> DataFrame:
    """Return the root, size and smallest original node of each node's local component, per edge partition."""

    def contract_partition(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["hub"].to_numpy()])
        _, first_idx, local_ids = np.unique(
            mix64(endpoints.view(np.uint64) + salt),
            return_index=True,
            return_inverse=True,
        )
        nodes, (src, dst) = endpoints[first_idx], local_ids.reshape(2, -1)
        roots = find_local_roots(len(nodes), src, dst)
        min_ids = nodes.copy()
        np.minimum.at(min_ids, roots[src], edges["lowest"].to_numpy())
        sizes = np.bincount(roots)
        return pa.table(
            {
                "node": nodes,
                "root": nodes[roots],
                "size": sizes[roots],
                "lowest": min_ids[roots],
            }
        )

    partitions = graph.selectExpr(
        "*", f"pmod(xxhash64(node, {salt}), {num_partitions}) AS share"
    ).groupBy("share")
    return partitions.applyInArrow(
        contract_partition, "node BIGINT, root BIGINT, size BIGINT, lowest BIGINT"
    )
