"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the algorithm converges in a logarithmic number of iterations even on a long path.
"""

from pyspark.sql import DataFrame

from rollcurve.functions.sql import aliased_columns
from rollcurve.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to the smallest node in its connected component (``root``).

    Root nodes have no row of their own in the result.
    """
    parent_edges = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*aliased_columns(least="min(neighbour)", degree="count(*)"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = _symmetrize_edges(edges)
    min_neighbours = neighbours.groupBy("node").agg(
        *aliased_columns(root="least(min(neighbour), node)")
    )
    return (
        neighbours.filter("neighbour > node")
        .join(min_neighbours, "node")
        .selectExpr("neighbour AS node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(*aliased_columns(least="min(root)"))
    return (
        edges.join(min_neighbours, "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
