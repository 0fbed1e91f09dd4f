"""Graph algorithms built on iterative joins. The iteration count is logarithmic in the longest path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators.joins import salted_lookup_join, with_group_minimum
from clickmill.sources.folders import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges_with_min = with_group_minimum(
        _symmetrize_edges(edges), "node", "neighbour", "smallest"
    )
    return edges_with_min.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(node, smallest) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_minimum(edges, "node", "neighbour", "smallest")
    return edges_with_min.selectExpr(
        "IF(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND any(neighbour < node) AS inner_node"))
    )
    return degrees.filter("inner_node").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from ``(node, neighbour)`` edges, labelling each component by its smallest node.

    The smallest node itself is omitted from the output. Alternates the large-star and small-star operations of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    Edges always point from the larger node to the smaller.
    """
    oriented_edges = input_edges.filter("node != neighbour").selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
    return edges.withColumnRenamed("neighbour", "component")


def trace_roots(parents: DataFrame) -> DataFrame:
    """Compute ``(node, parent, root, depth)`` from one ``(node, parent)`` row per node.

    The root is the first ancestor without a parent. Root and depth are null for paths that reach a cycle. Pointer
    jumping doubles the distance covered each iteration; once an iteration resolves no nodes, only cyclic paths remain.
    """
    paths = materialize(
        parents.selectExpr(
            "node", "parent", "parent AS root", "1 AS depth", "false AS settled"
        )
    )
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, previous_count):
        ancestors = paths.selectExpr(
            "node AS root", "struct(root, depth, settled) AS ahead"
        )
        extended_paths = salted_lookup_join(
            paths.filter("NOT settled"), ancestors, "root", "left"
        ).selectExpr(
            "node",
            "parent",
            "coalesce(ahead.root, root) AS root",
            "try_add(depth, IF(ahead IS NULL, 0, ahead.depth)) AS depth",
            "coalesce(ahead.settled, true) AS settled",
        )
        paths = materialize(
            paths.filter("settled").unionByName(extended_paths).hint("rebalance")
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT settled").count()
    return paths.selectExpr(
        "node",
        "parent",
        "IF(settled, root, NULL) AS root",
        "IF(settled, depth, NULL) AS depth",
    )
