"""Graph reachability in a number of Spark jobs logarithmic in the length of the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcart.plans.parallel import prepare_for_skew_join
from lendcart.plans.reuse import materialize


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of ``(child, parent)`` edges as ``(node, ancestor)`` rows.

    The search depth doubles on each iteration. Only shortest distances are kept, so it also
    terminates on cyclic graphs. A node on a cycle is its own ancestor.
    """
    paths = edges.toDF("node", "ancestor").dropna().withColumn("distance", F.lit(1))
    depth = 1
    while True:
        frontier = paths.filter(F.col("distance") == depth).selectExpr(
            "node", "ancestor AS via"
        )
        suffixes = paths.select(
            F.col("node").alias("via"), "ancestor", F.col("distance") + depth
        )
        extended = frontier.join(suffixes, "via").drop("via")
        by_endpoints = paths.union(extended).groupBy("node", "ancestor")
        paths = materialize(by_endpoints.agg(F.min("distance").alias("distance")))
        depth *= 2
        if paths.filter(F.col("distance") == depth).isEmpty():
            return paths.drop("distance")


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each non-isolated node with the minimum node in its component, ignoring self-loops.

    Takes two columns of undirected edges and returns ``(node, component)``. Edges are rewired
    towards lower nodes until each component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Adjacency lists are never collected into a single row.
    """
    non_loop_edges = raw_edges.toDF("a", "b").filter("a <> b")
    edges = non_loop_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            centers = edges.selectExpr("low AS high", "low").distinct()
            return edges.union(centers).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges).toDF("low", "lowest"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
