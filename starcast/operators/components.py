"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of steps grows with the logarithm of a component's size, not with its diameter. Each step
is an aggregation and a lookup join, so a high-degree node's edges are never collected in one task.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from starcast.operators.joins import lookup_join
from starcast.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in a two-column edge list.

    The root is the component's smallest node.
    """
    edges = _canonicalize_edges(raw_edges)
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        edges = next(steps)(edges)
    return edges.toDF("node", "root")


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Orient edges from ``node`` to a smaller ``neighbor``, dropping duplicates and self-loops."""
    endpoints = raw_edges.columns
    edges = raw_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("neighbor")
    )
    return materialize(edges.filter("node > neighbor").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbor", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = (
        _symmetrize_edges(edges)
        .groupBy("neighbor")
        .agg(F.min(least("node", "neighbor")).alias("to"))
    )
    return _canonicalize_edges(
        lookup_join(edges, min_neighbors, "neighbor").select("node", "to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbors = edges.groupBy("node").agg(F.min("neighbor").alias("to"))
    return _canonicalize_edges(
        lookup_join(edges, min_neighbors, "node")
        .select("neighbor", "to")
        .union(min_neighbors)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("min(neighbor) AS low"), count("*"))
    )
    return (
        node_stats.toDF("node", "low", "degree")
        .filter("low < node AND degree > 1")
        .isEmpty()
    )
