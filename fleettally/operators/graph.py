"""Graph operators on edge lists. Each iteration is checkpointed to keep query plans small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.operators.joins import join_summary
from fleettally.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same type. Implements the alternating large-star /
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The iteration count grows with the logarithm of a component's size rather than its diameter,
    and adjacency lists are never collected.
    """
    links = materialize(_orient_edges(edges))
    while not _is_star_forest(links):
        bidirectional = links.union(links.select("root", "node"))
        large_star = _with_min_neighbour(bidirectional).filter(
            F.col("root") > F.col("node")
        )
        links = _orient_edges(large_star.select("root", "least"))
        small_star = _with_min_neighbour(links).select(
            F.explode(F.array("node", "root")), "least"
        )
        links = materialize(_orient_edges(small_star))
    return links


def hops_to_targets(
    targets: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum ``hops`` from each ``node`` to a target, omitting nodes with no path.

    ``edges`` are directed from ``node`` to ``next_node``. Each value of ``keys`` identifies a
    separate graph, and one breadth-first search covers them all. ``edges`` is read in every
    iteration, so materialize it first.
    """
    hops = 0
    visited = materialize(targets.select(*keys, "node", F.lit(hops).alias("hops")))
    while not (frontier := visited.filter(F.col("hops") == hops)).isEmpty():
        hops += 1
        predecessors = edges.join(
            frontier.withColumnRenamed("node", "next_node"), [*keys, "next_node"]
        )
        visited = materialize(
            visited.union(predecessors.select(*keys, "node", F.col("hops") + 1))
            .groupBy(*keys, "node")
            .agg(F.min("hops").alias("hops"))
        )
    return visited


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping duplicates and self-loops."""
    return (
        edges.toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("root"), F.col("node")).alias("least")
    )
    return join_summary(edges, min_neighbours, ["node"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()
