"""Connected components of a large link table, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import shared_root


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``u`` the least of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("m"))


def _star(edges: DataFrame) -> DataFrame:
    """Link every neighbour in ``edges`` (u, v), and u, to u's least neighbour."""
    joined = edges.join(_least_neighbour(edges), "u")
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        joined.select("u", F.col("m").alias("v"))
    ).filter("u > v").distinct()


def connected_components(links: DataFrame, most_rounds: int = 100) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b), where component is
    the least node reachable.

    Each round first hangs the larger neighbours of every node on its least
    neighbour, then does the same with the smaller ones, so chains shrink to
    stars in about log(length) rounds.  A node with very many links only adds
    rows to aggregates with map-side combining and to joins that adaptive
    execution splits.  Every round is checkpointed to the shared folder.
    """
    shared_root(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct().checkpoint()
    )
    for _ in range(most_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _least_neighbour(both)
        large = (
            both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.filter("m < u").select("u", F.col("m").alias("v")))
            .filter("u > v").distinct()
        )
        after = _star(large).checkpoint()
        # Stars are final: no node is both a leaf and a centre.
        chained = after.select(F.col("v").alias("u")).join(after.select("u"), "u", "left_semi")
        split = after.groupBy("u").count().filter("count > 1")
        if chained.isEmpty() and split.isEmpty():
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                after.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        edges = after
    raise RuntimeError(f"components still change after {most_rounds} rounds")
