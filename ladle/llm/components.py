"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.words import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Every round re-hangs the larger neighbours of each node, then its smaller ones, on the smallest
    neighbour, until the graph is one star per component.  The number of rounds grows with the
    logarithm of the graph, no task needs a whole component, and each round is checkpointed.  Edges with a
    null end are left out; no edges give no rows.
    """
    stars = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = checkpointed(_small_star(_large_star(stars)))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _signature(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    return _rehang(both, "b > a")


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _lowest(down)
    return _rehang(down, "b < a").union(low.where("low < a").select("a", F.col("low").alias("b"))).distinct()


def _lowest(neighbours: DataFrame) -> DataFrame:
    return neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _rehang(neighbours: DataFrame, which: str) -> DataFrame:
    """Each chosen neighbour b of a, as an edge from b to the smallest node around a."""
    moved = neighbours.where(which).join(_lowest(neighbours), "a")
    return moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
