"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns ``a`` and ``b``, longs).

    Each round replaces every node by the neighbour (or itself) that comes first
    in a random order, which joins a good part of every component whatever its
    shape, until no edge is left. Only minima are taken per node, so a node with
    very many neighbours costs one row per task.
    """
    edges = saved(edges.select("a", "b").where("a != b").distinct(), "components")
    rounds, number = [], 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        salt = F.lit(number)

        def order(node: str):
            return F.struct(F.xxhash64(node, salt).alias("rank"), F.col(node).alias("node"))

        least = both.groupBy("a").agg(F.min(order("b")).alias("other"), F.first(order("a")).alias("own"))
        first = saved(least.select(F.col("a").alias("node"), F.least("own", "other")["node"].alias("component")), "components")
        rounds.append(first)
        left = first.select(F.col("node").alias("a"), F.col("component").alias("new_a"))
        right = first.select(F.col("node").alias("b"), F.col("component").alias("new_b"))
        moved = edges.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = saved(moved.where("a != b").distinct(), "components")
        number += 1
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = found.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = earlier.join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return saved(found, "components")
