"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that it is linked with, directly or not, or is itself.

    `links` has the columns `a` and `b` (long); links with a null end or to the node itself
    don't count, and nodes without other links are left out. Each pass moves every node's
    larger neighbours, then its smaller ones, to the smallest neighbour, until nothing
    changes; passes grow with the logarithm of the longest path, and no task needs all
    links of a node.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(moved.unionByName(smallest.withColumnRenamed("least", "b")).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            smallest = edges.select(F.col("b").alias("a"), "b").distinct()
            return edges.unionByName(smallest).toDF("node", "component")


def _state(edges: DataFrame) -> tuple:
    """A digest of a set of links, to see whether a pass changed it."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("a"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(38,0)"))).first())
