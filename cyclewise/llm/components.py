"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.corpus import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: bigint), component being its smallest node.

    Alternating star contraction: each step hooks nodes to the smallest
    node they can see, first across all neighbours, then across smaller
    ones only, until nothing changes.  The number of steps grows with the
    logarithm of the graph's size.  Minima are aggregated before the
    shuffle, so a node with very many edges stays spread over tasks.
    """
    stars = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = written(_hook_smaller(_hook_larger(stars)), "edges")
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is hooked to the smallest node in its neighbourhood."""
    both = edges.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                         F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("a"), F.least("u", "m").alias("b")).distinct())


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are hooked to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a")
            .select(F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
            .where("a <> b").distinct())
