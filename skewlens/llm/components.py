"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlens.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node that it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  Each step is a
    minimum per node and a join, however large a component is, and the number
    of rounds grows with the logarithm of the longest path.
    """
    edges, before = stored(_downward(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))), None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = _downward(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(_downward(larger.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                                 .unionByName(low.select("u", F.col("m").alias("v")))))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("u > v").distinct()
