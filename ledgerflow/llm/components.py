"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Each step first links every node's larger neighbours to its smallest one, then its smaller
    ones, until only stars around the smallest nodes are left, after about as many steps as the
    logarithm of the longest path. Minima are combined before the shuffle, so a node with very many
    neighbours does no harm. Each step's edges are written, which keeps the plan short.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = written(edges, "edges"), None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = state
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(nearest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = written(smaller.select("a", F.col("m").alias("b")).union(smaller.select("b", "m").where("b <> m"))
                        .distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
