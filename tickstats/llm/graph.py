"""Connected components of a graph whose edges are a DataFrame.

Two alternating steps re-hang nodes on smaller neighbours until each component is a star
around its smallest node. Nothing is collected: each step is an aggregation, which combines
a node's edges before the shuffle, and a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.texts import checkpoint


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, longs): component is
    the smallest node that can be reached. Loops and repeated edges change nothing."""
    now = stars(edges)
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def stars(edges: DataFrame) -> DataFrame:
    """An edge from each node a to the smallest node b of its component, without those that are
    the smallest themselves."""
    now = _downward(edges)
    while True:
        now = checkpoint(_smaller_star(_larger_star(now)))
        if _only_stars(now):
            return now


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node that hangs on another hangs on that one alone, and nothing on it."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("on"), F.min("hangs").alias("least"))
    return nodes.where("on > 1 OR (on = 1 AND least = 0)").isEmpty()


def _downward(edges: DataFrame) -> DataFrame:
    """Edges from the larger node a to the smaller node b. Repeats stay: each round ends
    without them."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _larger_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")))


def _smaller_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(hung.unionByName(least.select("a", F.col("m").alias("b")))).distinct()
