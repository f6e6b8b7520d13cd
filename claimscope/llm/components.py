"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.documents import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b) but the smallest of each component.

    The two star operations are repeated until every edge leads from a node to the
    smallest node of its component; each result is written to shared storage.
    Edge direction, repeats and loops do not matter.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        stars = edges.groupBy("a").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
        centres = edges.select(F.col("b").alias("a")).distinct()
        if (stars or 0) <= 1 and edges.join(centres, "a", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = stored(_small_star(_large_star(edges)), "edges")
