"""Connected components of a graph whose edges may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node, and then all smaller ones, to the smallest."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    tied = small.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.union(least.select("a", F.col("m").alias("b"))).distinct()


def _print(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The component of each node of the edges (``a``, ``b``): (``id``, ``component``), the smallest id of its own.

    Nodes that are the smallest of their component are not listed, nor are nodes without
    edges. The work of a round doesn't depend on the size of a component, and rounds
    grow with the logarithm of its longest path.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _print(edges)
    while True:
        parents = edges.groupBy("a").agg(F.count("*").alias("n"))
        chained = edges.select(F.col("b").alias("a")).distinct().join(parents, "a", "left_semi")
        if parents.filter("n > 1").isEmpty() and chained.isEmpty():
            break
        edges = stored(_stars(edges))
        if (after := _print(edges)) == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
