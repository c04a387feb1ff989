"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ordered(edges: DataFrame) -> DataFrame:
    pair = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    return pair.where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node with an edge: (node, component).

    ``edges`` has two long columns a and b. Each pass points all larger
    neighbours of a node, then all its smaller ones, at the smallest node it
    knows, which takes a number of passes logarithmic in the longest path. A
    node's neighbours are only ever joined and aggregated, never gathered.
    """
    edges = _ordered(edges.toDF("a", "b")).checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("m").alias("low"))
        large = large.where("high > low").distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(smallest, "high").select(F.col("low").alias("a"), F.col("m").alias("b"))
        edges = _ordered(small.union(smallest)).checkpoint()
    return edges.select("high", "low").union(edges.select("low", "low")).toDF("node", "component").distinct()
