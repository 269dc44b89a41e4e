"""Connected components of a large graph, by contracting edges round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (the least node it can reach) for every node of ``edges(a, b)``.

    In each round every node points to the neighbour with the least hash, or
    to itself, and edges are redrawn between the nodes pointed at.  Hashes
    stand in random order along any path, so about half of the nodes go in
    each round, also on long chains.  A node with very many edges is reduced
    before the shuffle, and joins on it can be split by adaptive execution.
    """
    edges = edges.where("a <> b").distinct().checkpoint()
    labels = None
    while not edges.isEmpty():
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("n"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("n"))
        points = (ends.groupBy("a").agg(F.min(ranked).alias("_best"))
                  .select(F.col("a").alias("node"), F.least("_best", own)["n"].alias("label"))).checkpoint()
        if labels is None:
            labels = points
        else:
            onward = points.select(F.col("node").alias("label"), F.col("label").alias("_next"))
            labels = (labels.join(onward, "label", "left")
                      .select("node", F.coalesce("_next", "label").alias("label"))).checkpoint()
        left = points.select(F.col("node").alias("a"), F.col("label").alias("_a"))
        right = points.select(F.col("node").alias("b"), F.col("label").alias("_b"))
        edges = (edges.join(left, "a").join(right, "b")
                 .select(F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
