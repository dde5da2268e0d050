"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    """Changes whenever an edge does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long).

    ``component`` is the smallest node reachable.  Alternating star rounds:
    each node hangs its larger neighbours, then its smaller ones, below the
    smallest it knows, until nothing moves; edges that all lead to the
    smallest node already take one round.  Rounds grow with the logarithm of
    the longest path.  Self-edges name nodes without links.
    """
    nodes = stored(edges.distinct())
    edges = nodes.where("a <> b")
    before = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")))))
        edges = stored(small.where("a <> b").distinct())
        now = _state(edges)
        if now == before:
            break
        before = now
    everyone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return everyone.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")),
                         "node", "left").select("node", F.coalesce("component", "node").alias("component"))
