"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(`node`, `component`) for every node of the edges (`a`, `b`); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to its smallest one, then
    every node's smaller neighbours are. Edges never multiply, and the number of rounds grows with the
    logarithm of the graph.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
        edges = stored(tied.select("edge.*").where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
