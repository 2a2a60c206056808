"""Connected components of a graph of links, by repeated shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.llm.frames import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) of every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, and then its smaller ones and itself, of its smallest neighbour.
    Links only ever become fewer or point lower, and each step is a partial
    minimum and a join, so a node with very many links is no single task. Each
    round is written to the shared folder.
    """
    edges = materialize(links.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))

        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        lower = down.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(lower.union(least.select("a", "low")).distinct())

        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
