"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(table: DataFrame, rows: int = 250_000) -> DataFrame:
    """``table`` written to the checkpoint folder and read in partitions of about ``rows`` rows.

    Later shuffles write files for each partition that they read, so a small
    table in many partitions would cost more disk than its rows.
    """
    kept = table.checkpoint()
    n = kept.coalesce(8).agg(F.count("*")).first()[0]
    return kept.coalesce(n // rows + 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (a, b): node, component.

    Alternates large-star and small-star steps, which keep every component
    connected while they pull its nodes towards the smallest one.  The number
    of steps grows with the logarithm of the longest path.  Each step is
    written to the checkpoint folder.
    """
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    # Edges never grow in number, so each step keeps to as many partitions.
    parts, last = pairs.rdd.getNumPartitions(), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")).coalesce(parts)
        # Large star: greater neighbours go to the smallest one.
        pairs = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(parts)
        # Small star: a node and its smaller neighbours go to the smallest of them.
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        joined = pairs.join(least, "a")
        pairs = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").unionByName(least.select("a", F.col("m").alias("b")))
        pairs = pairs.coalesce(parts).distinct().coalesce(parts).checkpoint()
        now = pairs.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if now == last:
            break
        last = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
