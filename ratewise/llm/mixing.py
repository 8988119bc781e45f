"""Mix document sources to target weights.

Tokens are summed per source, each source's target gives its repetition rate,
and every document is emitted floor(rate) times plus one more time with the
fraction's probability.  The draws of a source are seeded by a hash and spread
evenly over its documents by size, so that the words taken stay close to the
target and reruns agree.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_REPEATS = 3
WEIGHT_CYCLE = (5, 2, 1)
BROADCAST_SOURCES = 100_000
DRAWN_TOGETHER = 2_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give the rows of ``sources`` the weights of ``cycle`` in turn, by code point of ``source``, null last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (order - 1) % len(cycle) + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share out all tokens by weight; no source gets more than ``max_repeats`` times its size.

    ``sources`` has source, source_size and weight, one row per source; only
    these rows meet in one task, never documents.  What a full source can't
    take is shared again by weight.  Filling sources in the order in which
    they reach their limit finds the final level in one pass: the first source
    that stays below its limit sets it.
    """
    limit = F.col("source_size") * max_repeats
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = sources.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
    return levels.withColumn("target", F.least(limit.cast("double"), level * F.col("weight"))).drop("level")


def plan_mix(docs: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE, max_repeats: float = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: the input's struct ``row`` with size, source_size, target and copies.

    A null text has size 0; a null source is a source of its own.  Large
    sources draw in random groups of about ``DRAWN_TOGETHER`` documents, so
    that no task has to order a whole source.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), word_count(F.col("text")).alias("size"))
    sums = (
        docs.select("source", word_count(F.col("text")).alias("size"))
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    )
    rates = source_targets(cycled_weights(sums, cycle), max_repeats).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = rates.select(
        F.col("source").alias("rated"), "source_size", "target", F.ceil(F.col("documents") / DRAWN_TOGETHER).alias("groups"), rate.alias("rate")
    )
    own = F.xxhash64("row.doc_id", "row.text", F.lit(seed))
    drawn = sized.join(rates, sized.source.eqNullSafe(rates.rated)).withColumns({"own": own, "group": F.pmod(own, F.col("groups"))})
    place = F.row_number().over(Window.partitionBy("source", "group").orderBy("size", "own"))
    start = F.pmod(F.xxhash64("source", "group", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    part = F.col("rate") - F.floor("rate")
    # The running sum of the fraction passes a whole number with exactly its probability.
    extra = F.floor(start + place * part) - F.floor(start + (place - 1) * part)
    return drawn.withColumn("copies", (F.floor("rate") + extra).cast("long")).select("row", "size", "source_size", "target", "copies")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target of its source, and the words taken, repeats counted."""
    return plan_mix(docs.select("doc_id", "text", "source")).select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with the columns of ``docs``."""
    return plan_mix(docs).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
