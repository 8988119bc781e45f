"""Exact deduplication by progressive refinement.

Texts are grouped by length, then by a hash of their first characters, and
only rows whose group still has company are hashed whole.  All steps are
DataFrame expressions; the shuffled rows hold ids and hashes, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import SPACES

PREFIX_CHARS = 256
# A group with a larger share of all documents is large; there are at most so many of them as this goes into one.
LARGE_SHARE = 0.001


def without_spaces(text: Column) -> Column:
    """The text with its ASCII white space deleted; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for space in SPACES:
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def duplicate_groups(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per text that occurs more than once, white space aside.

    Returns ``text_sha256``, ``keep_id`` (of the longest original text, then
    the smallest doc_id; a null id comes last), ``keep_chars`` and
    ``group_size``.  An empty table gives no rows.
    """
    narrow = docs.select("doc_id", "text").withColumn("squeezed", without_spaces(F.col("text")))
    narrow = narrow.withColumn("length", F.char_length("squeezed"))
    lengths = narrow.groupBy("length").agg(F.count("*").alias("n")).where("n > 1").select("length")
    prefixed = narrow.withColumn("prefix", F.xxhash64(F.substring("squeezed", 1, prefix_chars)))
    shared = (
        prefixed.select("length", "prefix")
        .join(lengths, "length", "left_semi")
        .groupBy("length", "prefix")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("length", "prefix")
    )
    survivors = prefixed.select(
        "length",
        "prefix",
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
        F.sha2("squeezed", 256).alias("text_sha256"),
    ).join(shared, ["length", "prefix"], "left_semi")
    first = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    return (
        survivors.groupBy("text_sha256")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("text_sha256", F.col("first.doc_id").alias("keep_id"), (-F.col("first.shorter")).alias("keep_chars"), "group_size")
    )


def mark_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Every document with the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space), one row per input row.  Of rows alike in id and
    length within a group one is kept.  Null and empty texts are equal.
    """
    rows = (
        docs.select(
            "doc_id",
            F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
            F.sha2(without_spaces(F.col("text")), 256).alias("text_sha256"),
        )
        .groupBy("doc_id", "chars", "text_sha256")
        .agg(F.count("*").alias("copies"))
    )
    # The rows of a large group stay where they are; those groups are few.
    groups = duplicate_groups(docs, prefix_chars).checkpoint()
    large = F.col("group_size") > LARGE_SHARE * docs.count()
    marked = rows.join(F.broadcast(groups.where(large)), "text_sha256", "left")
    others = marked.where("group_size is null").select(*rows.columns).join(groups.where(~large), "text_sha256", "left")
    best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    alone = F.col("group_size").isNull()
    return (
        marked.where("group_size is not null")
        .unionByName(others)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (alone | (best & (F.col("copy") == 1))).alias("kept"),
            "text_sha256",
        )
    )
