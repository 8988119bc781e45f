"""A Merkle manifest of a table of documents: one root hash per language and one over all.

Every document's hash is a leaf.  A language's leaves stand in order of
doc_id; eight neighbours at a time become one node of the next level, up to
the language's root.  The languages' roots are joined in the same way.  A
level is one grouped pivot: conditional aggregates spread a node's children
into eight slot columns.  All slots together hash to the node, and all but a
child's own slot are that child's siblings, from which a received copy of the
document can be checked without the rest of the table.

Only ids and hashes are shuffled.  Levels are written under the session's
shared folder, so that a lost executor costs one level, not the whole tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.sources.storage import work_dir

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_hash(parts: Sequence[Column | str]) -> Column:
    """SHA-256 in lower-case hex of the parts put together; null parts count as nothing."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_hash(text: str = "text") -> Column:
    """The hash of one document; each field is written as its byte count and value, a null one as ``-``.

    ``text`` names the column that holds the text.
    """
    values = [F.col(text if name == "text" else name).cast("string") for name in FIELDS]
    return joined_hash([F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _tree_key(lang: Column) -> Column:
    """Sorts as the languages do, null first."""
    return F.when(lang.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), lang))


def _numbered(nodes: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """``nodes`` with their ``place`` within their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks by tree and ``order``.  A row's place is
    its number in its own partition, less that of the partition's first row of
    the tree, plus the tree's rows in earlier partitions.  So a tree may span
    any number of tasks.
    """
    spark = nodes.sparkSession
    nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    # One row per tree and task meets here, never the nodes themselves.
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    offsets = runs.select("tree", "part", F.sum("n").over(tree).alias("size"), (before - F.col("first")).alias("shift"))
    return rows.join(offsets, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _grow(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The levels of all trees, lowest first, each with one row per node and its children in slots.

    ``nodes`` has tree, place, size, digest and item (what a leaf carries).
    A tree that is down to one node passes it on unhashed while others grow.
    """
    spark, levels = nodes.sparkSession, []
    while True:
        slots = [
            F.max(F.when(F.col("place") % FANOUT == k, F.struct("digest", "item"))).alias(f"slot{k}") for k in range(FANOUT)
        ]
        digest = F.when(F.col("size") == 1, F.col("slot0.digest")).otherwise(
            joined_hash([f"slot{k}.digest" for k in range(FANOUT)])
        )
        path = f"{folder}/level{len(levels)}"
        grouped = nodes.groupBy("tree", "size", F.expr(f"place div {FANOUT}").alias("place")).agg(*slots)
        grouped.withColumn("digest", digest).write.parquet(path)
        levels.append(spark.read.parquet(path))
        nodes = levels[-1].select(
            "tree", "place", F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"), "digest", F.lit(None).cast("string").alias("item")
        )
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's ``item`` and ``digest``, and the ``path`` of siblings from it up to the root.

    ``above`` holds each tree's top: tree, place 0, the path from there, and
    whatever else its leaves are to carry.
    """
    for level in reversed(levels):
        members = []
        for k in range(FANOUT):
            step = F.struct(
                F.concat_ws("", *[f"slot{i}.digest" for i in range(k)]).alias("left"),
                F.concat_ws("", *[f"slot{i}.digest" for i in range(k + 1, FANOUT)]).alias("right"),
            )
            members.append(
                F.when(
                    F.col(f"slot{k}").isNotNull(),
                    F.struct(F.lit(k).alias("slot"), f"slot{k}.digest", f"slot{k}.item", step.alias("step")),
                )
            )
        passed_on = [c for c in above.columns if c not in ("tree", "place", "path", "digest", "item")]
        children = level.drop("digest").join(above.drop("digest", "item"), ["tree", "place"])
        above = children.withColumn("member", F.explode(F.filter(F.array(*members), lambda m: m.isNotNull()))).select(
            "tree",
            (F.col("place") * FANOUT + F.col("member.slot")).alias("place"),
            F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array("member.step"), "path")).alias("path"),
            "member.digest",
            "member.item",
            *passed_on,
        )
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings at every level."""
    return F.aggregate(path, leaf, lambda node, step: joined_hash([step["left"], node, step["right"]]))


def check_copies(docs: DataFrame, copy: str = "text") -> DataFrame:
    """Build the manifest of ``docs``, then check every document's received copy against it.

    ``copy`` names the column with the text as received; the other fields
    count as received unchanged.  Returns one row per document:

    - ``doc_id``, and ``leaf``, ``subroot`` and ``root``: the hashes of the
      document, of its language and of the table;
    - ``proof_sha256``: a hash of all siblings from the leaf to the root;
    - ``folded_root``: the root that follows from the copy and those siblings;
    - ``verified``: whether that is the root.

    Repeated ids stand in order of their hashes, a null id comes first, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "manifest")
    received = F.when(F.col(copy).eqNullSafe(F.col("text")), F.lit(None)).otherwise(leaf_hash(copy))
    leaves = docs.select(_tree_key(F.col("lang")).alias("tree"), "doc_id", leaf_hash().alias("digest"), received.alias("received"))
    leaves.write.parquet(f"{folder}/leaves")
    placed = _numbered(spark.read.parquet(f"{folder}/leaves"), ["doc_id", "digest", "received"], f"{folder}/ordered")
    languages = _grow(placed.withColumn("item", F.struct("doc_id", "received")), f"{folder}/languages")

    subroots = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    whole = _grow(_numbered(subroots, ["item"], f"{folder}/subroots"), f"{folder}/whole")
    top = whole[-1].select("tree", "place", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    tops = _descend(whole, top).select(
        F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root", F.col("digest").alias("subroot")
    )
    proven = _descend(languages, tops)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select(
        F.col("item.doc_id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("item.received", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
