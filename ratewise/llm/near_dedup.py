"""Near-duplicate documents by HyperMinHash.

Every document keeps, for each of 128 buckets of its hashed word shingles, the
leading zeros of the least hash and ten mantissa bits behind them.  Bands of
these registers find candidates, a collision-corrected estimate of the Jaccard
similarity sorts out most false ones, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ratewise.llm.components import connected_components, stored
from ratewise.llm.text import RollingHash, join_results, slices, split_words, text_key, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BUCKETS = 128
BAND_ROWS = 4  # 32 bands: a pair at the threshold is missed with probability 5e-6
MANTISSA_BITS = 10
ESTIMATE_MARGIN = 0.2  # five standard errors of the estimate at the threshold
PIVOT_ROUNDS = 2

_PROBES = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within the text, and where each text's part starts.

    Words are compared with A-Z lower-cased.  A text with fewer than ``width``
    words has its whole word sequence as one shingle; one without words has none.
    """
    words, starts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    rolling = RollingHash(word_hashes(words))
    counts = np.diff(starts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    full = np.maximum(counts - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), full)
    at = np.arange(len(rows)) + np.repeat(starts[:-1] - (np.cumsum(full) - full), full)
    hashes = np.concatenate([rolling.of(width)[at], rolling.between(starts[short], starts[short + 1])])
    rows = np.concatenate([rows, short])
    order = np.lexsort((hashes, rows)) if len(short) else _sort_within(hashes, full)
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(counts)))])


def _sort_within(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Order of ``hashes`` within consecutive parts of the given sizes."""
    ends = np.cumsum(counts)
    parts = [np.argsort(hashes[end - n : end]) + (end - n) for n, end in zip(counts, ends, strict=True) if n]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """HyperMinHash registers, one row of 16-bit values per set; empty buckets borrow from a random filled one."""
    n = len(starts) - 1
    rows = np.repeat(np.arange(n), np.diff(starts))
    least = np.full(n * BUCKETS, np.uint64(1 << 53), np.uint64)
    np.minimum.at(least, rows * BUCKETS + (hashes >> np.uint64(57)).astype(np.int64), (hashes << np.uint64(7)) >> np.uint64(11))
    exponent = np.frexp(np.maximum(least, 1).astype(np.float64))[1].astype(np.int64)  # bits in use, of 53
    zeros = np.clip(53 - exponent, 0, 62)
    mantissa = ((least << zeros.astype(np.uint64)) >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    packed = ((zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa.astype(np.uint16)).reshape(n, BUCKETS)
    empty = (least == np.uint64(1 << 53)).reshape(n, BUCKETS)
    filled = ~empty
    out = packed.copy()
    todo = np.flatnonzero(empty.any(axis=1) & filled.any(axis=1))
    for probe in _PROBES.T:
        if not len(todo):
            break
        take = empty[todo] & filled[todo][:, probe]
        out[todo] = np.where(take, packed[todo][:, probe], out[todo])
        empty[todo] &= ~take
        todo = todo[empty[todo].any(axis=1)]
    return out


def estimated_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jaccard similarity of register rows, corrected for registers that agree by chance."""
    agree = (one == other).mean(axis=1)
    # Two different minima agree when their leading zeros (each z with chance 2^-z-1) and mantissas do.
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return (agree - chance) / (1 - chance)


_SIGNATURES = "doc_id long, text_key long, n_shingles long, sum long, xor long, bands array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, starts = shingle_sets(batch.column("text"))
        counts = np.diff(starts)
        bands = registers(hashes, starts).view(np.int64)
        filled = counts > 0
        sums, xors = np.zeros(len(counts), np.uint64), np.zeros(len(counts), np.uint64)
        if filled.any():
            sums[filled] = np.add.reduceat(hashes, starts[:-1][filled])
            xors[filled] = np.bitwise_xor.reduceat(hashes * np.uint64(0xD6E8FEB86659FD93), starts[:-1][filled])
        offsets = np.arange(len(counts) + 1, dtype=np.int32) * bands.shape[1]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(counts.astype(np.int64)),
                pa.array(sums.view(np.int64)),
                pa.array(xors.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1))),
            ],
            names=["doc_id", "text_key", "n_shingles", "sum", "xor", "bands"],
        )


@F.pandas_udf(BooleanType())
def _may_be_similar(one, other):
    if not len(one):
        return one.astype(bool)
    a, b = (np.stack(x.to_list()).astype(np.int64).view(np.uint16) for x in (one, other))
    return _series(estimated_similarity(a, b) >= SIMILARITY - ESTIMATE_MARGIN, one)


@F.pandas_udf(BooleanType())
def _is_similar(one, other):
    out = []
    for a, b in zip(one, other, strict=True):
        hashes, starts = shingle_sets(pa.array([a, b], pa.string()))
        shared = len(np.intersect1d(hashes[: starts[1]], hashes[starts[1] :], assume_unique=True))
        out.append(100 * shared >= round(100 * SIMILARITY) * (len(hashes) - shared))
    return _series(out, one)


def _series(values, like):
    return type(like)(values, index=like.index, dtype=bool)


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    bands = sets.select("node", "bands")
    likely = (
        pairs.join(bands.toDF("a", "bands_a"), "a").join(bands.toDF("b", "bands_b"), "b").where(_may_be_similar("bands_a", "bands_b")).select("a", "b")
    )
    return (
        likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").where(_is_similar("text_a", "text_b")).select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, unnamed: bool = False) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75.  Returns doc_id, text_key, n_shingles and
    component_id, the smallest doc_id that links lead to; one row per distinct
    doc_id and text.  Documents without words are linked with nothing, and
    rows without a doc_id join no group, unless ``unnamed`` is set; their
    component_id is null.  ``first`` is true for one doc_id and text of each
    group: the smallest doc_id, or a text without one where no other is left.

    Equal sets are one node of the graph.  Within a band's bucket, nodes are
    first compared with a few pivots.  Only nodes that are still in different
    components, and have enough shingles in common with others, are compared
    with each other.  So a large group of copies costs a few comparisons a
    member, yet no link is given up.
    """
    keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
    signed = stored(keyed.mapInArrow(_signatures, _SIGNATURES).distinct(), 50_000)
    same_set = ["n_shingles", "sum", "xor"]
    linked = signed.where("n_shingles > 0" if unnamed else "n_shingles > 0 and doc_id is not null")
    sets = linked.groupBy(same_set).agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "bands")).alias("first"))
    sets = stored(sets.select(*same_set, F.xxhash64("first.doc_id", "first.text_key").alias("node"), "first.doc_id", "first.text_key", "first.bands"), 50_000)

    members = sets.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(crowded, "bucket", "left_semi"))
    involved = sets.join(members.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_key")
    texts = join_results(docs.select("doc_id", "text"), involved, "inner").select("node", F.col("row.text").alias("text"))
    texts = stored(texts.dropDuplicates(["node"]), 5_000)

    # Nodes that may still be linked across components, by bucket; at first all.
    links, sizes = None, None
    grouped = members.withColumn("component", F.col("node"))
    for turn in range(PIVOT_ROUNDS):
        if turn == 1:
            sizes = stored(_shared_sizes(grouped, sets, texts))
        if sizes is None:
            rated = grouped.withColumn("rank", F.xxhash64("component").cast("double"))
        else:
            # Texts with few shingles of their own are the likeliest partners of all others.
            rated = grouped.join(sizes, "node").withColumn("rank", -F.col("shared") / F.col("n_shingles"))
        pivots = rated.groupBy("bucket").agg(F.min(F.struct("rank", "node", "component")).alias("p"))
        tries = grouped.join(pivots, "bucket").where(F.col("component") != F.col("p.component"))
        pairs = tries.groupBy(F.col("node").alias("a")).agg(F.min(F.struct("p.rank", "p.node")).alias("p")).select("a", F.col("p.node").alias("b"))
        found = stored(_confirmed(stored(pairs, 5_000), sets, texts))
        links = found if links is None else links.unionByName(found)
        grouped = _regroup(grouped.select("bucket", "node"), connected_components(links))
        if sizes is not None:
            grouped = _linkable(grouped, sizes)
        grouped = stored(grouped)
        if grouped.isEmpty():
            break
    else:
        links = links.unionByName(stored(_confirmed(stored(_rare_shingle_pairs(grouped, sizes, texts), 5_000), sets, texts)))

    own = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    ids = sets.select(*same_set, "node", own.alias("id"))
    placed = ids.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("id").alias("least"))
    found = placed.join(least, "component").select(*same_set, "least")
    return (
        signed.drop("bands")
        .join(found, same_set, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("least.doc_id", "doc_id")))
        .withColumn("first", F.col("least").isNull() | (F.col("least.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("least.text_key") == F.col("text_key"))))
        .select("doc_id", "text_key", "n_shingles", "component_id", "first")
    )


def _regroup(members: DataFrame, components: DataFrame) -> DataFrame:
    """Bucket members with their components, of buckets that still hold more than one."""
    placed = members.join(components, "node", "left")
    return _across(placed.select("bucket", "node", F.coalesce("component", "node").alias("component")))


def _across(grouped: DataFrame) -> DataFrame:
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    return grouped.join(mixed, "bucket", "left_semi")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, starts = shingle_sets(batch.column("text"))
        nodes = batch.column("node").take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(starts))))
        yield pa.RecordBatch.from_arrays([nodes, pa.array(hashes.view(np.int64))], names=["node", "shingle"])


def _shared_sizes(grouped: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Of each node left: its number of shingles, and how many of them another node left has too."""
    left = grouped.select("node").distinct()
    shingles = texts.join(left, "node", "left_semi").select("node", "text").mapInArrow(_shingle_rows, "node long, shingle long")
    own = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    sized = sets.select("node", "n_shingles").join(left, "node", "left_semi").join(own, "node", "left")
    return sized.select("node", "n_shingles", (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("shared"))


def _linkable(grouped: DataFrame, sizes: DataFrame) -> DataFrame:
    """Without nodes that are similar enough to nothing in their bucket.

    No partner has a node's own shingles.  So the shared ones bound the
    similarity to any partner, given the least size that it can have.
    """
    sized = grouped.join(sizes, "node")
    least = sized.groupBy("bucket").agg(F.min("n_shingles").alias("least"))
    partner = F.greatest(F.col("n_shingles") * SIMILARITY, F.col("least"))
    able = sized.join(least, "bucket").where((1 + SIMILARITY) * F.col("shared") >= SIMILARITY * (F.col("n_shingles") + partner))
    return _across(able.select("bucket", "node", "component"))


def _rare_shingle_pairs(grouped: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that can be similar enough, by prefix filtering.

    Two sets that overlap enough have one in common among the rarest shingles
    of each; how many of these count follows from the least size of a partner.
    Shingles that all copies of a text share are not among the rarest of a
    node outside their component, so a large group makes few pairs.
    """
    sized = grouped.join(sizes, "node")
    least = sized.groupBy("bucket").agg(F.min("n_shingles").alias("least"))
    nodes = sized.join(least, "bucket").groupBy("node", "component", "n_shingles").agg(F.min("least").alias("least"))
    shingles = texts.join(nodes, "node", "left_semi").select("node", "text").mapInArrow(_shingle_rows, "node long, shingle long")
    shingles = stored(shingles)
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    by_node = Window.partitionBy("node")
    own = F.col("n_shingles") - F.count("*").over(by_node)
    partner = F.greatest(F.col("n_shingles") * SIMILARITY, F.col("least"))

    def reach(own: str, other: Column) -> Column:
        """How many of a set's rarest shingles count against a partner of the ``other`` size."""
        return F.col(own) - F.ceil(SIMILARITY / (1 + SIMILARITY) * (F.col(own) + other) - 1e-6) + 1

    rare = (
        shingles.join(common, "shingle")
        .join(nodes, "node")
        .withColumn("place", own + F.row_number().over(by_node.orderBy("n", "shingle")))
        .where(F.col("place") <= reach("n_shingles", partner))
        .select(F.col("shingle").alias("bucket"), "node", "component", "n_shingles", "place")
    )
    rare = stored(_across(rare))
    near = (F.col("x.place") <= reach("x.n_shingles", F.col("y.n_shingles"))) & (F.col("y.place") <= reach("y.n_shingles", F.col("x.n_shingles")))
    pairs = rare.alias("x").join(rare.alias("y"), "bucket").where((F.col("x.component") < F.col("y.component")) & near)
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, and whether it is the one of its group that stays."""
    found = join_results(docs.select("doc_id", "text"), near_duplicate_groups(docs))
    return found.select("row.doc_id", "n_shingles", "component_id", F.col("row.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Exactly one row of each near-duplicate group, with all its columns.

    Rows without a doc_id take part, and so do rows that share one.  Of rows
    with the same doc_id and text one stays.
    """
    key = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("unnamed"), "text_key"]
    kept = near_duplicate_groups(docs, unnamed=True).where("first").select(*key)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key")).select("row", *key)
    # Joined by the same key, so rows needn't be dealt out again to find repeated ones.
    names = ["id", "unnamed", "text_key"]
    return rows.join(kept, names, "left_semi").dropDuplicates(names).select("row.*")
