"""Remove passages that occur earlier in the corpus.

Every window of 20 words is sent to a shard by the least hash among its
four-word runs, so equal windows meet in one shard and neighbours travel
together.  A shard builds an FM-index of its pieces and streams them through
it: matching statistics tell which windows occur, and where first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.fm_index import FMIndex
from ratewise.llm.text import RollingHash, join_results, mixed, slices, split_words, text_key, word_codes, word_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 4
SHARD_CHARS = 2_000_000  # of original text; with its overlaps a shard holds about a million words
HOT_SHARE = 0.001  # anchors with a larger share of all pieces have their windows spread singly
PLANNING_PART = 50  # one in so many documents is read to find such anchors

_TEXT_IDS = 1 << 62  # rows without a doc_id take one from here on, made from their text
_PIECES = "shard int, n int, raw_size long, packed binary"
_COVERED = "doc_id long, text_key int, start int, stop int"


def _short_key() -> Column:
    return F.pmod(text_key(), F.lit(32749)).cast("int")


def _text_id() -> Column:
    return F.pmod(text_key(), F.lit(_TEXT_IDS))


def _match_key() -> Column:
    """Tells apart rows that share a doc_id; without one, by the whole hash of the text."""
    return F.when(F.col("doc_id").isNull(), _text_id()).otherwise(_short_key())


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[: max(len(out) - step, 0)], out[step:])
        done += step
    return out


def _windows(words: pa.Array, starts: np.ndarray, window: int) -> tuple[RollingHash, np.ndarray, np.ndarray, np.ndarray]:
    """The rolling hash, and start, row and anchor of every window that lies in one text."""
    rolling = RollingHash(word_hashes(words))
    anchors = _least(rolling.of(ANCHOR_WORDS), window - ANCHOR_WORDS + 1)
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.arange(len(anchors) if len(words) >= window else 0)
    at = at[at + window <= starts[rows[at] + 1]]
    return rolling, at, rows[at], anchors[at]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def _count_anchors(window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, _, rows, anchors = _windows(*split_words(batch.column("text")), window)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[_runs(rows, anchors)].view(np.int64))], names=["anchor"])

    return count


def _cut(window: int, n_shards: int, hot: np.ndarray):
    """Cut documents into pieces of windows that share an anchor, packed by shard.

    Of equal pieces in one slice only the first is sent; the others are
    covered entirely, and go along as finished intervals (shard null).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            order = np.lexsort((keys, ids))
            ids, keys = ids[order], keys[order]
            words, starts = split_words(batch.column("text").take(pa.array(order)))
            rolling, at, rows, anchors = _windows(words, starts, window)
            if not len(at):
                continue
            is_hot = np.isin(anchors, hot)
            anchors = np.where(is_hot, rolling.of(window)[at], anchors)
            first = _runs(rows, anchors)
            begin, end = at[first], at[np.append(first[1:], len(at)) - 1] + window
            row = rows[first]
            sent = np.sort(np.unique(rolling.between(begin, end), return_index=True)[1])
            again = np.setdiff1d(np.arange(len(begin)), sent, assume_unique=True)
            if len(again):
                yield _finished(ids, keys, starts, row[again], begin[again], end[again])
            shard = (mixed(anchors[first][sent]) % np.uint64(n_shards)).astype(np.int64)
            sent = sent[np.argsort(shard, kind="stable")]
            shard = np.sort(shard)
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer()
            byte = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)]) + np.arange(len(words) + 1)
            text = memoryview(text)
            names, sizes, counts, blobs = [], [], [], []
            edges = np.append(_runs(shard), len(shard))
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                part = sent[low:high]
                head = [ids[row[part]], (begin - starts[row])[part].astype(np.int32), (end - begin)[part].astype(np.int32), keys[row[part]].astype(np.int16)]
                pieces = [text[a:b] for a, b in zip(byte[begin[part]], byte[end[part]] - 1, strict=True)]
                raw = b"".join(x.tobytes() for x in head) + b" ".join(pieces)
                names.append(shard[low])
                counts.append(len(part))
                sizes.append(len(raw))
                blobs.append(pa.compress(raw, "zstd", asbytes=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()), pa.array(counts, pa.int32()), pa.array(sizes, pa.int64()), pa.array(blobs, pa.binary())],
                names=["shard", "n", "raw_size", "packed"],
            )

    return cut


def _finished(ids, keys, starts, row, begin, end) -> pa.RecordBatch:
    """Covered intervals of pieces in page order, merged where they touch."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (begin[1:] > np.maximum.accumulate(end)[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    row = row[first]
    head = [ids[row], (begin[first] - starts[row]).astype(np.int32), (end[last] - starts[row]).astype(np.int32), keys[row].astype(np.int16)]
    raw = b"".join(x.tobytes() for x in head)
    return pa.RecordBatch.from_arrays(
        [pa.array([None], pa.int32()), pa.array([len(row)], pa.int32()), pa.array([len(raw)], pa.int64()), pa.array([pa.compress(raw, "zstd", asbytes=True)])],
        names=["shard", "n", "raw_size", "packed"],
    )


def _unpack(n: int, raw_size: int, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    raw = pa.decompress(packed, raw_size, "zstd", asbytes=True)
    ids, rest = np.frombuffer(raw, np.int64, n), 8 * n
    return ids, np.frombuffer(raw, np.int32, n, rest), np.frombuffer(raw, np.int32, n, rest + 4 * n), np.frombuffer(raw, np.int16, n, rest + 8 * n), raw[rest + 10 * n :]


def _intervals(ids, keys, start, stop) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(keys.astype(np.int32)), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
        names=["doc_id", "text_key", "start", "stop"],
    )


def repeated_windows(codes: np.ndarray, hashed: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """For every word of consecutive pieces: does the window from it occur in an earlier place?

    ``codes`` numbers the words, ``hashed`` has a hash for each number.  Only
    pieces whose anchor occurs again, in another piece or their own, are
    indexed; no others can share a window.
    """
    out = np.zeros(len(codes), bool)
    starts = np.concatenate([[0], np.cumsum(counts)])
    anchors, times = _piece_anchors(hashed[codes], starts)
    _, which = np.unique(anchors, return_inverse=True)
    shared = np.bincount(which, times)[which] > 1
    if not shared.any():
        return out
    taken = np.flatnonzero(np.repeat(shared, counts))
    used = np.zeros(len(hashed), bool)
    used[codes[taken]] = True
    coded = np.cumsum(used)[codes[taken]]
    sizes = counts[shared]
    place = np.arange(len(coded)) + np.repeat(np.arange(len(sizes)), sizes)  # one separator after each piece
    text = np.zeros(len(coded) + len(sizes), np.int64)
    text[place] = coded
    begin = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    # Long pieces are searched in overlapping parts, so that all searches take about as many steps.
    parts = -(-(sizes - window + 1) // (2 * window))
    first = np.repeat(begin, parts) + 2 * window * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    found = FMIndex(text, window).first_matches(text, first, np.minimum(first + 3 * window - 1, np.repeat(begin + sizes, parts)))[place]
    out[taken] = (found >= 0) & (found < place)
    return out


def _piece_anchors(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of the four-word runs inside each piece, and how often it occurs there."""
    runs = RollingHash(hashes).of(ANCHOR_WORDS)
    inside = np.full(len(hashes), ~np.uint64(0))
    inside[: len(runs)] = runs
    for back in range(1, ANCHOR_WORDS):
        inside[starts[1:] - back] = ~np.uint64(0)
    least = np.minimum.reduceat(inside, starts[:-1])
    return least, np.add.reduceat((inside == np.repeat(least, np.diff(starts))).astype(np.int64), starts[:-1])


def _search(window: int):
    def one_shard(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, begin, counts, keys, texts = zip(*(_unpack(*part) for part in parts), strict=True)
        ids, begin, counts, keys = map(np.concatenate, (ids, begin, counts, keys))
        words, _ = split_words(pa.array([x.decode() for x in texts], pa.large_string()))
        order = np.lexsort((begin, keys, ids))
        at = np.concatenate([[0], np.cumsum(counts)])[order]
        ids, begin, counts, keys = ids[order], begin[order], counts[order], keys[order]
        piece = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        codes, hashed = word_codes(words)
        again = np.flatnonzero(repeated_windows(codes[at[piece] + inside], hashed, counts, window))
        if len(again):
            new = np.ones(len(again), bool)
            new[1:] = (piece[again][1:] != piece[again][:-1]) | (np.diff(again) > window)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(again)) - 1
            k = piece[again[first]]
            yield _intervals(ids[k], keys[k], begin[k] + inside[again[first]], begin[k] + inside[again[last]] + window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for batch in batches:
            for shard, *part in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if shard is None:
                    ids, begin, end, keys, _ = _unpack(*part)
                    yield _intervals(ids, keys, begin, end)
                    continue
                if shard != now and parts:
                    yield from one_shard(parts)
                    parts = []
                now = shard
                parts.append(part)
        if parts:
            yield from one_shard(parts)

    return search


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word intervals of every document that windows of earlier text cover.

    Earlier means a smaller doc_id, or the same document further up; rows
    without a doc_id come last.  Returns doc_id, text_key (as of
    ``_match_key``), start and stop in words; intervals of one document may overlap.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(_TEXT_IDS) + _text_id()).alias("doc_id"), "text", _short_key().alias("text_key"))
    chars = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    planned = keyed.where(F.pmod(F.xxhash64("doc_id"), F.lit(PLANNING_PART)) == 0).select("text")
    anchors = planned.mapInArrow(_count_anchors(window), "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 7")
    total = chars / PLANNING_PART / 60  # a piece begins about every 60 characters
    hot = np.array([row.anchor for row in anchors.where(F.col("n") > HOT_SHARE * total).toLocalIterator()], np.int64).view(np.uint64)
    pieces = keyed.mapInArrow(_cut(window, int(chars // SHARD_CHARS) + 1, hot), _PIECES)
    spread = F.coalesce("shard", -F.pmod(F.xxhash64("packed"), F.lit(1 << 20)) - 1)
    found = pieces.repartition(spread).sortWithinPartitions("shard").mapInArrow(_search(window), _COVERED)
    named = F.col("doc_id") < _TEXT_IDS
    return found.select(
        F.when(named, F.col("doc_id")).alias("doc_id"),
        F.when(named, F.col("text_key").cast("long")).otherwise(F.col("doc_id") - _TEXT_IDS).alias("text_key"),
        "start",
        "stop",
    )


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its number of words, how many are covered, and the text of the others."""
    for batch in slices(batches, "text"):
        words, starts = split_words(batch.column("text"))
        edges = np.zeros(len(words) + 1, np.int64)
        for row, found in enumerate(batch.column("covered")):
            if found.is_valid and len(found):
                np.add.at(edges, starts[row] + found.values.field("start").to_numpy(), 1)
                np.add.at(edges, starts[row] + found.values.field("stop").to_numpy(), -1)
        kept = np.cumsum(edges)[:-1] == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[starts]
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept)))
        counts = np.diff(starts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(counts), pa.array(counts - np.diff(ends)), pc.binary_join(lists, " ").cast(pa.string())],
            names=["row", "n_words", "n_removed", "kept_text"],
        )


def strip_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document as struct ``row`` with n_words, n_removed and ``kept_text``.

    A word goes when a window of ``window`` words over it occurs earlier in
    the corpus.  Kept words are joined by one blank; null texts have none.
    """
    found = repeated_passages(docs, window).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("covered"))
    rows = join_results(docs, found, key=_match_key()).select("row", F.col("row.text").alias("text"), "covered")
    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema
    return rows.mapInArrow(_strip, schema)


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the SHA-256 of the words that stay."""
    kept = strip_repeated_passages(docs.select("doc_id", "text"))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
