"""Drop lines that many documents share.

Line hashes are range-partitioned together with the document id, so that one
very common line is dealt over many tasks, and sorted by document and
position.  Each task streams its lines in that order: it holds back the first
occurrences of a line until enough documents have it.  The result is a
compressed keep bitmap per document; no text is shuffled to find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratewise.llm.text import join_results, slices, text_key, word_hashes

MIN_DOCUMENTS = 10

_LINES = "line long, doc_id long, text_key long, positions array<int>"
_STREAMED = "line long, n_docs long, doc_id long, text_key long, positions array<int>"


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct non-empty line, with the line's positions."""
    for batch in slices(batches, "text"):
        lists = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lists.flatten()))
        rows = np.repeat(np.arange(len(counts)), counts)
        positions = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        filled = pc.not_equal(keys, "").to_numpy(zero_copy_only=False)
        hashes, rows, positions = word_hashes(keys)[filled], rows[filled], positions[filled].astype(np.int32)
        order = np.lexsort((positions, hashes, rows))
        hashes, rows, positions = hashes[order], rows[order], positions[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        first = np.flatnonzero(new)
        offsets = np.append(first, len(rows)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hashes[first].view(np.int64)),
                batch.column("doc_id").take(pa.array(rows[first])),
                batch.column("text_key").take(pa.array(rows[first])),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(positions)),
            ],
            names=["line", "doc_id", "text_key", "positions"],
        )


def _stream_lines(min_docs: int):
    """Over lines sorted by hash, document and text: the occurrences of lines that ``min_docs`` documents share.

    The first and the last line of a task may go on in its neighbours.  Such
    a line gets a row with its number of documents here, and occurrences that
    this task alone can't decide carry its hash.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, last, n_docs, first_line, seen = None, None, 0, True, False
        held: list[tuple] = []
        out: list[tuple] = []

        def close(at_edge: bool) -> None:
            if at_edge and seen:
                out.append((line, n_docs, None, None, None))
                out.extend((line, 0, *row) for row in held)
            held.clear()

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            made = pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["line", "n_docs", "doc_id", "text_key", "positions"],
            )
            out.clear()
            return made

        for batch in batches:
            lines, ids, keys = (batch.column(i).to_pylist() for i in range(3))
            positions = batch.column(3)
            for i, (now, doc, key) in enumerate(zip(lines, ids, keys, strict=True)):
                if now != line or not seen:
                    close(first_line)
                    first_line = not seen
                    line, last, n_docs, seen = now, None, 0, True
                if last == (doc, key):
                    continue  # a repeated row of the same document
                n_docs += last is None or doc is None or last[0] != doc
                last = (doc, key)
                held.append((doc, key, positions[i].as_py()))
                if n_docs >= min_docs:
                    out.extend((None, 0, *row) for row in held)
                    held.clear()
            yield flush()
        close(True)
        yield flush()

    return stream


def shared_line_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    Lines are compared without outer ASCII white space and with A-Z
    lower-cased; empty ones are always kept.  A line found in at least
    ``min_docs`` documents (by doc_id, or by text without one) is dropped everywhere.  Returns
    doc_id, text_key, n_dropped and ``keep``: a zlib-compressed bitmap, one
    bit per line, up to the byte of the last dropped one.  Documents that lose nothing
    have no row, and neither has an empty table.
    """
    keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
    dealt = (
        keyed.mapInArrow(_line_rows, _LINES)
        .repartitionByRange("line", "doc_id")
        .sortWithinPartitions("line", "doc_id", "text_key")
    )
    # Read twice below; range bounds are drawn anew whenever the plan runs.
    streamed = dealt.mapInArrow(_stream_lines(min_docs), _STREAMED).checkpoint()
    split_lines = streamed.where("line is not null")
    over = split_lines.groupBy("line").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= min_docs).select("line")
    late = split_lines.where("positions is not null").join(over, "line", "left_semi")
    dropped = streamed.where("line is null").unionByName(late).select("doc_id", "text_key", "positions")
    gathered = dropped.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("positions")).alias("positions"))
    return gathered.mapInArrow(_bitmaps, "doc_id long, text_key long, n_dropped long, keep binary")


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keeps, sizes = [], []
        for positions in batch.column("positions"):
            dropped = np.unique(positions.values.to_numpy())
            keep = np.ones(-(-(dropped[-1] + 1) // 8) * 8, bool)
            keep[dropped] = False
            keeps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            sizes.append(len(dropped))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keeps, pa.binary())],
            names=["doc_id", "text_key", "n_dropped", "keep"],
        )


@F.pandas_udf(StringType())
def _kept_text(text, keep):
    def one(text: str | None, keep: bytes | None) -> str | None:
        if keep is None or text is None:
            return text
        flags = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        lines = text.split("\n")
        return "\n".join(line for i, line in enumerate(lines) if i >= len(flags) or flags[i])

    return text.combine(keep, one)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The documents as struct ``row``, with n_lines, n_dropped and ``kept_text`` (null stays null)."""
    return join_results(docs, bitmaps).select(
        "row",
        F.size(F.split(F.coalesce("row.text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        _kept_text("row.text", "keep").alias("kept_text"),
    )


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents, with all their columns, without the lines that ``min_docs`` documents share."""
    kept = apply_bitmaps(docs, shared_line_bitmaps(docs, min_docs))
    return kept.select(F.col("row").withField("text", F.col("kept_text")).alias("row")).select("row.*")


def line_report(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document: doc_id, n_lines before dropping, n_dropped, and the SHA-256 of what stays."""
    kept = apply_bitmaps(docs, shared_line_bitmaps(docs, min_docs))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))
