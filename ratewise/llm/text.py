"""Word and row helpers shared by the text operators.

Words are runs of characters other than the six ASCII white-space characters.
Inside Spark tasks the texts of an Arrow batch are handled together as flat
numpy arrays, a few megabytes at a time, so that memory stays bounded however
long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``max_bytes`` of ``column``; one longer text stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words start (one more entry than texts)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not filled.all():
        rows = np.repeat(np.arange(len(counts)), counts)[filled]
        counts = np.bincount(rows, minlength=len(counts))
        words = words.filter(pa.array(filled))
    return words, np.concatenate([[0], np.cumsum(counts)])


def word_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number in this array, and the 64-bit hash of every number's word."""
    if not len(words):
        return np.zeros(0, np.int32), np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return coded.indices.to_numpy(zero_copy_only=False), hashed


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    codes, hashed = word_codes(words)
    return hashed[codes]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Hashes of every run of ``width`` words, from one prefix sum over the words."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        powers = np.full(self.size, _MULTIPLIER, np.uint64)
        inverse = np.full(self.size, _INVERSE, np.uint64)
        if self.size:
            powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.multiply.accumulate(powers), dtype=np.uint64)])

    def of(self, width: int) -> np.ndarray:
        """Entry i is the hash of words i to i + width - 1."""
        n = max(0, self.size - width + 1)
        return mixed((self.sums[width : width + n] - self.sums[:n]) * self.inverse[:n])

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hash of words ``starts[k]`` to ``stops[k] - 1`` for each k, none of them empty."""
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverse[starts])


def text_key() -> Column:
    """A hash of the text that tells apart rows which share a doc_id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def join_results(docs: DataFrame, results: DataFrame, how: str = "left", key: Column | None = None) -> DataFrame:
    """Join per-document ``results`` (doc_id, text_key, ...) to ``docs``.

    The document's own columns come back as the struct ``row``, so extra
    columns of the input can't clash with those of the results.  A null
    doc_id matches a null doc_id with the same text.  ``key`` is how the
    results' text_key was made, if not by :func:`text_key`.
    """
    left = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("left_id"), (text_key() if key is None else key).alias("left_key"))
    on = left.left_id.eqNullSafe(results.doc_id) & (left.left_key == results.text_key)
    return left.join(results, on, how).drop("left_id", "left_key", "doc_id", "text_key")
