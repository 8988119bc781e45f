"""Find benchmark items in documents, allowing for edits.

The CGK random walk embeds word sequences so that equal stretches get equal
embeddings.  Short walks from starts spread over each item find candidate
windows of the item's size, and the exact edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import RollingHash, join_results, mixed, slices, split_words, text_key, word_hashes

MAX_EDITS = 0.15  # of an item's words
MIN_WORDS = 7  # shorter items are found only word for word
ITEMS_AT_ONCE = 50_000
PART_WORDS = 4  # an item within the allowed edits keeps a part of so many words at least
STEPS = 6  # of a walk
MISSED = 1e-5  # of the items at the full 15% of edits, at most
# A walk reads exactly a part's words when it moves on after PART_WORDS - 1 of the steps before its last.
WALKS = math.ceil(math.log(MISSED) / math.log(1 - math.comb(STEPS - 1, PART_WORDS - 1) / 2 ** (STEPS - 1)))
_SEED = 0xA0761D6478BD642F


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words without punctuation, and where each text's words start."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN\s]+", " ")
    words, starts = split_words(plain)
    return word_hashes(words), starts


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def walk_keys(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """One LSH key per start: the CGK embedding of the words from there on; and whether the key counts.

    At each step the walk notes the word it stands on and moves on when a
    random bit, drawn for the step and that word, says so.  Keys of walks that
    read fewer than ``PART_WORDS`` words, or leave the words before ``stops``,
    say too little and don't count.
    """
    at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
    for step in range(STEPS):
        word = words[np.minimum(at, len(words) - 1)]
        keys = mixed(keys ^ word)
        if step < STEPS - 1:
            drawn = mixed(word ^ np.uint64(_SEED * (1 + step + 1000 * walk) % (1 << 64)))
            at += (drawn & np.uint64(1)).astype(np.int64)
    return mixed(keys ^ np.uint64(walk)), (at - starts >= PART_WORDS - 1) & (at < stops)


def edit_distance(one: np.ndarray, other: np.ndarray, anywhere: bool = False) -> tuple[int, int]:
    """Fewest word edits between ``one`` and a part of ``other``, and the first end of such a part.

    The part begins where ``other`` does, or ``anywhere``.
    """
    steps = np.arange(len(other) + 1)
    row = np.zeros_like(steps) if anywhere else steps
    for k, word in enumerate(one, 1):
        change = np.minimum(row[:-1] + (other != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[k], change]) - steps) + steps
    return int(row.min()), int(row.argmin())


class Items:
    """A block of benchmark items: long ones indexed by the keys of their walks, short ones by a hash of all their words."""

    def __init__(self, ids: list[int], texts: list[str]):
        words, starts = normal_words(pa.array(texts, pa.string()))
        sizes = np.diff(starts)
        whole, ids = RollingHash(words), np.array(ids, np.int64)
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < MIN_WORDS)]).tolist():
            same = np.flatnonzero(sizes == size)
            hashes = whole.of(size)[starts[same]]
            order = np.argsort(hashes, kind="stable")
            self.short[size] = hashes[order], ids[same[order]]
        long = np.flatnonzero(sizes >= MIN_WORDS)
        self.ids = ids[long]
        self.words = [words[starts[k] : starts[k + 1]] for k in long]
        self.sizes = sizes[long]
        self.allowed = (self.sizes * MAX_EDITS).astype(np.int64)
        self.pairs = np.unique(np.concatenate([self._pairs(w) for w in self.words] or [np.zeros(0, np.uint64)]))
        self.small = np.zeros(1 << 20, bool)
        self.small[(self.pairs & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        # One part more than edits allowed: at least one part has no edit.
        parts = self.allowed + 1
        self.item = np.repeat(np.arange(len(self.sizes)), parts)
        part = _ranges(np.zeros(len(parts), np.int64), parts)
        self.skip = part * self.sizes[self.item] // parts[self.item]
        stop = (part + 1) * self.sizes[self.item] // parts[self.item]
        flat = np.concatenate([*self.words, np.zeros(0, np.uint64)])
        begin = (np.cumsum(self.sizes) - self.sizes)[self.item]
        # Parts too short for a walk are looked up by a hash of all their words.
        self.stubs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in np.unique((stop - self.skip)[stop - self.skip < PART_WORDS]).tolist():
            entry = np.flatnonzero(stop - self.skip == length)
            hashes = RollingHash(flat).of(length)[(begin + self.skip)[entry]]
            order = np.argsort(hashes, kind="stable")
            self.stubs[length] = hashes[order], entry[order]
        keys, entries = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for walk in range(WALKS if len(flat) else 0):
            key, counts = walk_keys(flat, begin + self.skip, begin + stop, walk)
            keys.append(key[counts])
            entries.append(np.flatnonzero(counts))
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.entries = np.concatenate(keys)[order], np.concatenate(entries)[order]

    @staticmethod
    def _pairs(words: np.ndarray) -> np.ndarray:
        """Hashes of neighbouring words."""
        return mixed(words[:-1] * np.uint64(3) + words[1:])

    def exact(self, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, item_id, start, words, 0) of the first occurrence of every short item in every text."""
        found = []
        rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        rolling = RollingHash(words) if self.short else None
        for size, (hashes, ids) in self.short.items():
            runs = rolling.of(size)
            at = np.flatnonzero(np.isin(runs, hashes) & (rows[: len(runs)] == rows[size - 1 :][: len(runs)]))
            low, high = np.searchsorted(hashes, runs[at]), np.searchsorted(hashes, runs[at], side="right")
            at, item = np.repeat(at, high - low), ids[_ranges(low, high - low)]
            _, first = np.unique(np.stack([rows[at], item], axis=1), axis=0, return_index=True)
            found += [(row, k, start, size, 0) for row, k, start in zip(rows[at[first]].tolist(), item[first].tolist(), (at - starts[rows[at]])[first].tolist(), strict=True)]
        return found

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """(row, item, start) of document windows that share a walk's key with an item.

        An edit breaks at most two pairs of neighbouring words.  So a window
        within the allowed distance keeps a known share of pairs that occur in
        items; windows that hold fewer aren't walked.
        """
        if not len(words) or not len(self.ids):
            return np.zeros((0, 3), np.int64)
        pairs = self._pairs(words)
        known = self.small[(pairs & np.uint64((1 << 20) - 1)).astype(np.int64)]
        maybe = np.flatnonzero(known)
        known[maybe] = np.isin(pairs[maybe], self.pairs)
        sums = np.concatenate([[0], np.cumsum(known), [known.sum()]])
        rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        ends = np.zeros(len(words), np.int64)  # of the longest such window from each word
        for size in np.unique(self.sizes):
            need = size - 1 - 2 * int(size * MAX_EDITS)
            stop = np.minimum(np.arange(len(words)) + size - 1 + int(size * MAX_EDITS), len(words))
            dense = sums[stop] - sums[: len(words)] >= need
            dense = np.flatnonzero(dense)
            ends[dense] = stop[dense] + 1
        # An item's unedited part may begin anywhere in these windows.
        inside = np.flatnonzero(np.maximum.accumulate(ends) > np.arange(len(words)))
        found = []
        for walk in range(WALKS):
            keys, counts = walk_keys(words, inside, starts[rows[inside] + 1], walk)
            at, keys = inside[counts], keys[counts]
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
            hits = np.repeat(np.arange(len(at)), high - low)
            entry = self.entries[_ranges(low, high - low)]
            found.append(np.stack([rows[at[hits]], self.item[entry], at[hits] - self.skip[entry]], axis=1))
        for length, (hashes, entries) in self.stubs.items():
            runs = RollingHash(words).of(length)
            at = np.flatnonzero(np.isin(runs, hashes) & (rows[: len(runs)] == rows[length - 1 :][: len(runs)]))
            low, high = np.searchsorted(hashes, runs[at]), np.searchsorted(hashes, runs[at], side="right")
            at, entry = np.repeat(at, high - low), entries[_ranges(low, high - low)]
            found.append(np.stack([rows[at], self.item[entry], at - self.skip[entry]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(row, item_id, start, words, edits) of the best occurrence of every item in every text."""
        words, starts = normal_words(texts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, at in self.candidates(words, starts).tolist():
            slack, size = int(self.allowed[item]), int(self.sizes[item])
            known = best.get((row, item))
            if known and (known[0] == 0 or abs(at - known[1]) <= slack):
                continue
            first = max(at - slack, int(starts[row]))
            window = words[first : min(at + size + slack, int(starts[row + 1]))]
            edits, end = edit_distance(self.words[item], window, anywhere=True)
            if edits <= slack and (known is None or edits < known[0]):
                _, length = edit_distance(self.words[item][::-1], window[:end][::-1])
                best[row, item] = (edits, first + end - length, length)
        return self.exact(words, starts) + [(row, int(self.ids[item]), int(first - starts[row]), length, edits) for (row, item), (edits, first, length) in sorted(best.items())]


_LEAKS = "doc_id long, text_key long, item_id long, start long, n_words long, edits long"


def _find(items: Items):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = items.matches(batch.column("text"))
            rows = pa.array([x[0] for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), *(pa.array([x[k] for x in found], pa.int64()) for k in range(1, 5))],
                names=["doc_id", "text_key", "item_id", "start", "n_words", "edits"],
            )

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Benchmark items (item_id, text) found in documents.

    Words are compared without case and punctuation.  An item is found where
    at most 15% of its words are edited; items under seven words must occur
    word for word.  Returns doc_id, text_key, item_id, start and n_words of
    the place in normalised words, and edits.  Null or empty texts match
    nothing.  Items are sent to the tasks in blocks of ``items_at_once``; a
    larger benchmark takes more passes over the documents.
    """
    keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
    rows = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    found, ids, texts = [], [], []
    for row in rows.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        if len(ids) == items_at_once:
            found.append(keyed.mapInArrow(_find(Items(ids, texts)), _LEAKS))
            ids, texts = [], []
    found.append(keyed.mapInArrow(_find(Items(ids, texts)), _LEAKS))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    found = benchmark_matches(docs, benchmark).select("doc_id", "text_key").distinct().withColumn("leaks", F.lit(True))
    return join_results(docs, found).where("leaks is null").select("row.*")
