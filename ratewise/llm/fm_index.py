"""A compressed FM-index over word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


#: The bits below each position of a 64-bit word.
_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitRank:
    """Packed bits with the number of set bits before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        return self.before[block] + np.bitwise_count(self.words[block] & _BELOW[at & 63])


class WaveletTree:
    """Rank of any symbol in a sequence, one bit vector per binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels: list[tuple[int, BitRank, int]] = []
        for digit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> digit) & 1
            zeros = int(len(bits) - bits.sum())
            self.levels.append((digit, BitRank(bits), zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.starts = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols >> digit) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbols[k]`` occurs before position ``at[k]``."""
        return self._descend(symbols, at) - self.starts[symbols]


class FMIndex:
    """Finds where runs of up to ``depth`` words occur in ``text``.

    ``text`` holds word numbers from 1; 0 separates its pieces.  Suffixes are
    sorted by their first ``depth`` words, which is as deep as searches go.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        self.depth = depth
        ranks = {1: text.astype(np.int64)}
        while (width := max(ranks)) * 2 <= depth:
            ranks[2 * width] = self._ranked(self._pair(ranks[width], ranks[width], width))
        whole = self._prefix(ranks, depth)
        self.suffixes = np.argsort(whole, kind="stable")
        self.deep = self._blocks(whole[self.suffixes])
        self.shorter = self._blocks(self._prefix(ranks, depth - 1)[self.suffixes]) if depth > 1 else (np.zeros(n, np.int64), np.full(n, n))
        last = text[self.suffixes - 1]  # the word before each suffix; before the first comes the last
        n_symbols = int(text.max(initial=0)) + 1
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.tree = WaveletTree(last, n_symbols)
        self.first = np.minimum.reduceat(self.suffixes, np.unique(self.deep[0])) if n else self.suffixes
        self.block = np.searchsorted(np.unique(self.deep[0]), self.deep[0])

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        follows = np.zeros_like(right)
        follows[: max(len(right) - width, 0)] = right[width:]
        return left * (int(right.max(initial=0)) + 1) + follows

    @staticmethod
    def _ranked(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        steps = np.ones(len(keys), np.int64)
        steps[1:] = keys[order][1:] != keys[order][:-1]
        out = np.empty(len(keys), np.int64)
        out[order] = np.cumsum(steps)
        return out

    def _prefix(self, ranks: dict[int, np.ndarray], length: int) -> np.ndarray:
        """Order of all suffixes by their first ``length`` words."""
        out, done = None, 0
        for width in sorted(ranks, reverse=True):
            if length - done >= width:
                out = ranks[width] if out is None else self._ranked(self._pair(out, ranks[width], done))
                done += width
        return out

    @staticmethod
    def _blocks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row of the sorted keys, where its run of equal keys starts and ends."""
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        return np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)

    def first_matches(self, patterns: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Matching statistics of many patterns, each searched backward in step with the others.

        ``patterns`` holds the word numbers of all patterns, of which pattern
        k takes ``starts[k]`` to ``stops[k]``.  Words that are not in the text
        are numbered 0.  Entry i of the result is the first text position
        where the ``depth`` words from i on occur, or -1.
        """
        found = np.full(len(patterns), -1, np.int64)
        at, begin = stops - 1, starts
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.suffixes), np.int64)
        length = np.zeros(len(at), np.int64)
        while len(at):
            full = length == self.depth
            # Give up the last word of a full match: its rows lie in the block of the shorter prefix.
            low, high = np.where(full, self.shorter[0][np.minimum(low, len(self.suffixes) - 1)], low), np.where(full, self.shorter[1][high - 1], high)
            length = np.minimum(length, self.depth - 1)
            word = patterns[at]
            low, high = self.counts[word] + self.tree.rank(np.concatenate([word, word]), np.concatenate([low, high])).reshape(2, -1)
            hit = (high > low) & (word > 0)
            # No match holds both this word and the last one matched: after a miss, start again before that one.
            at = np.where(hit, at - 1, at + np.maximum(length, 1) - 1 - (length == 0))
            length = np.where(hit, length + 1, 0)
            low, high = np.where(hit, low, 0), np.where(hit, high, len(self.suffixes))
            whole = length == self.depth
            found[at[whole] + 1] = self.first[self.block[low[whole]]]
            more = at >= begin
            at, begin, low, high, length = at[more], begin[more], low[more], high[more], length[more]
        return found
