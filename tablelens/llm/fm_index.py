"""A compressed full-text index over word sequences: counts how often a sequence occurs."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Backward search over a wavelet matrix of the Burrows-Wheeler transform.

    Indexes several passages of hashed words for patterns of up to ``longest``
    words; suffixes are sorted only as far as that needs.  Searches take many
    patterns at once, one array operation per word and bit.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, longest: int):
        self.symbols, text = np.unique(words, return_inverse=True)
        text = np.insert(text + 1, starts, 0)  # 0 parts the passages
        n, order, sorted_to = len(text), text, 1
        while sorted_to < longest:
            after = np.zeros(n, np.int64)
            after[:n - sorted_to] = order[sorted_to:] + 1
            order = np.unique(order * (n + 2) + after, return_inverse=True)[1]
            sorted_to *= 2
        left = text[np.argsort(order, kind="stable") - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.symbols) + 1))])
        self.levels = []
        for shift in range(int(len(self.symbols)).bit_length() - 1, -1, -1):
            bit = (left >> shift & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(64 - n % 64, bool)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, ones, n - int(bit.sum())))
            left = np.concatenate([left[~bit], left[bit]])
        every = np.arange(len(self.symbols) + 1)
        self.origin = self._descend(every, np.zeros(len(every), np.int64))
        self.size = n

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, packed, ones, zeros in self.levels:
            block, rest = place >> 6, (place & 63).astype(np.uint64)
            rank = ones[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            place = np.where(symbol >> shift & 1, zeros + rank, place - rank)
        return place

    def occurs(self, words: np.ndarray, starts: np.ndarray, length: int, least: np.ndarray) -> np.ndarray:
        """Whether each sequence of ``length`` words from ``starts`` occurs ``least`` times or more."""
        at = np.minimum(np.searchsorted(self.symbols, words), len(self.symbols) - 1)
        symbol = np.where(self.symbols[at] == words, at + 1, 0)
        alive = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for back in range(length - 1, -1, -1):
            s = symbol[starts[alive] + back]
            base = self.before[s] - self.origin[s]
            low, high = base + self._descend(s, low), base + self._descend(s, high)
            keep = (s > 0) & (high - low >= least[alive])
            alive, low, high = alive[keep], low[keep], high[keep]
        found = np.zeros(len(starts), bool)
        found[alive] = True
        return found
