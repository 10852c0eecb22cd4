"""A full-text index over whole numbers: which patterns occur in a shard, and where.

The index is the Burrows-Wheeler transform of the shard held as a wavelet
matrix, with every eighth text position kept as a sample.  Patterns are searched
backwards, all at once: each step narrows the suffix range of every pattern by
one symbol with two rank queries.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[0, key[1:] != key[:-1]])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Rank and access on a sequence of whole numbers, one bit level at a time."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1
            before = np.r_[0, np.cumsum(ones)]
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.r_[values[ones == 0], values[ones == 1]]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` values equal ``symbol``, elementwise."""
        low = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            at = np.where(one, zeros + before[at], at - before[at])
        return at - low

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        out = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = before[at + 1] > before[at]
            out |= one.astype(np.int64) << bit
            at = np.where(one, zeros + before[at], at - before[at])
        return out


class FMIndex:
    """Index of one shard; symbols are positive, 0 separates stretches of text."""

    def __init__(self, text: np.ndarray, symbols: int):
        # One closing symbol below all others makes every suffix different.
        text = np.r_[text.astype(np.int64) + 1, 0]
        order = suffix_array(text)
        self.transform = WaveletMatrix(text[order - 1], (symbols + 1).bit_length())
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols + 2))]
        self.rows = len(text)
        self.sample = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def ranges(self, patterns: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of each pattern; ``patterns`` is right-aligned, one row each."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.rows, np.int64)
        width = patterns.shape[1]
        for step in range(width):
            live = np.flatnonzero((length > step) & (low < high))
            symbol = patterns[live, width - 1 - step] + 1
            low[live] = self.smaller[symbol] + self.transform.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.transform.rank(symbol, high[live])
        return low, np.maximum(high, low)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern number, text position) of every occurrence in the given suffix ranges."""
        count = high - low
        pattern = np.repeat(np.arange(len(low)), count)
        row = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        found = np.full(len(row), -1, np.int64)
        walked = 0
        open_rows = np.arange(len(row))
        while len(open_rows):
            known = self.sample[row[open_rows]]
            hit = known >= 0
            found[open_rows[hit]] = known[hit] + walked
            open_rows = open_rows[~hit]
            symbol = self.transform.access(row[open_rows])
            row[open_rows] = self.smaller[symbol] + self.transform.rank(symbol, row[open_rows])
            walked += 1
        return pattern, found
