"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A column of texts is one run of UTF-8 bytes plus offsets.  Everything here works
on that run directly: no Python string is made per word, so a task handles
tens of megabytes of text a second in a few arrays of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1_000_000

_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """``BASE ** i`` modulo 2**64 for i below ``n``; kept for the next call."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, CHUNK_BYTES * 2), BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes, each text's limits, and the first row's index."""

    data: np.ndarray
    limits: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.limits) - 1


def texts_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column in runs of about ``chunk_bytes`` (a longer
    text makes a run of its own); nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    limits = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(limits, limits[at] + chunk_bytes, "right")) - 1)
        yield Texts(data[limits[at]: limits[to]], limits[at: to + 1] - limits[at], at)
        at = to


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """``P`` with ``P[j] - P[i]`` a polynomial hash of bytes i to j, scaled by ``BASE ** i``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    scale = _inverse_powers(len(prefix))[start]
    return mix((prefix[end] - prefix[start]) * scale)


_inverses = np.ones(1, np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    global _inverses
    if len(_inverses) < n:
        steps = np.full(max(n, CHUNK_BYTES * 2), np.uint64(pow(int(BASE), -1, 1 << 64)))
        steps[0] = 1
        _inverses = np.multiply.accumulate(steps)
    return _inverses[:n]


FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
# Word bytes: digits, letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True
# Word bytes: everything but ASCII white space.
VISIBLE = np.ones(256, bool)
VISIBLE[[32, 9, 10, 11, 12, 13]] = False


@dataclass
class Words:
    """Every word of a run of texts, in order: byte limits, text number, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def words_of(texts: Texts, kind: np.ndarray = ALNUM, fold: bool = True) -> Words:
    """Maximal runs of ``kind`` bytes; none crosses two texts.  ``fold`` lower-cases A-Z."""
    inside = kind[texts.data]
    limits = texts.limits
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    before[limits] = False
    after[limits] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    text = np.searchsorted(limits, start, "right") - 1
    prefix = prefix_hash(FOLD[texts.data] if fold else texts.data)
    return Words(start, end, text, range_hash(prefix, start, end))


def shingles(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` consecutive words of one text, and the position of its first word.

    A text of fewer words, but not none, gives one shingle of all its words.
    """
    count = len(hashes)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    length = np.diff(np.r_[first, count])
    left = np.repeat(first + length, length) - np.arange(count)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        part = hashes[i:] * powers(n + 1)[i + 1]
        part[left[: count - i] <= i] = 0
        out[: count - i] += part
    keep = left >= n
    keep[first[length < n]] = True
    at = np.flatnonzero(keep)
    return mix(out[at]), at
