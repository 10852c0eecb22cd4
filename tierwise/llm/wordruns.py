"""Periodic runs of words: stretches such as menus, counters or stuck generators that repeat themselves at once.

A run is a stretch of consecutive words in which words ``period`` apart are identical, at least four periods and six
words long, that no neighbouring word extends.

1. Candidates come from harmonic grids: for each period q only every q-th word is looked at.  A run of four periods puts
   four equal words in a row on that grid, wherever it starts.
2. Texts with a candidate are recompressed: blocks of one symbol become a symbol, then pairs of neighbours do, and so
   on until one symbol is left.  Equal stretches are cut alike but for their edges, so each level of this
   run-length grammar says in a few steps how far two places agree.
3. Two such questions for a candidate, one to the right and one to the left, give the run's exact limits.

Texts are worked on in groups of bounded size; work and memory grow with n log n for a text of n words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tierwise.llm.textbytes import mix

LEAST_PERIODS = 4
LEAST_WORDS = 6
GROUP_BYTES = 4_000_000
QUESTIONS = 500_000
BLANK = pa.scalar(" ", pa.large_string())

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


@dataclass
class Level:
    """Symbols of one level; ``starts`` holds the place of each one's first child in the level below, then its size."""

    symbols: np.ndarray
    starts: np.ndarray
    blocks: bool


def _blocks(s: np.ndarray, names: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Every maximal block of one symbol as one symbol."""
    starts = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
    length = np.diff(np.r_[starts, len(s)])
    out, long = s[starts], length > 1
    found, name = np.unique(out[long] * (len(s) + 1) + length[long], return_inverse=True)
    out[long] = names + name
    return out, starts, names + len(found)


def _pairs(s: np.ndarray, names: int, turn: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Every left symbol followed by a right one as one symbol; which symbols are left changes with ``turn``."""
    right = (mix(s.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
    paired = np.r_[~right[:-1] & right[1:], False]
    starts = np.flatnonzero(~np.r_[False, paired[:-1]])
    out, two = s[starts], paired[starts]
    first = starts[two]
    found, name = np.unique(s[first] * names + s[first + 1], return_inverse=True)
    out[two] = names + name
    return out, starts, names + len(found)


class Grammar:
    """Run-length grammar of a sequence whose first and last symbols occur nowhere else in it."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    @staticmethod
    def of(sequence: np.ndarray) -> Grammar:
        known, s = np.unique(sequence, return_inverse=True)
        levels, names = [Level(s, np.arange(len(s) + 1), False)], len(known)
        while len(s) > 1:
            below = len(s)
            blocks = not levels[-1].blocks
            s, starts, names = _blocks(s, names) if blocks else _pairs(s, names, len(levels))
            levels.append(Level(s, np.r_[starts, below], blocks))
        return Grammar(levels)

    def mirrored(self) -> Grammar:
        """The grammar of the sequence read backwards."""
        return Grammar([Level(x.symbols[::-1], x.starts[-1] - x.starts[::-1], x.blocks) for x in self.levels])

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from there on are equal."""
        p, q = a.copy(), b.copy()
        height = np.full(len(a), -1)
        climbing = np.arange(len(a))
        # Up: step to the next place where both begin a symbol of the level above, and go on there.
        for i, (level, above) in enumerate(zip(self.levels, self.levels[1:])):
            moving = climbing
            while len(moving):
                x, y = p[moving], q[moving]
                up_x, up_y = (np.searchsorted(above.starts, z, "right") for z in (x, y))
                differ = level.symbols[x] != level.symbols[y]
                height[moving[differ]] = i
                step = ~differ & ((above.starts[up_x - 1] != x) | (above.starts[up_y - 1] != y))
                length = np.minimum(above.starts[up_x] - x, above.starts[up_y] - y)[step]
                moving = moving[step]
                p[moving] += length
                q[moving] += length
            climbing = climbing[height[climbing] < 0]
            for z in (p, q):
                z[climbing] = np.searchsorted(above.starts, z[climbing], "right") - 1
        # Down: the first difference lies in the two symbols that differ; pass what their children share.
        for i in range(len(self.levels) - 1, 0, -1):
            level, above = self.levels[i - 1], self.levels[i]
            moving = np.flatnonzero(height == i)
            height[moving] = i - 1
            up_x, up_y = p[moving], q[moving]
            p[moving], q[moving] = above.starts[up_x], above.starts[up_y]
            same = level.symbols[p[moving]] == level.symbols[q[moving]]
            length = 1
            if above.blocks:
                length = np.minimum(above.starts[up_x + 1] - p[moving], above.starts[up_y + 1] - q[moving])[same]
            p[moving[same]] += length
            q[moving[same]] += length
        return p - a


def grid_candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) wherever four words in a row are equal on the grid of a period."""
    places, periods = [], []
    for q in range(1, longest // LEAST_PERIODS + 1):
        grid = words[::q]
        same = grid[1:] == grid[:-1]
        four = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(four):
            places.append(four * q)
            periods.append(np.full(len(four), q))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(periods)


def _once(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each stretch once, with the smallest of its periods."""
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][:len(start)]
    return start[first], length[first], period[first]


def runs_of(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run in ``words``, by start, then period.

    ``longest`` is the length of the longest text in ``words``; texts share no word number.
    """
    place, period = grid_candidates(words, longest)
    if not len(place):
        return place, place, place
    grammar = Grammar.of(np.r_[-2, words, -1])
    backwards, end = grammar.mirrored(), len(words) + 1
    found = []
    for at in range(0, len(place), QUESTIONS):
        i, q = place[at: at + QUESTIONS], period[at: at + QUESTIONS]
        left = backwards.agreement(end - i, end - i - q)
        length = left + grammar.agreement(i + 1, i + q + 1) + q
        kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(_once((i - left)[kept], length[kept], q[kept]))
    start, length, period = _once(*map(np.concatenate, zip(*found)))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _groups(texts: pa.Array):
    """Limits of consecutive texts of together about ``GROUP_BYTES``."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + GROUP_BYTES, "right")))
        yield at, to
        at = to


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), values)


def mark_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and its words without the repeats, joined by one space."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words = pieces.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
    real = pc.not_equal(words, "")  # blanks at either end leave an empty piece
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    count = np.bincount(text, minlength=len(texts))
    begin = np.r_[0, np.cumsum(count)]
    coded = words.dictionary_encode()
    number = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + text * max(len(coded.dictionary), 1)

    # Only texts with a candidate go into the grammar.
    place, _ = grid_candidates(number, int(count.max(initial=0)))
    open_ = np.unique(text[place])
    inside = np.isin(text, open_)
    at = np.flatnonzero(inside)
    start, length, period = runs_of(number[at], int(count[open_].max(initial=0)))
    start = at[start] if len(at) else start
    repeated = np.zeros(len(number) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated)[:-1] == 0
    own = text[start]
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - begin[own], length, period)],
                                      names=["start", "length", "period"])
    left = _lists(words.filter(pa.array(kept)), np.bincount(text[kept], minlength=len(texts)))
    return _lists(runs, np.bincount(own, minlength=len(texts))), pc.binary_join(left, BLANK).cast(pa.string())


def find_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, every periodic run of words in ``text``, and ``collapsed``, the text with one period of each.

    Words are whatever stands between ASCII white space, numbered from 0.  ``runs`` holds (start, length, period) by start,
    then period.  A word goes when some run holds it after that run's first period; the others are joined
    by one space.  Null, empty and blank texts have no runs and an empty ``collapsed``.  Columns that already have one of
    these two names are replaced; all other columns and all rows, repeated ones too, stay as they are.
    """
    names = [c for c in documents.columns if c not in ("runs", "collapsed")]
    rows = documents.select(*names)
    schema = T.StructType([*rows.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    at_text = names.index(text)

    def run(batches):
        for batch in batches:
            for first, end in _groups(batch.column(at_text)):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, *mark_runs(part.column(at_text))],
                                                 names=[*names, "runs", "collapsed"])

    return rows.mapInArrow(run, schema)
