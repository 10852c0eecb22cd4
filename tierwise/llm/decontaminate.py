"""Finding passages of benchmark texts in a training corpus.

A window is ``window`` consecutive words of a benchmark text (a shorter text is
one window of all its words).  Words are runs of digits, letters and characters beyond ASCII,
with A-Z in lower case.  Every run of documents a task reads (a shard of a few megabytes) gets an
index of its own, see :mod:`tierwise.llm.fmindex`; the windows are searched in it backwards,
located, and their word spans merged.

Only words and word pairs that occur in the benchmark can belong to a window, so
the rest of a document is left out of the index; it never hides a match.
The benchmark is a stated query set: it is read in blocks of bounded size, one pass over the
documents each, and the spans of all passes are united.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.fmindex import FMIndex
from tierwise.llm.textbytes import Texts, mix, texts_of, words_of

WINDOW = 10
BLOCK_BYTES = 32_000_000


class Windows:
    """The distinct windows of one block of benchmark texts, as word numbers."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = words_of(next(texts_of(pa.array([t for _, t in items]), 1 << 40)))
        self.vocabulary, number = np.unique(words.hash, return_inverse=True)
        number = number + 1
        rows: dict[tuple, set] = {}
        pairs = [np.zeros(0, np.uint64)]
        for i, (item_id, _) in enumerate(items):
            own = number[words.text == i]
            pairs.append(_pair(own[:-1], own[1:]))
            for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                rows.setdefault(tuple(own[at: at + window].tolist()), set()).update([] if item_id is None else [item_id])
        self.pairs = np.unique(np.concatenate(pairs))
        self.items = [sorted(v) for v in rows.values()]
        self.length = np.array([len(r) for r in rows], np.int64)
        self.patterns = np.zeros((len(rows), window), np.int64)
        for i, r in enumerate(rows):
            self.patterns[i, window - len(r):] = r
        self.shortest = int(self.length.min(initial=window))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1 on; 0 for words that are in no benchmark text."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.searchsorted(self.vocabulary, hashes[maybe])
        at[at == len(self.vocabulary)] = 0
        same = self.vocabulary[at] == hashes[maybe]
        out[maybe[same]] = at[same] + 1
        return out


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64))


def _search(texts: Texts, windows: Windows) -> tuple[np.ndarray, dict[int, list], dict[int, set]]:
    """Words per text; merged hit spans and items of the texts that have any."""
    words = words_of(texts)
    count = np.bincount(words.text, minlength=len(texts))
    number = windows.numbers(words.hash)
    if not len(windows.items) or not len(number):
        return count, {}, {}
    first = np.cumsum(count) - count
    joined = np.zeros(len(number) + 1, bool)  # word i continues the stretch of word i - 1
    both = np.flatnonzero((number[1:] > 0) & (number[:-1] > 0) & (words.text[1:] == words.text[:-1])) + 1
    joined[both[np.isin(_pair(number[both - 1], number[both]), windows.pairs)]] = True
    start = np.flatnonzero((number > 0) & ~joined[:-1])
    end = np.flatnonzero((number > 0) & ~joined[1:]) + 1
    long = end - start >= windows.shortest
    start, end = start[long], end[long]
    if not len(start):
        return count, {}, {}
    length = end - start + 1  # with a separator after each stretch
    place = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    shard = np.where(np.arange(length.sum()) == np.repeat(np.cumsum(length) - 1, length), 0,
                     number[np.minimum(place, len(number) - 1)])
    index = FMIndex(shard, len(windows.vocabulary))
    pattern, at = index.locate(*index.ranges(windows.patterns, windows.length))
    begin = place[at]
    spans: dict[int, list] = {}
    items: dict[int, set] = {}
    order = np.argsort(begin, kind="stable")
    for b, p in zip(begin[order].tolist(), pattern[order].tolist()):
        text = int(words.text[b])
        b -= int(first[text])
        e = b + int(windows.length[p])
        own = spans.setdefault(text, [])
        if own and b <= own[-1][1]:
            own[-1][1] = max(own[-1][1], e)
        else:
            own.append([b, e])
        items.setdefault(text, set()).update(windows.items[p])
    return count, spans, items


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text")).dropna(
        subset=["text"])
    block, size = [], 0
    for item_id, body in rows.toLocalIterator():
        block.append((item_id, body))
        size += len(body)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_overlaps(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` (merged [start, end) word positions inside
    benchmark windows) and ``hit_items`` (sorted ids of the items with occurring windows).

    Rows stay as they are, repeated ones too.  A null or empty text has no words and no
    hits; null item texts and items without words match nothing; an item without an id has spans
    but no place in ``hit_items``; with an empty benchmark nothing is hit.  The three new columns replace documents' columns of these names.
    """
    spark = documents.sparkSession
    out = documents.drop("n_words", "hit_spans", "hit_items").withColumns({
        "n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<array<int>>"),
        "hit_items": F.array().cast("array<string>")})
    blocks = _blocks(benchmark, item, item_text, block_bytes)
    out = _pass(spark, out, text, next(blocks, []), window)
    for block in blocks:
        out = _pass(spark, out, text, block, window)
    return out


def _pass(spark, documents: DataFrame, text: str, block: list, window: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(block or [("", "")])
    at = documents.columns.index(text)

    def run(batches):
        windows = Windows(shared.value, window)
        for batch in batches:
            counts, spans, items = [], batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist()
            for texts in texts_of(batch.column(at)):
                count, found, names = _search(texts, windows)
                counts.append(count)
                for i, own in found.items():
                    spans[texts.first + i] = unite(spans[texts.first + i] + own)
                    items[texts.first + i] = sorted(names[i].union(items[texts.first + i]))
            new = {"n_words": np.concatenate(counts) if counts else [], "hit_spans": spans, "hit_items": items}
            columns = [pa.array(new[f.name], f.type) if f.name in new else c
                       for f, c in zip(batch.schema, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return documents.mapInArrow(run, documents.schema)


def unite(spans: list) -> list:
    """Sorted spans with overlapping and touching ones merged."""
    out: list = []
    for b, e in sorted(spans):
        if out and b <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([b, e])
    return out


def hit_words(spans: str = "hit_spans") -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the documents that hold no benchmark window, with their own columns."""
    found = find_overlaps(documents, benchmark)
    return found.filter(F.size("hit_spans") == 0).select(*documents.columns)
