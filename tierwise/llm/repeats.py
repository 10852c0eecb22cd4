"""Removing every passage that occurs more than once in a corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts somewhere else, in another
text or in the same one.  That asks for the sorted order of all suffixes, of which only those that can
have an equal neighbour are sorted:

1. Every string of ``LENGTH`` bytes has an anchor, the run of ``ANCHOR`` bytes in it with the smallest hash.  Equal strings
   have equal anchors, and neighbouring strings mostly share theirs.  Anchors that occur once are done.
2. Equal surroundings of the other anchors become one row that is known to repeat, so a phrase that fills
   whole texts costs no more than once.  The rows are range-partitioned by the anchor's leading bytes at sampled
   splitters: equal anchors meet in one bucket and no match crosses two buckets.
3. Each bucket sorts the suffixes around its anchors word by word: after every 8 bytes only groups that are
   still tied and not yet proven equal are sorted further.
4. Leading bytes with more than ``LEAD_BYTES`` around them do not fit one bucket.  Their strings are counted by hash
   instead, each on its own, so a passage in very many texts is spread over all tasks.

Copies of a whole text are one text that is known to occur twice: it is sorted once, however many copies there are.
Texts go by a 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.decontaminate import unite
from tierwise.llm.textbytes import Texts, prefix_hash, range_hash, texts_of
from tierwise.session import stage

LENGTH = 200
ANCHOR = 64
LEAD = 16
BUCKET_BYTES = 1_000_000
LEAD_BYTES = 8_000_000


def anchors_of(texts: Texts) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: text number, anchor place, first and last string start, anchor hash."""
    n = len(texts.data)
    if n < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    at = np.arange(n - ANCHOR + 1)
    hashes = range_hash(prefix_hash(texts.data), at, at + ANCHOR)
    # Smallest hash first, then the leftmost place, within each string.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, span, starts = LENGTH - ANCHOR + 1, 1, n - LENGTH + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:starts], least[width - span: width - span + starts])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for end in texts.limits[1:].tolist():  # strings may not run into the next text
        anchor[max(0, end - LENGTH + 1): end] = -1
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], starts] - 1
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    anchor = anchor[first]
    return np.searchsorted(texts.limits, first, "right") - 1, anchor, first, last, hashes[anchor]


def _anchor_counts(texts: DataFrame) -> DataFrame:
    """(text_id, anchor, n): how often each anchor stands in each text."""
    def run(batches):
        for batch in batches:
            for part in texts_of(batch.column(1)):
                text, _, _, _, hashes = anchors_of(part)
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][: len(text)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(part.first + text[new])), pa.array(hashes[new].view(np.int64)),
                     pa.array(np.diff(np.r_[new, len(text)]))], ["text_id", "anchor", "n"])

    return texts.mapInArrow(run, "text_id long, anchor long, n long")


def _surroundings(texts: DataFrame) -> DataFrame:
    """The bytes around every repeated anchor, with the string starts that are in question."""
    def run(batches):
        for batch in batches:
            ids, known = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for part in texts_of(batch.column(1)):
                text, anchor, first, last, hashes = anchors_of(part)
                wanted = batch.column(3).slice(part.first, len(part))
                owner = np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy())
                pairs = set(zip(owner.tolist(), wanted.flatten().to_numpy().tolist()))
                keep = [i for i, pair in enumerate(zip(text.tolist(), hashes.view(np.int64).tolist())) if pair in pairs]
                raw = part.data.tobytes()
                row = part.first + text[keep]
                yield pa.RecordBatch.from_arrays([
                    pa.array([raw[a: a + LEAD] for a in anchor[keep].tolist()], pa.binary()),
                    pa.array(ids[row]), pa.array(known[row]),
                    pa.array((first - part.limits[text])[keep].astype(np.int64)),
                    pa.array((last - first + 1)[keep].astype(np.int32)),
                    pa.array([raw[a: b + LENGTH] for a, b in zip(first[keep].tolist(), last[keep].tolist())], pa.binary()),
                ], ["lead", "text_id", "known", "place", "strings", "bytes"])

    return texts.select("text_id", "text", "known", "anchors").mapInArrow(
        run, "lead binary, text_id long, known boolean, place long, strings int, bytes binary")


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the strings of ``LENGTH`` bytes at ``starts`` equal another one of them.

    Sorts by 8 bytes at a time and goes on only with ties that a hash of the whole string does not settle.
    """
    words = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(8, np.uint8)], 8)
    whole = range_hash(prefix_hash(data), starts, starts + LENGTH)
    repeated = np.zeros(len(starts), bool)
    open_rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, LENGTH, 8):
        if not len(open_rows):
            break
        word = np.ascontiguousarray(words[starts[open_rows] + depth]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, group))
        open_rows, group, word = open_rows[order], group[order], word[order]
        first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])])
        size = np.diff(np.r_[first, len(open_rows)])
        own = whole[open_rows]
        equal = np.minimum.reduceat(own, first) == np.maximum.reduceat(own, first)
        repeated[open_rows[np.repeat(equal & (size > 1), size)]] = True
        going = np.repeat(~equal, size)
        group = np.repeat(np.arange(len(first)), size)[going]
        open_rows = open_rows[going]
    return repeated


def _string_starts(block: pa.Array, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all surroundings; row, place in the row and place in the bytes of each string that starts there."""
    offsets = np.frombuffer(block.buffers()[1], np.int32)[block.offset: block.offset + len(block) + 1].astype(np.int64)
    data = np.frombuffer(block.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    row = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return data, row, inside, (offsets[:-1] - offsets[0])[row] + inside


def _counted_spans(blocks: DataFrame) -> DataFrame:
    """(block, start, end) of repeated bytes, from counts of the strings' hashes."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                data, row, inside, start = _string_starts(part.column(3), part.column(2).to_numpy().astype(np.int64))
                whole = range_hash(prefix_hash(data), start, start + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(inside),
                     pa.array(whole.view(np.int64))], ["block", "repeated", "start", "string"])

    strings = blocks.select("block", "repeated", "strings", "bytes").mapInArrow(
        run, "block long, repeated boolean, start long, string long")
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    hits = strings.join(again, "string", "left").filter("repeated or n is not null")
    # Starts that follow each other make one span; a block has no more of them than a string has places for its anchor.
    run_of = F.col("start") - F.row_number().over(Window.partitionBy("block").orderBy("start"))
    return hits.select("block", "start", run_of.alias("run")).groupBy("block", "run").agg(
        F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")).drop("run")


def _repeated_spans(surroundings: DataFrame) -> DataFrame:
    """(text_id, start, end) of repeated bytes, from different surroundings sorted by their anchors' leading bytes."""
    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        block = table["bytes"].combine_chunks()
        data, row, inside, starts = _string_starts(block, table["strings"].to_numpy().astype(np.int64))
        hit = repeated_starts(data, starts)
        hit |= table["repeated"].to_numpy()[row]
        row, start = row[hit], inside[hit]
        new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][: len(row)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(row)][: len(first)] - 1
        return pa.RecordBatch.from_arrays([pa.array(table["block"].to_numpy()[row[first]]), pa.array(start[first]),
                                           pa.array(start[last] + LENGTH)], ["block", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            lead = batch.column(0)
            at = 0
            sizes = np.cumsum(pa.compute.binary_length(batch.column(4)).to_numpy())
            if waiting and size >= BUCKET_BYTES and len(batch) and waiting[-1].column(0)[-1] != lead[0]:
                yield settle(waiting)
                waiting, size = [], 0
            # Cut only where the leading bytes change, so that equal anchors stay together.
            changes = np.flatnonzero(pa.compute.not_equal(lead.slice(1), lead.slice(0, len(lead) - 1))
                                     .to_numpy(zero_copy_only=False)) + 1 if len(lead) > 1 else []
            for cut in np.asarray(changes, np.int64).tolist():
                held = size + int(sizes[cut - 1]) - (int(sizes[at - 1]) if at else 0)
                if held >= BUCKET_BYTES:
                    yield settle([*waiting, batch.slice(at, cut - at)])
                    waiting, size, at = [], 0, cut
            waiting.append(batch.slice(at))
            size += int(sizes[-1]) - (int(sizes[at - 1]) if at else 0) if len(batch) else 0
        if waiting:
            yield settle(waiting)

    surroundings = stage(surroundings.withColumn("block", F.xxhash64("bytes")), "surroundings")
    common = stage(surroundings.groupBy("lead").agg(F.sum(F.col("strings") + LENGTH - 1).alias("size"))
                   .filter(F.col("size") > LEAD_BYTES).select("lead"), "common-leads")

    def different(rows: DataFrame) -> DataFrame:
        return rows.groupBy("block").agg(
            F.first("lead").alias("lead"), F.first("strings").alias("strings"), F.first("bytes").alias("bytes"),
            (F.count(F.lit(1)) > 1).alias("repeated")).select("lead", "block", "repeated", "strings", "bytes")

    some = not common.isEmpty()
    blocks = different(surroundings.join(common, "lead", "left_anti") if some else surroundings)
    found = blocks.repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(
        run, "block long, start long, end long")
    if some:
        found = found.union(_counted_spans(different(surroundings.join(common, "lead", "left_semi"))))
    return (surroundings.filter("not known").select("block", "text_id", "place").join(found, "block")
            .select("text_id", (F.col("place") + F.col("start")).alias("start"), (F.col("place") + F.col("end")).alias("end")))


def find_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``repeats``, the merged [start, end) byte ranges that occur more than once.

    Rows stay as they are; null texts count as empty, and texts shorter than ``LENGTH`` bytes have no repeats.
    ``repeats`` replaces a column of this name.
    """
    documents = documents.drop("repeats")
    text_id = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = documents.select(text_id.alias("text_id"), "text", "doc_id").filter(F.octet_length("text") >= LENGTH)
    counts = _anchor_counts(texts.select("text_id", "text"))
    counts = stage(counts.groupBy("text_id", "anchor").agg(F.sum("n").alias("n")), "anchors")
    repeated = counts.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1").select("anchor")
    wanted = (counts.select("text_id", "anchor").join(repeated, "anchor", "left_semi")
              .groupBy("text_id").agg(F.collect_set("anchor").alias("anchors")))
    copies = texts.groupBy("text_id").agg(F.min("doc_id").alias("first"), (F.count(F.lit(1)) > 1).alias("known"))
    wanted = stage(copies.join(wanted, "text_id"), "wanted-anchors")

    chosen = texts.join(wanted, "text_id").filter(F.col("doc_id").eqNullSafe(F.col("first")))
    spans = _repeated_spans(_surroundings(chosen))
    per_text = spans.groupBy("text_id").agg(F.collect_list(F.array("start", "end")).alias("spans"))
    # A text with copies repeats from end to end.
    found = stage(wanted.filter("known").select("text_id", F.lit(None).cast("array<array<long>>").alias("spans"))
                  .union(per_text), "repeats")
    whole = F.array(F.array(F.lit(0).cast("long"), F.octet_length("row.text").cast("long")))
    # The documents' own columns travel in one, so that none can clash with those of ``found``.
    rows = documents.select(F.struct(*documents.columns).alias("row"), text_id.alias("text_id"))
    joined = rows.join(found.withColumn("found", F.lit(True)), "text_id", "left")
    return joined.select("row.*", F.when(F.col("found").isNull() | (F.octet_length("row.text") < LENGTH),
                                         F.array().cast("array<array<long>>"))
                         .otherwise(F.coalesce("spans", whole)).alias("repeats"))


def digest_kept(found: DataFrame) -> DataFrame:
    """doc_id, sizes and the SHA-256 of what is left of every text without its repeats."""
    def run(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                body = (text.as_py() or "").encode()
                spans = unite(spans.as_py())
                kept, at = hashlib.sha256(), 0
                for start, end in spans:
                    kept.update(body[at:start])
                    at = end
                kept.update(body[at:])
                rows.append((len(body), sum(e - s for s, e in spans), len(spans), kept.hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3 + [pa.array([], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.select("doc_id", "text", "repeats").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without the repeated bytes; a character that loses some of its bytes goes whole."""
    def run(batches):
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("repeats")):
                body, at, kept = (text.as_py() or "").encode(), 0, b""
                for start, end in unite(spans.as_py()):
                    kept, at = kept + body[at:start], end
                texts.append((kept + body[at:]).decode(errors="ignore") if text.is_valid else None)
            columns = [pa.array(texts, pa.string()) if f.name == "text" else c
                       for f, c in zip(batch.schema, batch.columns) if f.name != "repeats"]
            yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "repeats"])

    found = find_repeats(documents)
    return found.mapInArrow(run, documents.drop("repeats").schema)
