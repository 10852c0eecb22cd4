"""Fuzzy line deduplication: of all lines that say nearly the same, the first one stays.

A line's shingles are the eight characters from each of its characters on; a shorter line is one shingle.  Two lines
are linked when the Jaccard similarity of their shingle sets is 0.8 or more, and lines joined by a chain of links form
a class.  Candidates share one of eight bands of three MinHash values, which finds 997 of
1,000 pairs at 0.8.  Each line is compared with the first line of its buckets, then, in buckets that still hold several
classes, with up to three more of their lines; what is left there is compared pair by pair across classes.  Each line has a
mark of 256 bits that rules out nearly all dissimilar pairs, and never a similar one, before texts are fetched.  Everything is
DataFrame functions.

Lines go by a 64-bit hash; among a thousand million different lines two are confused with a chance of 3 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.components import components
from tierwise.session import stage

SIMILARITY = 0.8
BANDS, ROWS = 8, 3
WIDTH = 8
PIVOTS = 3


def shingle_texts(line: Column) -> Column:
    """The line's shingles in order, repeats included."""
    return F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{WIDTH}}}|\A.{{1,{WIDTH - 1}}}\z))."), F.lit(1))


def line_shingles(line: Column) -> Column:
    """Distinct hashes of a line's shingles."""
    return F.array_distinct(F.transform(shingle_texts(line), lambda s: F.xxhash64(s)))


def line_buckets(lines: DataFrame) -> DataFrame:
    """(line_id, bucket) for every band of every line; ``lines`` has one row for each line_id.

    The k-th MinHash value is the least shingle hash after flipping fixed bits.  The values are aggregates over the
    shingles as rows, which stay in the partition of their line.
    """
    shingles = lines.select("line_id", F.explode(shingle_texts(F.col("line"))).alias("shingle")).select(
        "line_id", F.xxhash64("shingle").alias("shingle"))
    least = shingles.groupBy("line_id").agg(*[
        F.min(F.col("shingle").bitwiseXOR(F.xxhash64(F.lit(k)))).alias(f"least_{k}") for k in range(BANDS * ROWS)])
    bands = [F.xxhash64(F.lit(band), *[f"least_{band * ROWS + i}" for i in range(ROWS)]) for band in range(BANDS)]
    return least.select("line_id", F.explode(F.array(*bands)).alias("bucket"))


def similar(a: Column, b: Column, size_a: Column, size_b: Column, threshold: float) -> Column:
    """Whether two shingle sets of the given sizes reach the threshold."""
    # Sets of very different sizes need no look at their members.
    possible = F.least(size_a, size_b) >= F.lit(threshold) * F.greatest(size_a, size_b)
    # As the only element of an array, the count is worked out once.
    return possible & F.exists(F.array(F.size(F.array_intersect(a, b))),
                               lambda both: both >= F.lit(threshold) * (size_a + size_b - both))


def parities(shingles: Column) -> Column:
    """256 bits in four numbers: each shingle of a set flips one."""
    def word(k: int) -> Column:
        return F.aggregate(shingles, F.lit(0).cast("long"), lambda bits, s: F.when(
            F.shiftright(s, 6).bitwiseAND(F.lit(3)) == k,
            bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(F.lit(63)).cast("int")))).otherwise(bits))

    return F.struct(*[word(k).alias(f"w{k}") for k in range(4)])


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether the marks (size and parities) of two shingle sets leave room for the threshold.

    A bit in which two sets differ needs a shingle that only one of them has, and similar sets have few of those, so no
    similar pair is lost."""
    apart = sum(F.bit_count(F.col(f"{a}.bits.w{k}").bitwiseXOR(F.col(f"{b}.bits.w{k}"))) for k in range(4))
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    return ((F.least(size_a, size_b) >= F.lit(threshold) * F.greatest(size_a, size_b))
            & (F.lit(1 + threshold) * apart <= F.lit(1 - threshold) * (size_a + size_b) + F.lit(1e-6)))


def line_classes(lines: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(node, root) for every line that has a near duplicate; ``lines`` has columns line and line_id, its hash."""
    # A line that stands in many documents is one row from here on.
    lines = lines.groupBy("line_id").agg(F.first("line").alias("line"))
    # Most buckets hold one line; they are left out before anything is written, and the others move once.
    bucket = Window.partitionBy("bucket")
    members = stage(line_buckets(lines).withColumns({"first": F.min("line_id").over(bucket), "last": F.max("line_id").over(bucket)})
                    .filter("first <> last").drop("last"), "shared-buckets")

    nodes = members.select("line_id").distinct()
    # The shingles of a line take many times its own bytes, so they are made again where lines are compared.
    texts = stage(lines.join(nodes, "line_id", "left_semi").withColumn("shingles", line_shingles(F.col("line")))
                  .select("line_id", "line", F.struct(F.size("shingles").alias("size"), parities(F.col("shingles")).alias("bits"))
                          .alias("mark")), "line-texts")
    marks = texts.select("line_id", "mark")

    def alike(pairs: DataFrame) -> DataFrame:
        """The similar ones of ``pairs``, whose lines come with their marks."""
        pairs = pairs.filter(may_be_similar("mark_a", "mark_b", threshold)).withColumns(
            {"size_a": F.col("mark_a.size"), "size_b": F.col("mark_b.size")}).drop("mark_a", "mark_b").distinct()
        for name in ("a", "b"):
            pairs = pairs.join(texts.select("line_id", "line").toDF(name, f"line_{name}"), name)
        return pairs.filter(similar(line_shingles(F.col("line_a")), line_shingles(F.col("line_b")),
                                    F.col("size_a"), F.col("size_b"), threshold))

    first = members.filter("line_id <> first").select(F.col("first").alias("a"), F.col("line_id").alias("b")).distinct()
    first = first.join(marks.toDF("a", "mark_a"), "a").join(marks.toDF("b", "mark_b"), "b")
    classes = components(alike(first).select("a", "b"))
    classes = stage(nodes.join(classes, nodes.line_id == classes.node, "left")
                    .select(F.col("line_id").alias("node"), F.coalesce("root", "line_id").alias("root")), "line-classes")
    rest = members.join(classes, members.line_id == classes.node).select("bucket", "line_id", "root")
    rest = stage(_mixed(rest).join(marks, "line_id"), "mixed-line-buckets")
    texts = stage(texts.join(rest.select("line_id").distinct(), "line_id", "left_semi"), "mixed-line-texts")
    for turn in range(PIVOTS):
        pivot = rest.groupBy("bucket").agg(
            F.min(F.struct(F.xxhash64(F.lit(turn), "line_id"), "line_id", "root", "mark")).alias("pivot"))
        pairs = (rest.join(pivot, "bucket").filter("root <> pivot.root")
                 .select(F.col("pivot.line_id").alias("a"), F.col("line_id").alias("b"),
                         F.col("pivot.root").alias("root_a"), F.col("root").alias("root_b"),
                         F.col("pivot.mark").alias("mark_a"), F.col("mark").alias("mark_b")))
        joined = _joined_roots(alike(pairs))
        if joined.isEmpty():
            break
        classes, rest = _renamed(classes, joined), stage(_mixed(_renamed(rest, joined)), "mixed-line-buckets")

    rest = rest.select("bucket", F.col("line_id").alias("a"), F.col("root").alias("root_a"), F.col("mark").alias("mark_a"))
    other = rest.toDF("same", "b", "root_b", "mark_b")
    # Marks are compared within the join, so only pairs that can be similar leave it.
    across = rest.join(other, (F.col("bucket") == F.col("same")) & (F.col("a") < F.col("b"))
                       & (F.col("root_a") != F.col("root_b")) & may_be_similar("mark_a", "mark_b", threshold)).drop("bucket", "same")
    return stage(_renamed(classes, _joined_roots(alike(across))), "line-classes")


def _mixed(rest: DataFrame) -> DataFrame:
    """The rows of buckets that hold several classes."""
    mixed = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    return rest.join(mixed.select("bucket"), "bucket", "left_semi")


def _joined_roots(links: DataFrame) -> DataFrame:
    """(old, new) for the roots of classes that ``links`` join."""
    found = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return stage(found.toDF("old", "new"), "joined-classes")


def _renamed(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with the roots of joined classes replaced."""
    return rows.join(joined, rows.root == joined.old, "left").withColumn("root", F.coalesce("new", "root")).drop("old", "new")


def repeated_lines(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(document, positions) for every document with lines that repeat an earlier one.

    ``document`` is the hash of doc_id and text, ``positions`` the sorted places (from 0) of the
    lines to drop.  Earlier means a smaller doc_id, null first, then a smaller place.  Blank lines never count.
    """
    key = F.xxhash64("doc_id", "text").alias("document")
    lines = (documents.select("doc_id", key, F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .filter(F.trim("line") != "").withColumn("line_id", F.xxhash64("line")))
    classes = line_classes(lines.select("line", "line_id"), threshold)
    lines = stage(lines.select("line_id", "doc_id", "document", "place"), "line-places")
    where = F.struct("doc_id", "document", "place")
    # Summed by line before the classes are joined, so a very common line is one row there.
    firsts = lines.groupBy("line_id").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("n"))
    rooted = stage(firsts.join(classes, firsts.line_id == classes.node, "left")
                   .select("line_id", "first", "n", F.coalesce("root", "line_id").alias("root")), "line-firsts")
    kept = rooted.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).filter("n > 1")
    repeated = rooted.join(kept.drop("n"), "root").select("line_id", "kept")
    return (lines.select("line_id", "document", "place", where.alias("where")).join(repeated, "line_id")
            .filter("where <> kept").groupBy("document")
            .agg(F.array_sort(F.collect_set("place")).alias("positions")))


def drop_repeated_lines(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``documents`` with near-duplicate lines removed from ``text`` and their places in ``removed_lines``.

    Rows stay, even when no line is left; rows equal in doc_id and text count as one document.  Null texts stay
    null and empty ones empty.
    """
    found = repeated_lines(documents, threshold)
    own = [c for c in documents.columns if c != "removed_lines"]
    # The documents' own columns travel in one, so that none can clash with those of ``found``.
    rows = documents.select(F.struct(*own).alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    positions = F.coalesce("positions", F.array().cast("array<int>"))
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains(positions, i))
    text = F.when(F.size(positions) > 0, F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    return rows.join(found, "document", "left").select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in own], positions.alias("removed_lines"))
