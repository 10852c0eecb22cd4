"""Near-duplicate documents by consistent weighted sampling.

A text is a weighted set of shingles (five consecutive words).  A shingle weighs its number of occurrences times
the mean inverse document frequency of its words.  Two texts are linked when their weighted Jaccard
similarity (sum of the smaller weights over sum of the larger ones) reaches the threshold; documents
joined by a chain of links form a class.

1. Each text gets 48 samples (improved consistent weighted sampling): two texts agree in a sample with a
   probability equal to their similarity.  Four samples make a band, and texts that agree in one of the
   12 bands share a bucket: at a similarity of 0.8 that finds 998 pairs of 1,000.
2. Each text is compared exactly with one member of each of its buckets.  That joins nearly all
   of a large group with one comparison for each text and bucket.
3. Only where a bucket still holds several classes are the pairs across them compared, first by a sketch of
   512 bits, then exactly.  So no pair of a bucket stays undecided, and no group is paired with itself.

Equal texts are one node throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.components import components
from tierwise.llm.textbytes import mix, powers, shingles, texts_of, words_of
from tierwise.session import stage

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 8
FREQUENCY_SLOTS = 1 << 18
POOL = 1 << 16


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by word slot, from all ``texts`` (column text).

    Words are hashed to a fixed number of slots, so the table has the same size for every corpus.
    """
    def run(batches):
        seen, total = np.zeros(FREQUENCY_SLOTS, np.int64), 0
        for batch in batches:
            for part in texts_of(batch.column(0)):
                words = words_of(part)
                slot = (words.hash >> np.uint64(46)).astype(np.int64)
                own = np.unique(words.text * FREQUENCY_SLOTS + slot) % FREQUENCY_SLOTS
                seen += np.bincount(own, minlength=FREQUENCY_SLOTS)
                total += len(part)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"slot": np.r_[used, -1], "n": np.r_[seen[used], total]})

    counts = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    frequency = np.zeros(FREQUENCY_SLOTS + 1)
    frequency[found["slot"].to_numpy(np.int64)] = found["n"]
    return np.log1p((frequency[-1] + 1) / (frequency[:-1] + 1)).astype(np.float32)


def weighted_shingles(part, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 32-bit shingle and weight of every distinct shingle, sorted by both."""
    words = words_of(part)
    hashes, first = shingles(words.hash, words.text, WORDS)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.float32)
    weight = np.r_[0, np.cumsum(rarity[(words.hash >> np.uint64(46)).astype(np.int64)], dtype=np.float64)]
    last = np.minimum(first + WORDS, np.searchsorted(words.text, words.text[first], "right"))
    weight = (weight[last] - weight[first]) / (last - first)
    key = (words.text[first].astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32))
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    times = np.diff(np.r_[new, len(key)])
    key = key[new]
    return ((key >> np.uint64(32)).astype(np.int64), key.astype(np.uint32),
            (weight[order[new]] * times).astype(np.float32))


class Sampler:
    """Improved consistent weighted sampling with its random numbers drawn from a fixed pool."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        self.r = random.gamma(2, 1, POOL).astype(np.float32)
        self.inverse = 1 / self.r
        self.beta = random.random(POOL, np.float32)
        self.log_c = np.log(random.gamma(2, 1, POOL)).astype(np.float32)

    def samples(self, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int,
                count: int = SAMPLES) -> np.ndarray:
        """``texts`` rows of ``count`` samples; rows of texts without shingles are 0."""
        out = np.zeros((texts, count), np.uint32)
        if not len(text):
            return out
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        log_weight = np.log(weight)
        spread = mix(shingle.astype(np.uint64) + np.uint64(1))
        for k in range(count):
            drawn = spread * powers(count + 2)[k + 2]
            at = (drawn >> np.uint64(48)).astype(np.int64)
            r, beta = self.r[at], self.beta[at]
            t = np.floor(log_weight * self.inverse[at] + beta)
            log_a = self.log_c[at] - r * (t - beta + 1)
            # As bits, positive floats sort like the numbers; the low half names the sampled element.
            rank = (log_a + np.float32(1024)).view(np.uint32).astype(np.uint64) << np.uint64(32)
            name = (drawn + t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
            out[text[first], k] = np.minimum.reduceat(rank | name, first)
        return out


def _prints(texts: DataFrame, rarity) -> DataFrame:
    """text_id and samples of every text that has words."""
    def run(batches):
        sampler = Sampler()
        for batch in batches:
            for part in texts_of(batch.column(1)):
                text, shingle, weight = weighted_shingles(part, rarity.value)
                found = sampler.samples(text, shingle, weight, len(part))
                some = np.unique(text)
                flat = pa.array(found[some].astype(np.int32).ravel())
                lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * SAMPLES, flat)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(part.first + some)), lists],
                                                 ["text_id", "samples"])

    return texts.select("text_id", "text").mapInArrow(run, "text_id string, samples array<int>")


def _sets(texts: DataFrame, rarity) -> DataFrame:
    """text_id with its shingles and their weights."""
    def run(batches):
        for batch in batches:
            for part in texts_of(batch.column(1)):
                text, shingle, weight = weighted_shingles(part, rarity.value)
                ends = np.r_[0, np.cumsum(np.bincount(text, minlength=len(part)))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)),
                     pa.ListArray.from_arrays(ends, pa.array(shingle.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(weight))], ["text_id", "shingles", "weights"])

    return texts.select("text_id", "text").mapInArrow(
        run, "text_id string, shingles array<int>, weights array<float>")


def similarity(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle sets."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = float(np.minimum(wa[i], wb[j]).sum(dtype=np.float64))
    return both / (float(wa.sum(dtype=np.float64)) + float(wb.sum(dtype=np.float64)) - both)


def _sketches(sets: DataFrame) -> DataFrame:
    """One bit of each of 512 samples, in eight whole numbers."""
    def run(batches):
        sampler = Sampler()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                shingle, weight = (part.column(i).flatten().to_numpy() for i in (1, 2))
                text = np.repeat(np.arange(len(part)), part.column(1).value_lengths().to_numpy())
                found = sampler.samples(text, shingle.view(np.uint32), weight, len(part), 64 * SKETCH_WORDS)
                bits = np.packbits((mix(found.astype(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=1)
                words = np.ascontiguousarray(bits).view(np.int64).ravel()
                ends = np.arange(len(part) + 1, dtype=np.int32) * SKETCH_WORDS
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(words))],
                                                 ["text_id", "sketch"])

    return sets.mapInArrow(run, "text_id string, sketch array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold."""
    sides = [sets.select(F.col("text_id").alias(s), F.struct("shingles", "weights").alias(f"set_{s}")) for s in "ab"]

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                (a, wa), (b, wb) = ([side[f].values.to_numpy() for f in ("shingles", "weights")] for side in (x, y))
                keep.append(similarity(a, wa, b, wb) >= threshold)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "set_a", "set_b")
    return stage(joined.mapInArrow(run, "a string, b string"), "near-links")


def near_classes(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(text_id, root) for every distinct text that has a near duplicate; ``text_id`` is the text's MD5."""
    texts = documents.select(F.md5(F.coalesce("text", F.lit(""))).alias("text_id"), "text")
    spark = documents.sparkSession
    rarity = spark.sparkContext.broadcast(word_rarity(texts))
    prints = stage(_prints(texts, rarity).dropDuplicates(["text_id"]), "prints")

    def band(i: int):
        return F.xxhash64(F.lit(i), *[F.get("samples", F.lit(i * ROWS + j)) for j in range(ROWS)])

    members = prints.select("text_id", F.explode(F.array(*map(band, range(BANDS)))).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last"))
    members = stage(members.join(shared.filter("first <> last").select("bucket", "first"), "bucket"), "buckets")

    with_first = members.filter("text_id <> first").select(F.col("first").alias("a"), F.col("text_id").alias("b"))
    sides = [prints.select(F.col("text_id").alias(s), F.col("samples").alias(f"samples_{s}")) for s in "ab"]
    agreed = F.size(F.filter(F.arrays_zip("samples_a", "samples_b"), lambda s: s["samples_a"] == s["samples_b"]))
    # Three standard deviations below the threshold.
    likely = stage(with_first.distinct().join(sides[0], "a").join(sides[1], "b")
                   .filter(agreed >= int(SAMPLES * (threshold - 0.18))).select("a", "b"), "first-pairs")
    nodes = members.select("text_id").distinct()
    sets = stage(_sets(texts.join(nodes, "text_id", "left_semi").dropDuplicates(["text_id"]), rarity), "shingle-sets")
    links = _linked(likely, sets, threshold)
    classes = stage(components(links), "classes")

    placed = members.join(classes, members.text_id == classes.node, "left").select(
        "bucket", "text_id", "first", F.coalesce("root", "text_id").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    # Pairs with a bucket's first text are already decided.
    rest = stage(placed.filter("text_id <> first").join(mixed.select("bucket"), "bucket", "left_semi"), "mixed-buckets")
    sketches = _sketches(sets.join(rest.select("text_id").distinct(), "text_id", "left_semi"))
    rest = stage(rest.join(sketches, "text_id").select("bucket", F.col("text_id").alias("a"), F.col("root").alias("root_a"),
                                                       F.col("sketch").alias("sketch_a")), "sketched")
    other = rest.toDF("same", "b", "root_b", "sketch_b")
    differing = sum((F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i))))
                     for i in range(SKETCH_WORDS)), F.lit(0))
    # Half of the samples that differ differ in their bit; again three standard deviations.
    most = int(64 * SKETCH_WORDS * (1 - threshold + 0.08) / 2)
    across = rest.join(other, (F.col("bucket") == F.col("same")) & (F.col("a") < F.col("b"))
                       & (F.col("root_a") != F.col("root_b")) & (differing <= most))
    pairs = stage(across.select("a", "b").distinct(), "across-pairs")
    if pairs.isEmpty():
        return classes
    return stage(components(links.union(_linked(pairs, sets, threshold))), "classes")


def mark_near_duplicates(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``documents`` with ``class_id``, the smallest doc_id of the class, and ``class_size``, its number of rows.

    Rows stay as they are.  Equal texts always share a class, null and empty ones too; a text
    without words has no other near duplicates.  ``class_id`` is null when no row of the class has
    a doc_id.  The two columns replace documents' columns of these names.
    """
    documents = documents.drop("class_id", "class_size")
    classes = near_classes(documents, threshold)
    text_id = F.md5(F.coalesce("text", F.lit("")))
    rows = (documents.select("doc_id", text_id.alias("_text")).groupBy("_text")
            .agg(F.min("doc_id").alias("_least"), F.count(F.lit(1)).alias("_n")))
    rooted = stage(rows.join(classes, rows._text == classes.node, "left")
                   .select("_text", "_least", "_n", F.coalesce("root", "_text").alias("_root")), "rooted")
    totals = rooted.groupBy("_root").agg(F.min("_least").alias("class_id"), F.sum("_n").alias("class_size"))
    named = rooted.join(totals, "_root").select("_text", "class_id", "class_size")
    # The documents' own columns travel in one, so that none can clash with a name used here.
    rows = documents.select(F.struct(*documents.columns).alias("row"), text_id.alias("_text"))
    return rows.join(named, "_text").select("row.*", "class_id", "class_size")


def keep_one_of_each(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest doc_id (null first)."""
    classes = near_classes(documents, threshold)
    keyed = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("_text"))
    rows = keyed.groupBy("_text", "doc_id").agg(F.count(F.lit(1)).alias("_n"))
    rooted = rows.join(classes, rows._text == classes.node, "left")
    kept = (rooted.groupBy(F.coalesce("root", "_text").alias("root"))
            .agg(F.min(F.struct("doc_id", "_text", "_n")).alias("k"))
            .select(F.col("k._text").alias("_kept"), F.col("k.doc_id").alias("_id"), F.col("k._n").alias("_n")))
    found = keyed.join(stage(kept, "kept"), (F.col("_text") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    repeated = found.filter("_n > 1").dropDuplicates(["doc_id", "_text"])
    return found.filter("_n = 1").union(repeated).select("row.*")
