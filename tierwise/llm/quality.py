"""A quality classifier from trusted good texts and unlabelled ones.

Only texts known to be good are trusted; the others are a mixture of good and bad, with an estimated
share of good ones (the class prior).  The classifier minimises the non-negative unbiased risk: the risk of calling
unlabelled texts good, less what the good ones among them account for, never
below zero, plus the prior times the risk of calling good texts bad.

Texts are described by their form alone (kinds of characters, lengths, repetition), so no language, source or
id can leak into the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.llm.textbytes import VISIBLE, Texts, shingles, texts_of, words_of

SAMPLE_DOCUMENTS = 60_000
ACCEPTED = 0.3
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t", "line": b"\n", "stop": b".", "comma": b",;:", "exclaim": b"!?", "quote": b"'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}


def form(texts: Texts) -> np.ndarray:
    """One row of numbers on the form of each text; all finite, for empty texts too."""
    limits = texts.limits
    size = np.diff(limits).astype(np.float64)
    words = words_of(texts, VISIBLE, fold=False)
    n = len(texts)
    count = np.bincount(words.text, minlength=n).astype(np.float64)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    def inside(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][limits]).astype(np.float64)

    def distinct(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        key = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        key = key[np.r_[True, key[1:] != key[:-1]][: len(key)]]
        return np.bincount((key >> np.uint64(40)).astype(np.int64), minlength=n).astype(np.float64)

    columns = [np.log1p(count), np.log1p(size)]
    for kind in KINDS.values():
        table = np.zeros(256, bool)
        table[list(kind)] = True
        columns.append(share(inside(table[texts.data]), size))
    columns.append(share(inside(texts.data >= 128), size))
    length = np.bincount(words.text, words.end - words.start, n)
    columns.append(share(length, count) / 10)
    again = np.r_[False, (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])][: len(words.hash)]
    columns.append(share(np.bincount(words.text, again, n), count))
    columns.append(share(distinct(words.hash, words.text), count))
    runs, first = shingles(words.hash, words.text, 3)
    columns.append(share(distinct(runs, words.text[first]), np.bincount(words.text[first], minlength=n)))
    last = texts.data[words.end - 1] if len(words.end) else np.zeros(0, np.uint8)
    table = np.zeros(256, bool)
    table[list(KINDS["symbol"] + KINDS["exclaim"])] = True
    columns.append(share(np.bincount(words.text, table[last], n), count))
    capital = (texts.data[words.start] >= 65) & (texts.data[words.start] <= 90) if len(words.start) else last
    columns.append(share(np.bincount(words.text, capital, n), count))
    return np.stack(columns, 1)


@dataclass
class Scorer:
    """A small network over the numbers of :func:`form`; higher scores mean better texts."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._forward(x)[0], -30, 30)))

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(z @ self.weights[0] + self.weights[1])
        return h @ self.weights[2] + self.weights[3], h, z


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
                            hidden: int = 24, seed: int = 1) -> Scorer:
    """Minimise the non-negative risk over trusted ``good`` rows and ``unlabelled`` ones.

    Without good rows everything scores as the prior says.
    """
    random = np.random.default_rng(seed)
    every = np.r_[good, unlabelled]
    width = every.shape[1]
    scale = every.std(0) if len(every) else np.ones(width)
    scorer = Scorer(every.mean(0) if len(every) else np.zeros(width), np.where(scale > 1e-9, scale, 1.0),
                    [random.standard_normal((width, hidden)) / np.sqrt(width), np.zeros(hidden), np.zeros(hidden),
                     np.array(np.log(prior / (1 - prior)))])
    if not len(good) or not len(unlabelled):
        return scorer
    moment = [[np.zeros_like(w), np.zeros_like(w)] for w in scorer.weights]
    for step in range(1, steps + 1):
        p = good[random.integers(0, len(good), 1024)]
        u = unlabelled[random.integers(0, len(unlabelled), 2048)]
        logit, h, z = scorer._forward(np.r_[p, u])
        sure = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        bad_risk = np.log1p(np.exp(np.clip(logit, -30, 30)))  # of calling a text good when it is bad
        rest = bad_risk[1024:].mean() - prior * bad_risk[:1024].mean()
        slope = np.r_[-prior * sure[:1024] / 1024, sure[1024:] / 2048]
        if rest < 0:  # overfitted: step back from the part that cannot be below zero
            slope = -slope
        else:
            slope[:1024] -= prior * (1 - sure[:1024]) / 1024
        back = np.outer(slope, scorer.weights[2]) * (1 - h * h)
        gradients = [z.T @ back, back.sum(0), h.T @ slope, slope.sum()]
        rate = 0.01 * (1 - step / (steps + 1))
        for i, (g, m) in enumerate(zip(gradients, moment)):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.999 * m[1] + 0.001 * g * g
            scorer.weights[i] = scorer.weights[i] - rate * (
                m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8) + 1e-4 * scorer.weights[i])
    return scorer


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: one in five, by the id's CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Scorer:
    """Learn from at most about ``sample_documents`` documents that are not held out.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels are ignored and of several the lowest counts.  The
    class prior is the share of good texts among all labels that may be used.
    """
    labels = (labels.filter(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    prior = labels.agg(F.avg("quality")).first()[0]
    prior = min(max(0.5 if prior is None else prior, 0.01), 0.99)
    fraction = min(1.0, sample_documents / max(documents.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))
    sampled = documents.filter(~held_out() & drawn & F.col("doc_id").isNotNull()).select("doc_id", "text")

    def run(batches):
        for batch in batches:
            for part in texts_of(batch.column(1)):
                numbers = form(part)
                ends = np.arange(len(part) + 1, dtype=np.int32) * numbers.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)),
                                                  pa.ListArray.from_arrays(ends, pa.array(numbers.astype(np.float32).ravel()))],
                                                 ["doc_id", "form"])

    found = (sampled.mapInArrow(run, "doc_id long, form array<float>").join(labels, "doc_id", "left")
             .orderBy("doc_id", "form").toPandas())
    rows = np.stack(found["form"]).astype(np.float64) if len(found) else form(next(texts_of(pa.array([""]))))[:0]
    return fit_positive_unlabelled(rows[(found["quality"] == 1).to_numpy(bool)], rows, prior)


def score_quality(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``documents`` with ``score`` from 0 to 1; null and empty texts get the score of an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(scorer)
    documents = documents.drop("score")
    at = documents.columns.index("text")

    def run(batches):
        for batch in batches:
            scores = [shared.value.score(form(part)) for part in texts_of(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             [*batch.schema.names, "score"])

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType())]))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their own columns."""
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.filter(F.col("score") >= ACCEPTED).select(*documents.columns)
