"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product of whole-number vectors, so scores are exact and ties are decided by id.

1. Anchors and candidates are cut into tiles of bounded size.  Every tile pair is multiplied by Strassen's recursion: seven
   products of half the size in place of eight, with zero rows and columns where a size is odd.
2. The first pass keeps, in each tile, the best rows of an anchor's own label.  Such short lists merge: the best of two
   tiles are the best of their lists.
3. The positives set the score windows of the second pass, which keeps the best rows of other labels in each window.

Whole numbers make the additions of the recursion exact; sums that pass 64 bits on the way wrap and come back.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.session import stage

ANCHOR_TILE = 2_048
CANDIDATE_TILE = 8_192
SCORED_AT_ONCE = 256
SMALL = 16
NONE = np.iinfo(np.int64).min


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The plain product; in floating point, which is much faster, where no sum can leave its exact range."""
    if a.size and b.size and a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two whole-number matrices."""
    n, k, m = a.shape[0], a.shape[1], b.shape[1]
    if min(n, k, m) <= SMALL:
        return _product(a, b)
    if n % 2 or k % 2 or m % 2:
        a = np.pad(a, ((0, n % 2), (0, k % 2)))
        b = np.pad(b, ((0, k % 2), (0, m % 2)))
    h, j, w = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :j], a[:h, j:], a[h:, :j], a[h:, j:]
    b11, b12, b21, b22 = b[:j, :w], b[:j, w:], b[j:, :w], b[j:, w:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    out = np.empty((2 * h, 2 * w), np.int64)
    out[:h, :w] = p1 + p4 - p5 + strassen(a12 - a22, b21 + b22)
    out[:h, w:] = p3 + p5
    out[h:, :w] = p2 + p4
    out[h:, w:] = p1 - p2 + p3 + strassen(a21 - a11, b11 + b12)
    return out[:n, :m]


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the k greatest allowed scores of each row, ties to the first column."""
    left = np.where(allowed, scores, NONE)
    every = np.arange(len(left))
    found = []
    for _ in range(min(k, left.shape[1])):
        column = left.argmax(1)
        score = left[every, column]
        some = score != NONE
        found.append((every[some], column[some], score[some]))
        left[every, column] = NONE
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.int64, copy=False)


def _by_tiles(anchors: DataFrame, rows: DataFrame, search: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """``search`` on every tile of ``anchors`` with every tile of ``rows``."""
    tiles = {"anchor_tile": -(-anchors.count() // ANCHOR_TILE) or 1, "row_tile": -(-rows.count() // CANDIDATE_TILE) or 1}

    def cut(side: DataFrame, own: str, other: str):
        return (side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(tiles[own])).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(tiles[other] - 1))))
                .groupBy("anchor_tile", "row_tile"))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])
        right = right.sort_values("id")
        columns = _matrix(right["vector"]).T
        parts = []
        for at in range(0, len(left), SCORED_AT_ONCE):
            some = left.iloc[at: at + SCORED_AT_ONCE]
            parts.append(search(some, right, strassen(_matrix(some["vector"]), columns)))
        return pd.concat(parts)

    return cut(anchors, "anchor_tile", "row_tile").cogroup(cut(rows, "row_tile", "anchor_tile")).applyInPandas(run, schema)


def _first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The k best of each key's lists, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, is_anchor: Column, scale: float, vec_id: str, label: str, vector: str) -> DataFrame:
    """(id, label, vector, anchor) of every usable row, components as ``floor(scale * x)``."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("exact"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor")).filter("id is not null and label is not null")
    size = rows.filter("size(exact) > 0").groupBy(F.size("exact").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = size.n if size else 1
    limit = float(int((2 ** 62 / width) ** 0.5)) / scale  # inner products stay below 2 ** 63
    fits = F.forall("exact", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    whole = F.transform("exact", lambda x: F.floor(x * scale))
    return (rows.filter((F.size("exact") == width) & fits).select("id", "anchor", F.struct("label", whole.alias("vector")).alias("row"))
            .groupBy("id").agg(F.max("anchor").alias("anchor"), F.min("row").alias("row")).select("id", "anchor", "row.*"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: float = 256, vec_id: str = "vec_id", label: str = "label",
                   vector: str = "embedding") -> DataFrame:
    """For every anchor and each of its best positives, the best rows of another label in a score window.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Scores are inner products of
    the vectors' components times ``scale``, rounded down.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores; a negative scores between the ``window``'s percentages of the
    positive's.  Higher scores come first, ties go to the smaller id; where there are fewer rows, all are returned.

    Rows without id or label take no part, nor do vectors that are null, of an unusual length, hold a null or non-finite
    component, or one so large that scores could pass 64 bits.  Rows that share an id count once, with the
    smallest label and vector.  Other columns are not looked at.
    """
    rows = stage(whole_vectors(vectors, is_anchor, scale, vec_id, label, vector), "whole-vectors")
    anchors = rows.filter("anchor").drop("anchor")
    rows = rows.drop("anchor")
    low, high = window

    def same_label(some: pd.DataFrame, right: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids, own = right["id"].to_numpy(), some["id"].to_numpy()
        allowed = (some["label"].to_numpy()[:, None] == right["label"].to_numpy()) & (own[:, None] != ids)
        row, column, score = best_of_rows(scores, allowed, positives)
        return pd.DataFrame({"anchor_id": own[row], "positive_id": ids[column], "positive_score": score})

    found = _by_tiles(anchors, rows, same_label, "anchor_id long, positive_id long, positive_score long")
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    asking = stage(anchors.join(windows, "id"), "anchor-windows")

    def other_label(some: pd.DataFrame, right: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        ids, own = right["id"].to_numpy(), some["id"].to_numpy()
        other = some["label"].to_numpy()[:, None] != right["label"].to_numpy()
        parts = []
        for i in range(positives):
            has = np.flatnonzero(some["positive_ids"].map(len).to_numpy() > i)
            if not len(has):
                break
            positive = some["positive_ids"].iloc[has].map(lambda x: x[i]).to_numpy(np.int64)
            reached = some["positive_scores"].iloc[has].map(lambda x: x[i]).to_numpy(np.int64)
            least, most = -(-low * reached // 100), high * reached // 100
            allowed = other[has] & (scores[has] >= least[:, None]) & (scores[has] <= most[:, None])
            row, column, score = best_of_rows(scores[has], allowed, negatives)
            parts.append(pd.DataFrame({"anchor_id": own[has][row], "positive_id": positive[row], "negative_id": ids[column],
                                       "positive_score": reached[row], "negative_score": score}))
        return pd.concat(parts)

    found = _by_tiles(asking, rows, other_label, "anchor_id long, positive_id long, negative_id long, "
                                                 "positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
