"""Nearest neighbours through learned partitions.

1. A bounded sample of the vectors becomes a neighbour graph, which is halved again and again into parts of equal
   size that cut few of its edges (spectral bisection).
2. A small classifier learns from a vector the parts that its neighbours are in.
3. Every vector is stored in its most probable part; a query goes to its most probable parts
   and is compared exactly, in double precision, with all vectors there.  How many parts it visits is measured on
   sampled vectors that the classifier has not seen: as many as hold 97 % of their neighbours.
   Clustered vectors need few; vectors without any structure need most of them.

Parts are read in blocks of bounded size, so a part that holds much of the table is spread over tasks; nothing in it
is left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.session import stage

SAMPLE = 8000
PARTS = 16
COVERED = 0.97
NEIGHBOURS = 10
BLOCK = 20_000
QUERY_BLOCK = 2_000


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k nearest other rows of each row."""
    square = (x * x).sum(1)
    out = np.empty((len(x), min(k, len(x) - 1)), np.int64)
    for at in range(0, len(x), 500):
        distance = square - 2 * x[at: at + 500] @ x.T
        distance[np.arange(len(distance)), np.arange(at, at + len(distance))] = np.inf
        out[at: at + 500] = np.argpartition(distance, out.shape[1] - 1, axis=1)[:, : out.shape[1]]
    return out


def balanced_parts(near: np.ndarray, parts: int, seed: int = 5) -> np.ndarray:
    """Part number of each node; parts differ by a few nodes in size and few edges cross them."""
    label = np.zeros(len(near), np.int64)
    random = np.random.default_rng(seed)
    for _ in range(int(np.log2(parts))):
        halves = np.zeros(len(near), np.int64)
        for part in np.unique(label):
            own = np.flatnonzero(label == part)
            place = np.full(len(near), -1)
            place[own] = np.arange(len(own))
            a = np.repeat(np.arange(len(own)), near.shape[1])
            b = place[near[own].ravel()]
            a, b = np.r_[a[b >= 0], b[b >= 0]], np.r_[b[b >= 0], a[b >= 0]]
            degree = np.bincount(a, minlength=len(own)) + 1.0
            root = np.sqrt(degree)
            v = random.standard_normal(len(own))
            for _ in range(150):  # power iteration towards the slowest way across the graph
                v -= root * (root @ v) / (root @ root)
                v = (v + np.bincount(a, (v / root)[b], len(own)) / root + v / degree) / 2
                v /= np.linalg.norm(v) or 1
            halves[own[np.argsort(v / root, kind="stable")[len(own) // 2:]]] = 1
        label = label * 2 + halves
    return label


class Router:
    """A network with one hidden layer that gives each part's probability for a vector."""

    def __init__(self, x: np.ndarray, target: np.ndarray, hidden: int = 64, steps: int = 600, seed: int = 3):
        random = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std() or 1.0
        sizes = [(x.shape[1], hidden), (hidden, target.shape[1])]
        self.weights = [random.standard_normal(s) * np.sqrt(2 / s[0]) for s in sizes] + [np.zeros(s[1]) for s in sizes]
        moment = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(x), 256)
            z = (x[rows] - self.mean) / self.scale
            w1, w2, b1, b2 = self.weights
            h = np.maximum(z @ w1 + b1, 0)
            error = (_softmax(h @ w2 + b2) - target[rows]) / len(rows)
            back = error @ w2.T * (h > 0)
            gradients = [z.T @ back, h.T @ error, back.sum(0), error.sum(0)]
            rate = 0.003 * (1 - step / (steps + 1))
            for w, g, m in zip(self.weights, gradients, moment):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                w -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        w1, w2, b1, b2 = self.weights
        return _softmax(np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_router(x: np.ndarray, parts: int = PARTS) -> tuple[Router | None, int]:
    """A router for a sample of vectors and the number of parts a query has to visit.

    A sample too small to be cut has one part and needs no router.
    """
    x = np.unique(x, axis=0)
    np.random.default_rng(1).shuffle(x)
    parts = 1 << int(np.log2(min(parts, max(len(x) // 30, 1))))
    if parts == 1:
        return None, 1
    near = neighbour_graph(x, NEIGHBOURS)
    label = balanced_parts(near, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.arange(len(x)), label), 0.5)
    np.add.at(target, (np.arange(len(x))[:, None], label[near]), 0.5 / near.shape[1])
    seen = len(x) * 4 // 5
    router = Router(x[:seen], target[:seen])
    probability = router.probabilities(x)
    home = probability.argmax(1)
    place = np.argsort(np.argsort(-probability[seen:], axis=1), axis=1)  # when each part is visited
    needed = np.take_along_axis(place, home[near[seen:]], axis=1)
    return router, int(np.quantile(needed, COVERED, method="higher")) + 1


def usable(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` finite components that are not all 0."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(vector) == size) & fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of each query in one block, ties to smaller ids."""
    x, ids = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy()
    square = (x * x).sum(1)
    found = []
    for query_id, q in zip(queries["vec_id"], queries["vector"]):
        q = np.asarray(q, np.float64)
        rough = square - 2 * (x @ q)
        rough[ids == query_id] = np.inf
        if len(rough) > k:
            edge = np.partition(rough, k - 1)[k - 1]
            near = np.flatnonzero(rough <= edge + 1e-9 * (abs(edge) + q @ q))
        else:
            near = np.arange(len(rough))
        near = near[ids[near] != query_id]
        score = np.sqrt(((x[near] - q) ** 2).sum(1))
        order = np.lexsort((ids[near], score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][order], "score": score[order]}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors found for every query row.

    ``score`` is the Euclidean distance in double precision; ranks start at 1 and ties go to the smaller id.  Rows
    that share the query's id count as the query itself, and a repeated query is answered once.  Vectors that are null, all
    zero, of an unusual length or not finite take no part, nor do rows without an id.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).filter("vec_id is not null")
    size = rows.filter("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], schema)
    rows = rows.filter(usable("vector", size.n))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], schema)
    router, visits = fit_router(np.stack(sample["vector"]))
    shared = spark.sparkContext.broadcast(router)

    def route(batches):
        for batch in batches:
            if router_ := shared.value:
                order = np.argsort(-router_.probabilities(np.stack(batch["vector"])), axis=1, kind="stable")
            else:
                order = np.zeros((len(batch), 1), np.int64)
            yield batch.assign(parts=list(order[:, :visits].astype(np.int32)))

    routed = stage(rows.mapInPandas(route, "vec_id long, vector array<double>, query boolean, parts array<int>"), "routed")
    stored = routed.select("vec_id", "vector", F.element_at("parts", 1).alias("part"))
    asked = (routed.filter("query").dropDuplicates(["vec_id", "vector"])
             .select("vec_id", "vector", F.explode("parts").alias("part")))

    # Blocks of bounded size on both sides; every row block of a part meets every query block of it.
    def blocks(side: DataFrame, size: int, name: str) -> DataFrame:
        return side.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    counts = stage(blocks(stored, BLOCK, "row_blocks").join(blocks(asked, QUERY_BLOCK, "query_blocks"), "part"), "blocks")

    def place(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(counts, "part")
                .withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.col(f"{own}_blocks")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                .select("part", "row", "query", "vec_id", "vector").toDF("part", "row", "query", "vec_id", "vector"))

    keys = ["part", "row", "query"]
    pairs = place(asked, "query", "row").groupBy(*keys).cogroup(place(stored, "row", "query").groupBy(*keys))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(queries, block, k)

    best = pairs.applyInPandas(search, "query_id long, vec_id long, score double")
    place_of = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", place_of).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
