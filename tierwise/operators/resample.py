"""Exact, reproducible stratified resampling: train/test split, k folds and
class down-sampling.

``DataFrame.sampleBy`` only hits the wanted sizes on average.  Here rows are
ordered inside each stratum by a 64-bit hash of (seed, row identity) and the
first ``floor(p * n)`` rows are taken, so sizes are exact and membership is a
pure function of the rows and the seed - the same whatever the partitioning or
input order.

Splits and down-sampling need only the hash at which each stratum is cut; it is found by counting, and no row
moves.  Folds need every row's position, which comes from :func:`tierwise.operators.ranked.running_rank` with the
hash's top bits as bucket, so no stratum (one class can hold most rows) lands in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.operators.ranked import asc, hash_bucket, running_rank

HASH_BITS = 10
# A hash range with no more rows than this is counted hash by hash.
LAST_ROWS = 10_000


def hash_order(identity: Sequence[str], seed: int) -> Column:
    """Signed 64-bit hash of the seed and the identity columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity])


def stratified_rank(df: DataFrame, strata: Sequence[str], identity: Sequence[str], seed: int,
                    position: str = "_position", stratum_rows: str = "_stratum_rows") -> DataFrame:
    """Position of every row inside its stratum in hash order, and the stratum size.

    ``identity`` names the columns that identify a row (a key, or all columns
    when there is none; fully equal rows are interchangeable).
    """
    hashed = df.withColumn("_h", hash_order(identity, seed))
    order = [asc("_h")] + [asc(c) for c in identity]
    ranked = running_rank(hashed, order, partition_by=list(strata), bucket=hash_bucket(F.col("_h"), HASH_BITS),
                          position=position, running=None, group_rows=stratum_rows)
    return ranked.drop("_h")


def _exact(share: float) -> Fraction:
    return Fraction(share).limit_denominator(1_000_000)


def last_hashes(hashed: DataFrame, strata: Sequence[str], wanted: Callable[[dict[tuple, int]], dict[tuple, int]]) -> dict[tuple, tuple]:
    """(hash, rows with that hash, how many of these count) of the last wanted row of every stratum.

    ``wanted`` turns stratum sizes into numbers of rows, at most the size; a stratum with 0 is left out.  The hash is found by counting rows
    in ever finer ranges, so all that leaves a task is at most 1,024 counts for each stratum, in the last pass 10,000.
    """
    shift = 64 - HASH_BITS
    rows, found, before, numbers = hashed, {}, {}, None
    while True:
        counts: dict[tuple, list] = {}
        for *stratum, place, n in rows.groupBy(*strata, F.shiftright("_h", shift).alias("_place")).count().collect():
            counts.setdefault(tuple(stratum), []).append((place, n))
        if numbers is None:
            numbers = wanted({stratum: sum(n for _, n in places) for stratum, places in counts.items()})
        for stratum, places in counts.items():
            if not numbers[stratum]:
                continue
            passed = before.get(stratum, 0)
            for place, n in sorted(places):
                if passed + n >= numbers[stratum]:
                    break
                passed += n
            before[stratum], found[stratum] = passed, (place, n, numbers[stratum] - passed)
        if not shift or not found:
            return found
        inside = [_is_stratum(strata, stratum) & (F.shiftright("_h", shift) == place) for stratum, (place, _, _) in found.items()]
        rows = hashed.filter(reduce(or_, inside))
        shift = 0 if max(n for _, n, _ in found.values()) <= LAST_ROWS else max(shift - HASH_BITS, 0)


def _is_stratum(strata: Sequence[str], values: tuple) -> Column:
    return reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(strata, values)])


def mark_first(df: DataFrame, strata: Sequence[str], identity: Sequence[str], seed: int,
               wanted: Callable[[dict[tuple, int]], dict[tuple, int]]) -> DataFrame:
    """Add ``_first``: whether a row is among the first of its stratum in hash order, as many as ``wanted`` says.

    Rows are compared with the hash of the last wanted row and stay where they are.  Only when part of
    the rows with that very hash is wanted are these numbered.  ``df`` is read several times, so stage it
    if it is dear to compute.  The strata are classes: each is a condition in the plan.
    """
    hashed = df.withColumn("_h", hash_order(identity, seed))
    last = last_hashes(hashed, strata, wanted)
    first, tied = F.lit(False), []
    for stratum, (place, n, counted) in last.items():
        here = _is_stratum(strata, stratum)
        first = F.when(here, F.col("_h") <= place).otherwise(first)
        if counted < n:
            tied.append((here & (F.col("_h") == place), counted))
    marked = hashed.withColumn("_first", first)
    if tied:
        cut = reduce(or_, [rows for rows, _ in tied])
        number = F.row_number().over(Window.partitionBy(*strata).orderBy(*identity))
        counted = F.coalesce(*[F.when(rows, F.lit(count)) for rows, count in tied])
        marked = marked.filter(~cut).unionByName(hashed.filter(cut).withColumn("_first", number <= counted))
    return marked.drop("_h")


def stratified_split(df: DataFrame, strata: Sequence[str], identity: Sequence[str], train_share: float,
                     seed: int, split: str = "split") -> DataFrame:
    """Add ``split`` = 'train' for exactly floor(train_share * n) rows of every
    stratum, 'test' for the rest."""
    marked = mark_first(df, strata, identity, seed,
                        lambda sizes: {stratum: int(_exact(train_share) * n) for stratum, n in sizes.items()})
    return marked.withColumn(split, F.when(F.col("_first"), "train").otherwise("test")).drop("_first")


def stratified_folds(df: DataFrame, strata: Sequence[str], identity: Sequence[str], folds: int, seed: int,
                     fold: str = "fold") -> DataFrame:
    """Add ``fold`` in 1..folds, dealing each stratum's rows round-robin in
    hash order (fold sizes inside a stratum differ by at most one)."""
    ranked = stratified_rank(df, strata, identity, seed)
    return (ranked.withColumn(fold, (F.pmod(F.col("_position") - 1, F.lit(folds)) + 1).cast("int"))
            .drop("_position", "_stratum_rows"))


def downsample(df: DataFrame, label: str, identity: Sequence[str], ratio: float, seed: int) -> DataFrame:
    """Keep min(n_c, floor(ratio * m)) rows of every class c, m = size of the
    smallest class; the rows kept are the first in hash order."""
    def caps(sizes: dict[tuple, int]) -> dict[tuple, int]:
        cap = int(_exact(ratio) * min(sizes.values(), default=0))
        return {stratum: min(n, cap) for stratum, n in sizes.items()}

    return mark_first(df, [label], identity, seed, caps).filter("_first").drop("_first")


def downsampled_without(df: DataFrame, label: str, fold: str, folds: int, identity: Sequence[str], ratio: float, seed: int,
                        learns: str = "learns") -> DataFrame:
    """Which of ``folds`` + 1 models learn from each row, as the bits of a whole number, in one ranking.

    Bit i - 1 belongs to the model that does not see fold i, bit ``folds`` to the one that sees all.  Each learns from the rows
    that :func:`downsample` keeps of the rows it sees: a row's place among those is its place among all rows of its
    class less the rows of the unseen fold before it.
    """
    seen = {}
    for c, f, n in df.groupBy(label, fold).count().collect():
        for i in range(1, folds + 2):
            if f != i:
                seen[i, c] = seen.get((i, c), 0) + n
    cap = {i: int(_exact(ratio) * min((n for (j, _), n in seen.items() if j == i), default=0)) for i in range(1, folds + 2)}
    unseen = [f"_fold{i}" for i in range(1, folds + 1)]
    hashed = df.withColumns({"_h": hash_order(identity, seed),
                             **{name: (F.col(fold) == i).cast("int") for i, name in enumerate(unseen, 1)}})
    ranked = running_rank(hashed, [asc("_h"), *map(asc, identity)], value=unseen, partition_by=[label],
                          bucket=hash_bucket(F.col("_h"), HASH_BITS), position="_position",
                          running=[f"_before{name}" for name in unseen])
    bits = F.when(F.col("_position") <= cap[folds + 1], 2 ** folds).otherwise(0)
    for i, name in enumerate(unseen, 1):
        learning = (F.col(fold) != i) & (F.col("_position") - F.col(f"_before{name}") <= cap[i])
        bits += F.when(learning, 2 ** (i - 1)).otherwise(0)
    return ranked.select(*df.columns, bits.cast("long").alias(learns))
