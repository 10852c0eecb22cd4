"""Exact column summaries: missing counts, mean, sample sd and quantiles.

Quantiles use linear interpolation between order statistics at position
``1 + p (n - 1)`` (the usual "type 7" definition).  Instead of collecting a
column's values into one task (what ``percentile`` does), values are reduced
to one row per distinct value with its count, cumulative counts come from
:func:`tierwise.operators.ranked.running_rank`, and each wanted order
statistic is picked by a conditional aggregate.  Large runs of equal values
(zero-filled spend, for example) collapse into a single row first, so they do
not skew the ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators.ranked import asc, running_rank
from tierwise.session import stage


def long_values(df: DataFrame, columns: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into (name, value) rows."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot([], list(columns), name, value)


def quantiles(long: DataFrame, probs: Sequence[float], group: str = "column", value: str = "value",
              names: Sequence[str] | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``group`` (NULLs ignored).

    Output: ``group``, ``n`` and one column per probability (named by
    ``names``, default ``q<p>``); quantiles are NULL for a group without values.
    """
    names = list(names or [f"q{p}" for p in probs])
    counts = stage(long.filter(F.col(value).isNotNull())
                   .groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    ranked = running_rank(counts, [asc(value)], value="_c", partition_by=[group],
                          running="_cum", group_total="_n")
    first = F.col("_cum") - F.col("_c") + 1  # first position held by this value
    picks = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo = F.floor(h)
        hi = F.ceil(h)
        picks += [
            F.max(F.when((first <= lo) & (lo <= F.col("_cum")), F.col(value))).alias(f"_lo{i}"),
            F.max(F.when((first <= hi) & (hi <= F.col("_cum")), F.col(value))).alias(f"_hi{i}"),
            F.max(h - lo).alias(f"_f{i}"),
        ]
    picked = ranked.groupBy(group).agg(F.max("_n").alias("n"), *picks)
    outs = [
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name)
        for i, name in enumerate(names)
    ]
    return picked.select(group, F.col("n").cast("long"), *outs)


def describe(long: DataFrame, group: str = "column", value: str = "value") -> DataFrame:
    """Per group: rows, non-NULL count, NULL count, mean, sample sd, min, max."""
    v = F.col(value)
    return long.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("present"),
        F.count(F.when(v.isNull(), True)).alias("n_missing"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column profile: n_missing, complete_rate, mean, sd, p0, p25, p50, p75, p100."""
    long = long_values(df, columns)
    stats = describe(long)
    qs = quantiles(long, [0.0, 0.25, 0.5, 0.75, 1.0], names=["p0", "p25", "p50", "p75", "p100"])
    out = stats.join(qs, "column", "left")
    return out.select(
        "column", F.col("n_missing").cast("long"),
        F.try_divide(F.col("present").cast("double"), F.col("rows").cast("double")).alias("complete_rate"),
        "mean", "sd", "p0", "p25", "p50", "p75", "p100")


def six_numbers(df: DataFrame, columns: Sequence[str], with_nulls: bool = True) -> DataFrame:
    """min, q1, median, mean, q3, max per column (and n_null)."""
    long = long_values(df, columns)
    stats = describe(long)
    qs = quantiles(long, [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    out = stats.join(qs, "column", "left")
    cols = ["column", "min", "q1", "median", "mean", "q3", "max"]
    if with_nulls:
        return out.select(*cols, F.col("n_missing").cast("long").alias("n_null"))
    return out.select(*cols)
