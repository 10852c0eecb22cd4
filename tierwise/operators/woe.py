"""Weight-of-evidence (WOE) binning for a binary label.

For a variable cut into bins, with P events and N non-events overall::

    woe(bin)    = ln((pos / P) / (neg / N))      (a zero count read as 0.99)
    bin_iv      = (pos / P - neg / N) * woe
    total_iv    = sum of bin_iv over the variable's bins

Bins are left-closed: with cuts c1 < c2 < ... bin 1 is (-inf, c1), bin 2 is
[c1, c2), ..., the last is [ck, +inf).

Counting runs as one aggregation over all variables at once (the table is
unpivoted to (variable, bin) rows; the map side pre-aggregates).  Fitting
cuts uses one ``approxQuantile`` pass for fine candidate cuts and then finds the best
cutting on the driver from the per-fine-bin counts, which are at
most (variables x candidates) rows whatever the data size.  Applying a WOE
table is a CASE expression per variable: no join, no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ZERO_COUNT = 0.99


def bin_index(column: str, cuts: Sequence[float]) -> F.Column:
    """1-based left-closed bin number of ``column`` for sorted ``cuts``."""
    c = F.col(column).cast("double")
    expr = F.lit(1)
    for i, cut in enumerate(cuts):
        expr = F.when(c >= F.lit(float(cut)), i + 2).otherwise(expr)
    return F.when(c.isNull(), F.lit(None)).otherwise(expr)


def bin_counts(df: DataFrame, label: str, cuts: dict[str, Sequence[float]]) -> DataFrame:
    """(variable, bin, count, pos, neg) for every bin present in the data."""
    long = df.select(F.col(label).cast("int").alias("_y"),
                     *[bin_index(v, c).alias(v) for v, c in cuts.items()])
    long = long.unpivot("_y", list(cuts), "variable", "bin").filter(F.col("bin").isNotNull())
    return long.groupBy("variable", "bin").agg(
        F.count(F.lit(1)).alias("count"),
        F.count(F.when(F.col("_y") == 1, True)).alias("pos"),
        F.count(F.when(F.col("_y") == 0, True)).alias("neg"))


def woe_table(df: DataFrame, label: str, cuts: dict[str, Sequence[float]]) -> DataFrame:
    """WOE table: one row per (variable, bin) for every bin, empty ones included.

    Columns: variable, bin, lower, upper (NULL for infinite), count, pos, neg,
    woe, bin_iv, total_iv.
    """
    spark = df.sparkSession
    totals = df.agg(F.count(F.when(F.col(label) == 1, True)).alias("P"),
                    F.count(F.when(F.col(label) == 0, True)).alias("N"))
    grid_rows = []
    for v, cs in cuts.items():
        bounds = [None, *[float(c) for c in cs], None]
        for b in range(1, len(bounds)):
            grid_rows.append((v, b, bounds[b - 1], bounds[b]))
    grid = spark.createDataFrame(grid_rows, "variable string, bin int, lower double, upper double")
    counts = bin_counts(df, label, cuts)
    t = grid.join(counts, ["variable", "bin"], "left").withColumns({
        c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("count", "pos", "neg")})
    t = t.withColumn("_k", F.lit(1)).join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k").drop("_k")
    pos = F.when(F.col("pos") == 0, F.lit(ZERO_COUNT)).otherwise(F.col("pos").cast("double"))
    neg = F.when(F.col("neg") == 0, F.lit(ZERO_COUNT)).otherwise(F.col("neg").cast("double"))
    share_pos = pos / F.col("P").cast("double")
    share_neg = neg / F.col("N").cast("double")
    t = t.withColumn("woe", F.log(share_pos / share_neg))
    t = t.withColumn("bin_iv", (share_pos - share_neg) * F.col("woe"))
    t = t.withColumn("total_iv", F.sum("bin_iv").over(Window.partitionBy("variable")))
    return t.select("variable", "bin", "lower", "upper", "count", "pos", "neg", "woe", "bin_iv", "total_iv")


def apply_woe(df: DataFrame, table_rows: Sequence, cuts: dict[str, Sequence[float]],
              suffix: str = "_woe", drop: bool = False) -> DataFrame:
    """Add ``<variable>_woe`` = WOE of the row's bin (``table_rows`` are the
    collected rows of :func:`woe_table`, a few per variable)."""
    by_var: dict[str, dict[int, float]] = {}
    for r in table_rows:
        by_var.setdefault(r["variable"], {})[int(r["bin"])] = float(r["woe"])
    cols = {}
    for v, cs in cuts.items():
        b = bin_index(v, cs)
        expr = None
        for bin_no, w in sorted(by_var[v].items()):
            expr = F.when(b == bin_no, F.lit(w)) if expr is None else expr.when(b == bin_no, F.lit(w))
        cols[f"{v}{suffix}"] = expr
    out = df.withColumns(cols)
    return out.drop(*cuts) if drop else out


def bin_value(pos: int, neg: int, P: int, N: int) -> float:
    """What a bin adds to the information value."""
    sp, sn = (pos or ZERO_COUNT) / P, (neg or ZERO_COUNT) / N
    return (sp - sn) * math.log(sp / sn)


def best_bins(cells: Sequence[tuple[int, int]], max_bins: int = 8, min_share: float = 0.05) -> list[tuple[float, list[int]]]:
    """For each number of bins from 1 up to ``max_bins``, the greatest information value and where its later bins begin.

    ``cells`` holds (pos, neg) of neighbouring fine bins; a bin is a run of cells with at least ``min_share`` of the rows.
    The best cutting of the first cells into k bins is the best cutting of fewer cells into k - 1 bins and one bin more, so all
    cuttings are covered without trying each.  Numbers of bins that cannot be had are left out.
    """
    before = [(0, 0)]
    for pos, neg in cells:
        before.append((before[-1][0] + pos, before[-1][1] + neg))
    P, N = before[-1]
    if not P or not N:
        return []
    least = min_share * (P + N)
    value = {(i, j): bin_value(before[j][0] - before[i][0], before[j][1] - before[i][1], P, N)
             for j in range(1, len(before)) for i in range(j) if sum(before[j]) - sum(before[i]) >= least}
    found, best = [], {0: (0.0, [])}
    for _ in range(max_bins):
        longer = {}
        for (i, j), own in value.items():
            if i in best and (j not in longer or best[i][0] + own > longer[j][0]):
                longer[j] = (best[i][0] + own, [*best[i][1], i])
        best = longer
        if len(cells) in best:
            total, begins = best[len(cells)]
            found.append((total, begins[1:]))
    return found


def fit_cuts(df: DataFrame, label: str, variables: Sequence[str], max_bins: int = 8,
             min_share: float = 0.05, min_gain: float = 0.1, candidates: int = 20,
             relative_error: float = 1e-4) -> dict[str, list[float]]:
    """Choose the cuts of each variable that give the greatest information value for their number.

    Candidates are the fine quantile cuts of each variable (``candidates``
    equal-share cuts from one ``approxQuantile`` call over all variables).
    Another bin is added as long as the best cutting with it has an information value
    greater by ``min_gain`` (relative); there are at most ``max_bins``, each with ``min_share`` of the rows.
    """
    probs = [i / candidates for i in range(1, candidates)]
    quantiles = df.approxQuantile([v for v in variables], probs, relative_error)
    fine = {v: sorted(set(float(q) for q in qs if q is not None)) for v, qs in zip(variables, quantiles)}
    counts = bin_counts(df, label, {v: fine[v] for v in variables}).collect()
    result: dict[str, list[float]] = {}
    for v in variables:
        per_bin = {int(r["bin"]): (int(r["pos"]), int(r["neg"])) for r in counts if r["variable"] == v}
        chosen = (0.0, [])
        for i, option in enumerate(best_bins([per_bin.get(b, (0, 0)) for b in range(1, len(fine[v]) + 2)], max_bins, min_share)):
            if i and option[0] < chosen[0] * (1 + min_gain):
                break
            chosen = option
        result[v] = [fine[v][begin - 1] for begin in chosen[1]]
    return result
