"""Whole-table positions and running sums without a single-task window.

``sum(v) OVER (ORDER BY k ROWS UNBOUNDED PRECEDING)`` over a whole table makes
Spark move every row into one partition, so one task sorts and scans the whole
table.  This module computes the same numbers in parallel:

1. Every row gets a *bucket*: a pure function of its sort key that is
   monotone in the key (bucket ``i`` holds keys between two boundary keys).
   Boundaries come from a small sample of the keys, taken once on the
   driver; for hash-ordered keys the caller supplies a bucket column directly.
   Because the bucket is computed from the row alone, a re-run task puts a row
   in the same bucket again.
2. A window partitioned by (group, bucket) and ordered by the key gives the
   in-bucket position and running sum.  This is the only shuffle of the rows.
3. Per (group, bucket) row counts and sums (one small aggregate over the
   input, one row per bucket) are prefix-summed over buckets and joined back on
   (group, bucket).  The join keys equal the window's partitioning, so only the
   small offsets side is exchanged.

Every table takes this path; a small one simply has one bucket.  The number of
buckets follows the row count, so the work of one task stays the same however
large the table is.  The input is read once for the counts, once for the
totals and once for the window, so stage it first when it is costly to compute.

The sort key always ends in columns that make it unique (member code, id), so
large tie groups (for example many members with zero spend) still spread over
buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BUCKET_CONF = "tierwise.rank.rowsPerBucket"
# A task sorts a bucket with all its columns, close to 1 KB a row.
DEFAULT_ROWS_PER_BUCKET = 100_000
SAMPLES_PER_BUCKET = 32


@dataclass(frozen=True)
class Order:
    """One sort column; descending order is allowed for numeric columns."""

    column: str
    descending: bool = False


def asc(column: str) -> Order:
    return Order(column, False)


def desc(column: str) -> Order:
    return Order(column, True)


def _key_columns(order: Sequence[Order], partition_by: Sequence[str]) -> dict[str, Column]:
    """Key columns compared ascending: groups first, then the order columns
    (descending numeric columns negated)."""
    keys: dict[str, Column] = {}
    for i, c in enumerate(partition_by):
        keys[f"_kp{i}"] = F.col(c)
    for i, o in enumerate(order):
        c = F.col(o.column)
        keys[f"_ko{i}"] = -c if o.descending else c
    return keys


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def sample_bounds(df: DataFrame, order: Sequence[Order], partition_by: Sequence[str] = (), *,
                  rows: int | None = None, rows_per_bucket: int | None = None,
                  seed: int = 17) -> tuple[list, T.StructType]:
    """Bucket boundaries for ``df`` sorted by (partition_by, order).

    There is one bucket for every ``rows_per_bucket`` rows, so the list of
    boundaries is empty for a small table.  The driver sees 32 sampled keys
    per bucket.
    """
    rpb = rows_per_bucket or _conf_int(df, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET)
    keys = _key_columns(order, partition_by)
    keyed = df.select(F.struct(*[c.alias(name) for name, c in keys.items()]).alias("k"))
    schema = keyed.schema["k"].dataType
    n = df.count() if rows is None else rows
    buckets = max(1, math.ceil(n / max(rpb, 1)))
    if buckets == 1:
        return [], schema
    fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / n)
    values = [r.k for r in keyed.sample(False, fraction, seed).orderBy("k").collect()]
    bounds: list = []
    for i in range(1, buckets):
        if values:
            b = values[(i * len(values)) // buckets]
            if not bounds or tuple(b) != tuple(bounds[-1]):
                bounds.append(b)
    return bounds, schema


def with_bucket(df: DataFrame, name: str, bounds: Sequence, schema: T.StructType, key: Column) -> DataFrame:
    """Add the number of boundaries <= ``key``, found by binary search over a literal array.

    Each step of the search is a column of its own, so that Spark compiles it; as one higher-order function it
    is interpreted for every row."""
    out = df.withColumn(name, F.lit(0))
    if not bounds:
        return out
    array = F.array(*[F.struct(*[F.lit(b[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
                      for b in bounds])
    for level in reversed(range(len(bounds).bit_length())):
        candidate = F.col(name) + F.lit(1 << level)
        # Past the last boundary there is nothing to compare, and the search stays where it is.
        out = out.withColumn(name, F.when(F.try_element_at(array, candidate) <= key, candidate).otherwise(F.col(name)))
    return out


def running_rank(df: DataFrame, order: Sequence[Order], *, value: str | Sequence[str] | None = None,
                 partition_by: Sequence[str] = (), bucket: Column | None = None,
                 bounds: tuple[list, T.StructType] | None = None,
                 position: str = "position", running: str | Sequence[str] | None = "running",
                 group_rows: str | None = None, group_total: str | Sequence[str] | None = None,
                 rows_per_bucket: int | None = None, totals_from: DataFrame | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (within ``partition_by``)
    and, for each column in ``value``, the running sum up to and including the
    row (named by ``running``; a list when ``value`` is a list).

    ``order`` must be a total order (end it in a unique column) and contain no
    NULLs, a descending column no NaN either; ``partition_by`` columns must not be NULL.  Bucketing: pass
    ``bucket`` (a column monotone in the order within each group, for example
    the top bits of a hash the rows are ordered by), or ``bounds`` from
    :func:`sample_bounds`; by default boundaries are sampled from ``df``.
    ``group_rows`` / ``group_total`` name optional columns with the group's row
    count and value totals.  ``totals_from`` may be a cheaper table with the same
    rows (the staged input of a chain of rankings) to sum the buckets from.
    """
    partition_by = list(partition_by)
    values = [] if value is None else ([value] if isinstance(value, str) else list(value))
    runs = [] if running is None else ([running] if isinstance(running, str) else list(running))
    totals_out = [] if group_total is None else ([group_total] if isinstance(group_total, str) else list(group_total))
    keys = _key_columns(order, partition_by)
    if bucket is None and bounds is None:
        bounds = sample_bounds(df, order, partition_by, rows_per_bucket=rows_per_bucket)

    def placed(rows: DataFrame) -> DataFrame:
        if bucket is not None:
            return rows.withColumn("_bucket", bucket.cast("int"))
        return with_bucket(rows.withColumns(keys), "_bucket", *bounds, F.struct(*map(F.col, keys))).drop(*keys)

    keyed = placed(df)
    part = [*partition_by, "_bucket"]
    # Sorted by the columns themselves, so that the keys are not shuffled next to them.
    w = Window.partitionBy(*part).orderBy(*[F.desc(o.column) if o.descending else F.asc(o.column) for o in order])
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = keyed.withColumn("_lpos", F.row_number().over(w))
    windowed = windowed.withColumns({f"_lrun{i}": F.sum(v).over(frame) for i, v in enumerate(values)})
    # Summed per task before the shuffle, so the totals never move the rows.
    aggs = [F.count(F.lit(1)).alias("_brows")] + [F.sum(v).alias(f"_bsum{i}") for i, v in enumerate(values)]
    source = keyed if totals_from is None else placed(totals_from)
    totals = source.groupBy(*part).agg(*aggs)

    before = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*partition_by)
    offset_cols = [F.coalesce(F.sum("_brows").over(before), F.lit(0)).alias("_orows")]
    if group_rows:
        offset_cols.append(F.sum("_brows").over(whole).alias("_grows"))
    for i in range(len(values)):
        offset_cols.append(F.sum(f"_bsum{i}").over(before).alias(f"_osum{i}"))
        if i < len(totals_out):
            offset_cols.append(F.sum(f"_bsum{i}").over(whole).alias(f"_gsum{i}"))
    offsets = totals.select(*part, *offset_cols)

    out = windowed.join(offsets, on=part, how="inner")
    new_cols = {position: (F.col("_orows") + F.col("_lpos")).cast("long")}
    if group_rows:
        new_cols[group_rows] = F.col("_grows").cast("long")
    for i in range(len(values)):
        if i < len(runs):
            new_cols[runs[i]] = F.when(F.col(f"_osum{i}").isNull(), F.col(f"_lrun{i}")).otherwise(
                F.col(f"_osum{i}") + F.col(f"_lrun{i}"))
        if i < len(totals_out):
            new_cols[totals_out[i]] = F.col(f"_gsum{i}")
    out = out.withColumns(new_cols)
    temp = {"_bucket", "_lpos", "_brows", "_orows", "_grows"}
    for i in range(len(values)):
        temp |= {f"_lrun{i}", f"_bsum{i}", f"_osum{i}", f"_gsum{i}"}
    return out.drop(*[c for c in out.columns if c in temp])


def hash_bucket(hash_col: Column, bits: int = 12) -> Column:
    """Bucket for rows ordered by a signed 64-bit hash: its top ``bits`` bits.

    Monotone in the hash, so it can be passed as ``bucket`` to
    :func:`running_rank` when the order starts with ``hash_col``.
    """
    return F.shiftright(hash_col, 64 - bits)
