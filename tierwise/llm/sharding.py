"""Cutting documents into shards along a Hilbert curve.

Several metadata columns are cut into levels of about equally many rows.  A row's levels are a cell of a grid,
and the Hilbert curve visits the cells so that neighbours on the curve are neighbours in
every dimension.  Rows sorted along the curve and cut into runs give shards with narrow
ranges in all columns at once, which lets readers skip files by any of them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.operators.ranked import asc, running_rank, with_bucket
from tierwise.session import stage

BITS = 4


def hilbert_index(cell: Sequence[int], bits: int) -> int:
    """Place of a grid cell on the Hilbert curve: undo the turns of each level, then read the bits."""
    x = list(cell)
    level = 1 << (bits - 1)
    while level > 1:
        for i in range(len(x)):
            if x[i] & level:
                x[0] ^= level - 1
            else:
                swap = (x[0] ^ x[i]) & (level - 1)
                x[0] ^= swap
                x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = 0
    for bit in range(1, bits):
        if x[-1] >> bit & 1:
            turn ^= (1 << bit) - 1
    return sum(((v ^ turn) >> bit & 1) << (bit * len(x) + len(x) - 1 - i)
               for i, v in enumerate(x) for bit in range(bits))


def curve_place(levels: Sequence[Column], bits: int = BITS) -> Column:
    """The Hilbert index of the cell with the given levels, looked up in one constant table."""
    n = len(levels)
    mask = (1 << bits) - 1
    table = [hilbert_index([cell >> (bits * i) & mask for i in range(n)], bits) for cell in range(1 << bits * n)]
    cell = sum((level * F.lit(1 << bits * i) for i, level in enumerate(levels)), F.lit(0))
    return F.element_at(F.from_json(F.lit(json.dumps(table)), "array<int>"), (cell + 1).cast("int"))


def level_cuts(table: DataFrame, column: str, levels: int) -> list:
    """Smallest value of each level when the column's rows are cut into ``levels`` equal runs.

    Equal values share a level.  All rows count; the driver sees at most ``levels`` values.
    """
    counts = stage(table.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")), "levels")
    ranked = running_rank(counts, [asc(column)], value="_n", running="_run", group_total="_total")
    level = F.floor((F.col("_run") - F.col("_n")) * levels / F.col("_total"))
    rows = ranked.groupBy(level.alias("_level")).agg(F.min(column).alias("_first")).orderBy("_level").collect()
    return [r._first for r in rows]


def _curve_keys(documents: DataFrame, dimensions: Sequence[str], ties: Sequence[Column]) -> dict[str, Column]:
    levels = []
    for column in dimensions:
        cuts = level_cuts(documents, column, 1 << BITS)
        above = sum(((F.col(column) >= F.lit(c)).cast("int") for c in cuts[1:]), F.lit(0))
        levels.append(F.coalesce(above, F.lit(0)))
    return {"_curve": curve_place(levels), **{f"_tie{i}": tie for i, tie in enumerate(ties)}}


def with_shared_place(documents: DataFrame, group: str, dimensions: Sequence[str]) -> DataFrame:
    """``documents`` where all rows of one ``group`` have the ``dimensions`` of its least row, so that they share a cell.

    Only groups whose rows differ are joined back, and each is one row there."""
    least = F.min(F.struct(*dimensions))
    mixed = documents.groupBy(F.col(group).alias("_group")).agg(least.alias("_least"), F.max(F.struct(*dimensions)).alias("_most"))
    joined = documents.join(mixed.filter("NOT _least <=> _most").drop("_most"), F.col(group) == F.col("_group"), "left")
    return joined.select(*[F.when(F.col("_group").isNull(), F.col(c)).otherwise(F.col("_least")[c]).alias(c) if c in dimensions else F.col(c)
                           for c in documents.columns])


def shard_by_curve(documents: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[Column]) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot`` (its place in the shard, gapless from 0).

    Shard sizes differ by one row at most.  Within a cell rows are sorted by ``ties``, whole numbers that
    should tell rows apart and keep equal texts together; rows equal in them may swap
    places.  Nulls in a dimension stand before all values.  The two columns replace
    documents' columns of these names; an empty table stays empty.  Meant for tables of
    small rows; see :func:`shard_documents` for whole texts.
    """
    documents = documents.drop("shard", "slot")
    keys = _curve_keys(documents, dimensions, ties)
    ranked = running_rank(documents.withColumns(keys), [asc(k) for k in keys], position="_at", running=None,
                          group_rows="_rows")
    place = F.col("_at") - 1
    return (ranked.withColumn("shard", F.floor(place * shards / F.col("_rows")).cast("int"))
            .withColumn("slot", (place - F.ceil(F.col("shard") * F.col("_rows") / shards)).cast("long"))
            .select(*documents.columns, "shard", "slot"))


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Documents cut by source, language and length, with ``shard`` and ``slot``.

    The shards' first keys are found on a table of keys alone; texts move once, to their shard.  Repeated rows stay
    in one shard, so sizes differ by their number at most.
    """
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    # The documents' own columns travel in one, so that none can clash with a name used here.
    sized = documents.select(F.struct(*kept).alias("_row"), "source", "lang", F.octet_length("text").alias("_bytes"),
                             F.xxhash64("text").alias("_text"), F.xxhash64("doc_id", "source", "lang").alias("_id"))
    small = stage(sized.drop("_row"), "shard-keys")
    keys = _curve_keys(small, ["source", "lang", "_bytes"], [F.col("_text"), F.col("_id")])
    firsts = shard_by_curve(small.withColumns(keys), ["source", "lang", "_bytes"], shards, [F.col("_text"), F.col("_id")])
    cuts = firsts.filter("slot = 0 and shard > 0").orderBy("shard").select(F.struct(*keys).alias("key"))
    keyed = with_bucket(sized.withColumns(keys), "shard", [r.key for r in cuts.collect()], cuts.schema["key"].dataType,
                        F.struct(*keys))
    place = F.row_number().over(Window.partitionBy("shard").orderBy(*keys)) - 1
    return keyed.withColumn("slot", place.cast("long")).select("_row.*", "shard", "slot")
