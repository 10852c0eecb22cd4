"""Latest-version selection for tables that receive corrections and re-sends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows that tie on (key, version) must be copies of each other, so which one
    is kept does not matter.  Written as ``row_number() = 1`` over a window so
    that Spark plans a partial per-partition top-1 before the shuffle
    (``WindowGroupLimit``): re-sent copies and superseded versions are dropped
    on the map side, and the shuffle on ``key`` carries one row per key and
    input partition at most.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def current_claims(claims: DataFrame) -> DataFrame:
    """Current claim items: per item_id the latest loaded row."""
    return latest_version(claims, "item_id", "loaded_at")


def distinct_encounters(encounters: DataFrame) -> DataFrame:
    """One row per encounter_id (repeats of an encounter are copies).

    The service date is a grouping column too, so that Spark can move a filter on it down to the scan."""
    return encounters.dropDuplicates(["encounter_id", "service_date"])
