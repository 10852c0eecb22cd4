"""Inputs shared by the jobs: raw tables and their cleaned forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.current import current_claims, distinct_encounters
from tierwise.sources.tables import load

# Anchor month of the tiering run the jobs reproduce.
ANCHOR = dt.date(2021, 3, 1)

# Class labels of the three tiers, by tier number.
TIER_LABELS = {1: "alto_risco", 2: "medio_risco", 3: "baixo_risco"}
CLASSES = ["alto_risco", "medio_risco", "baixo_risco"]


def tier_label(target_col) -> F.Column:
    """Tier number (1, 2, 3) to its class label."""
    c = F.col(target_col) if isinstance(target_col, str) else target_col
    expr = F.when(c == 1, TIER_LABELS[1]).when(c == 2, TIER_LABELS[2]).when(c == 3, TIER_LABELS[3])
    return expr


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "claim_items")


def current_claim_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claim items (latest version of every item), all columns."""
    return current_claims(claims(spark, data_dir))


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters, one row per encounter_id."""
    return distinct_encounters(load(spark, data_dir, "encounters"))


def enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "enrollment")


def member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "member_scores")
