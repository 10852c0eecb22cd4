"""Profiles of paid amounts over any span of months, from summaries stored by month.

A month's summary holds exact counts, sums and extremes, a quantile sketch of the amounts and a distinct-count sketch of the members.
All of them merge, so the claims are read once and every span is answered from a few rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.periods import add_months, months_between
from tierwise.plans.common import current_claim_items
from tierwise.session import table_root
from tierwise.sources.sinks import publish

DATA_MONTHS = months_between(dt.date(2019, 10, 1), dt.date(2021, 6, 1))
# Ranks from the quantile sketch are within 0.4 % of the rows, distinct counts within about 2 %.
QUANTILE_SIZE = 800
DISTINCT_SIZE = 13
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def month_summaries(current: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """One row for each of ``months`` that has items."""
    day, amount = F.col("service_date"), F.col("paid").cast("double")
    items = current.filter((day >= F.lit(min(months))) & (day < F.lit(add_months(max(months), 1))))
    return items.groupBy(F.trunc("service_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("items"), F.count("paid").alias("priced"), F.sum("paid").alias("total"),
        F.sum(F.col("paid") * F.col("paid")).alias("squares"), F.min("paid").alias("least"), F.max("paid").alias("most"),
        F.kll_sketch_agg_double(amount, QUANTILE_SIZE).alias("amounts"),
        F.hll_sketch_agg("member_code", DISTINCT_SIZE).alias("members")).filter(F.col("month").isin(list(months)))


def span_profiles(summaries: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """A profile of every span of whole months within ``months``, those without items included."""
    spark = summaries.sparkSession
    spans = spark.createDataFrame([(a, b) for a in months for b in months if a <= b], "first_month date, last_month date")
    inside = spans.withColumn("month", F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))))
    merged = inside.join(summaries, "month", "left").groupBy("first_month", "last_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("items", "priced")], F.sum("total").cast("double").alias("total"),
        F.sum("squares").cast("double").alias("squares"), F.min("least").cast("double").alias("p0"),
        F.max("most").cast("double").alias("p100"), F.kll_merge_agg_double("amounts").alias("amounts"),
        F.hll_union_agg("members").alias("members"))
    n = F.col("priced")
    spread = F.greatest((F.col("squares") - F.col("total") * F.col("total") / n) / (n - 1), F.lit(0.0))
    return merged.select(
        "first_month", "last_month", "items", (F.col("items") - n).alias("missing"),
        F.when(n > 0, F.col("total") / n).alias("mean"), F.when(n > 1, F.sqrt(spread)).alias("sd"), "p0",
        *[F.when(n > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q))).alias(name) for name, q in QUARTILES.items()],
        "p100", F.coalesce(F.hll_sketch_estimate("members"), F.lit(0)).alias("members"))


def claims_span_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summaries and answer all spans from them."""
    summaries = publish(month_summaries(current_claim_items(spark, data_dir), DATA_MONTHS), f"{table_root(spark)}/claim_month_summaries")
    return span_profiles(summaries, DATA_MONTHS)
