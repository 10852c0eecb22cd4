"""Profiles of the modelling tables: column summaries, the medium cohort's age
and tenure before imputation, and the age distribution per tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.functions.columns import matching
from tierwise.operators.stats import profile, six_numbers
from tierwise.plans import features as feat
from tierwise.plans.features import FEATURE_COLUMNS, TierSpec, blended_for, feature_base

# Width of the age bins of the age distribution.
AGE_BIN = 5


def numeric_feature_columns(df: DataFrame) -> list[str]:
    """The numeric columns of a feature table: spend and count blocks, age, tenure."""
    return matching(df.columns, pattern="^d[016]_|^qtd_idade$|^tempo_sas$")


def column_profile(base: DataFrame) -> DataFrame:
    return profile(base, numeric_feature_columns(base))


def age_density(base: DataFrame) -> DataFrame:
    """Share of each tier's rows (with a known age) per five-year age bin."""
    rows = base.filter(F.col("qtd_idade").isNotNull())
    binned = rows.groupBy("target", (F.lit(float(AGE_BIN)) * F.floor(F.col("qtd_idade") / AGE_BIN)).cast("double")
                          .alias("bin_start")).agg(F.count(F.lit(1)).alias("n"))
    return binned.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("target")))


# The medium cohort before imputation: same members and rows, age and tenure left NULL.
MID_UNIMPUTED = TierSpec(2, "medio_risco", None, None, False)


def column_profile_blended_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(blended_for(spark, data_dir))


def age_tenure_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features, register = feat._features(spark, data_dir)
    base = feature_base(features, register, MID_UNIMPUTED)
    return six_numbers(base, ["qtd_idade", "tempo_sas"])


def age_density_by_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_density(blended_for(spark, data_dir))


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests to check the jobs above
# --------------------------------------------------------------------------

def _profile_sql() -> str:
    numeric = [c for c in FEATURE_COLUMNS if c.startswith(("d0_", "d1_", "d6_")) or c in ("qtd_idade", "tempo_sas")]
    parts = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS v FROM blended" for c in numeric)
    return feat._blended_sql(f"""
, long AS ({parts})
SELECT "column", count(*) FILTER (WHERE v IS NULL) AS n_missing, count(v) / count(*) AS complete_rate,
  avg(v) AS mean, stddev_samp(v) AS sd, quantile_cont(v, 0.0) AS p0, quantile_cont(v, 0.25) AS p25,
  quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 1.0) AS p100
FROM long GROUP BY "column"
""")


COLUMN_PROFILE_BLENDED_SQL = _profile_sql()

AGE_DENSITY_BY_TIER_SQL = feat._blended_sql("""
SELECT target, 5 * floor(qtd_idade / 5)::DOUBLE AS bin_start, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY target) AS share
FROM blended WHERE qtd_idade IS NOT NULL GROUP BY target, bin_start
""")

AGE_TENURE_SUMMARY_SQL = feat._FEATURE_CTES + """,
mid AS (
  SELECT TRY_CAST(trim(age) AS DOUBLE) AS qtd_idade,
    datediff('day', valid_from, DATE '2021-03-01')::DOUBLE AS tempo_sas
  FROM feat f LEFT JOIN rv ON f.member_code = rv.member_code
  WHERE f.target = 2 AND f.has_any
),
long AS (SELECT 'qtd_idade' AS "column", qtd_idade AS v FROM mid UNION ALL SELECT 'tempo_sas', tempo_sas FROM mid)
SELECT "column", min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
  quantile_cont(v, 0.75) AS q3, max(v) AS max, count(*) FILTER (WHERE v IS NULL) AS n_null
FROM long GROUP BY "column"
"""
