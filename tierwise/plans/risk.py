"""Member risk tiering.

Members are ranked by their share of total spend in three periods around an
anchor month (see :mod:`tierwise.functions.periods`):

* per period, members are sorted by spend (largest first) and each gets the
  cumulative share of spend of everybody up to and including them;
* the three cumulative shares are blended ``0.6 d0 + 0.25 d1 + 0.15 d6``;
* the blend is cut into tiers: ``<= 0.75`` tier 1 (high risk, the members who
  make up most of the spend), ``<= 0.9`` tier 2, else tier 3.

Scale notes.  Spend is aggregated per (member, month) first, so the member
that holds a large share of all claim rows collapses to a handful of rows on
the map side.  Several anchors are tiered in one pass: the anchor is a group
column of every ranking.  Rankings use :func:`tierwise.operators.ranked.running_rank`,
which never moves the whole member table into one task.  The member-level
table is staged once (Parquet under the checkpoint folder) because three
rankings and their boundary samples read it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.functions.periods import Period, add_months, months_between, tiering_periods
from tierwise.operators.current import latest_version
from tierwise.operators.ranked import asc, desc, running_rank, sample_bounds
from tierwise.plans.common import ANCHOR, TIER_LABELS, claims, current_claim_items
from tierwise.session import stage, table_root
from tierwise.sources.sinks import publish

SPEND = "decimal(28,2)"
WEIGHTS = {"d0": 0.6, "d1": 0.25, "d6": 0.15}
CUTS = (0.75, 0.9)
EPSILON = Decimal("0.00001")
WHOLE = "decimal(21,0)"

# Sort order of each period's ranking: later periods break ties on the
# earlier periods' spend, then on the member code.
RERANK_ORDER = {
    "d0": [desc("d0_gasto"), asc("member_code")],
    "d1": [desc("d1_gasto"), desc("d0_gasto"), asc("member_code")],
    "d6": [desc("d6_gasto"), desc("d1_gasto"), desc("d0_gasto"), asc("member_code")],
}


# --------------------------------------------------------------------------
# spend per member and period
# --------------------------------------------------------------------------

def member_month_spend(current: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Spend per (member_code, month) of current items; NULL members dropped.

    ``month`` is the first day of the service month; spend is NULL when every
    item of the month has a NULL amount.
    """
    items = current.filter(F.col("member_code").isNotNull() & F.col("service_date").isNotNull())
    if start is not None:
        items = items.filter(F.col("service_date") >= F.lit(start))
    if end is not None:
        items = items.filter(F.col("service_date") < F.lit(end))
    return (items.groupBy("member_code", F.trunc("service_date", "month").alias("month"))
            .agg(F.sum("paid").alias("spend")))


def anchored_spend(current: DataFrame, anchors: Sequence[dt.date]) -> DataFrame:
    """Raw d0, d1 and d6 spend of every member for each anchor month.

    One row per (anchor, member_code) with an item in any of the anchor's
    periods; a period's spend is NULL when the member has no priced item in it.
    Items are first summed per member and month; each month is then spread to
    the (at most six) anchors whose d6 window holds it.  A member's months are brought
    together before that, so that they are shuffled once and not once for each anchor.
    """
    anchors = sorted(anchors)
    months = member_month_spend(current, add_months(anchors[0], -5), add_months(anchors[-1], 1))
    spread = (months.repartition("member_code").withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(5))))
              .withColumn("anchor", F.add_months("month", F.col("lag")))
              .filter(F.col("anchor").isin(list(anchors))))
    return (spread.groupBy("anchor", "member_code").agg(
        F.sum(F.when(F.col("lag") == 0, F.col("spend"))).cast(SPEND).alias("d0"),
        F.sum(F.when(F.col("lag") == 1, F.col("spend"))).cast(SPEND).alias("d1"),
        F.sum("spend").cast(SPEND).alias("d6"),
    ))


def period_spend(current: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Raw d0, d1, d6 spend per member for one anchor (no anchor column)."""
    return anchored_spend(current, [anchor]).drop("anchor")


def member_period_spend(current: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Long table (period, member_code, spend) of positive period spend."""
    wide = period_spend(current, anchor)
    long = wide.unpivot("member_code", ["d0", "d1", "d6"], "period", "spend")
    return long.filter(F.col("spend") > 0).select("period", "member_code", "spend")


# --------------------------------------------------------------------------
# rankings
# --------------------------------------------------------------------------

def cumulative_share(current: DataFrame, period: str, anchor: dt.date = ANCHOR,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Members with positive spend in ``period`` ranked by spend (largest first,
    ties by member code), with pct = spend / total and acumulado = running
    spend / total (exactly 1 for the last member)."""
    spend = stage(period_spend(current, anchor)
                  .filter(F.col(period) > 0)
                  .select("member_code", F.col(period).alias("spend")), f"spend-{period}")
    ranked = running_rank(spend, [desc("spend"), asc("member_code")], value="spend",
                          position="position", running="_run", group_total="_total",
                          rows_per_bucket=rows_per_bucket)
    total = F.col("_total").cast("double")
    return ranked.select(
        "member_code", "spend", "position",
        F.try_divide(F.col("spend").cast("double"), total).alias("pct"),
        F.try_divide(F.col("_run").cast("double"), total).alias("acumulado"),
    )


def spend_concentration(current: DataFrame, anchor: dt.date = ANCHOR,
                        levels: Sequence[float] = (0.5, 0.75, 0.9, 1.0),
                        rows_per_bucket: int | None = None) -> DataFrame:
    """For each period and level L, how many top members make up L of the spend."""
    wide = stage(period_spend(current, anchor), "spend-periods")
    long = wide.unpivot("member_code", ["d0", "d1", "d6"], "period", "spend").filter(F.col("spend") > 0)
    ranked = running_rank(long, [desc("spend"), asc("member_code")], value="spend",
                          partition_by=["period"], running="_run", group_rows="_n",
                          group_total="_total", rows_per_bucket=rows_per_bucket)
    level_cols = []
    for level in levels:
        reached = F.col("_run") >= F.col("_total") * F.lit(Decimal(str(level)))
        level_cols.append(F.struct(F.lit(float(level)).alias("level"),
                                   F.min(F.when(reached, F.col("position"))).alias("members_needed")))
    per_period = ranked.groupBy("period").agg(F.first("_n").alias("_n"), F.array(*level_cols).alias("_levels"))
    return (per_period.select("period", "_n", F.explode("_levels").alias("l"))
            .select("period", F.col("l.level").alias("level"), F.col("l.members_needed").alias("members_needed"),
                    (F.col("l.members_needed") / F.col("_n")).alias("member_share")))


def _zero_filled(spend: DataFrame) -> DataFrame:
    """Members with positive spend in some period; spend not positive -> 0."""
    positive = (F.col("d0") > 0) | (F.col("d1") > 0) | (F.col("d6") > 0)
    zero = F.lit(0).cast(SPEND)
    return spend.filter(positive).withColumns({
        f"{p}_gasto": F.when(F.col(p) > 0, F.col(p)).otherwise(zero).cast(SPEND) for p in ("d0", "d1", "d6")
    }).drop("d0", "d1", "d6")


def rerank(spend: DataFrame, group: Sequence[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Zero-filled spend re-ranked in each period, with positions and running sums.

    ``spend`` holds ``member_code``, raw ``d0``, ``d1``, ``d6`` and the
    ``group`` columns (for example the anchor).  Adds, per period p,
    ``p_gasto`` (zero-filled), ``p_pos``, ``p_pct`` and ``p_acumulado``:
    ``p_acumulado = (running spend + 0.00001 * position) / total``.
    """
    group = list(group)
    base = stage(_zero_filled(spend), "tier-base")
    rows = base.count()
    out = base
    # Only positions and sums go through the next ranking's shuffle; what follows from them is added at the end.
    for p, order in RERANK_ORDER.items():
        bounds = sample_bounds(base, order, group, rows=rows, rows_per_bucket=rows_per_bucket)
        out = running_rank(out, order, value=f"{p}_gasto", partition_by=group, bounds=bounds, position=f"{p}_pos",
                           running=f"_run_{p}", group_total=f"_total_{p}", totals_from=base)
    for p in RERANK_ORDER:
        total = F.col(f"_total_{p}").cast("double")
        numerator = F.col(f"_run_{p}").cast("decimal(38,5)") + F.col(f"{p}_pos") * F.lit(EPSILON)
        out = out.withColumns({
            f"{p}_pct": F.try_divide((F.col(f"{p}_gasto") + F.lit(EPSILON)).cast("double"), total),
            f"{p}_acumulado": F.try_divide(numerator.cast("double"), total),
            # The same share as two whole numbers.
            f"{p}_part": (numerator * 10_000_000).cast(WHOLE),
            f"{p}_whole": (F.col(f"_total_{p}") * 10_000_000).cast(WHOLE),
        }).drop(f"_run_{p}", f"_total_{p}")
    return out


def _within(cut: float) -> Column:
    """Whether the blended rank is at most ``cut``, by long division of the exact shares to 32 digits."""
    digits = F.lit(Decimal(10) ** 16).cast("decimal(17,0)")
    first = F.lit(-Decimal(str(cut)) * 100 * Decimal(10) ** 16).cast("decimal(38,0)")
    second = F.lit(Decimal(0)).cast("decimal(38,0)")
    for p, w in WEIGHTS.items():
        whole = F.col(f"{p}_whole")
        scaled = F.col(f"{p}_part") * digits
        rest = (scaled % whole).cast(WHOLE) * digits
        percent = F.lit(round(w * 100))
        first += ((scaled - scaled % whole) / whole).cast(WHOLE) * percent
        second += ((rest - rest % whole) / whole).cast(WHOLE) * percent
    return first.cast(WHOLE) * digits + second <= 0


def blend(ranked: DataFrame) -> DataFrame:
    """Blended rank and tier from the three cumulative shares.

    Ranks next to a cut are decided on exact numbers.  When nobody has spend in one of the
    periods its shares, and so the blended ranks, do not exist and every member is in the last tier.
    """
    rank_int = sum(F.lit(w) * F.col(f"{p}_acumulado") for p, w in WEIGHTS.items())
    low, high = CUTS

    def at_most(cut: float) -> Column:
        return F.when(F.abs(F.col("rank_int") - cut) < 1e-9, _within(cut)).otherwise(F.col("rank_int") <= cut)

    target = F.when(at_most(low), 1).when(at_most(high), 2).otherwise(3)
    return ranked.withColumn("rank_int", rank_int).withColumn("target", target.cast("int"))


TIER_COLUMNS = ["member_code", "d0_gasto", "d1_gasto", "d6_gasto",
                "d0_acumulado", "d1_acumulado", "d6_acumulado", "rank_int", "target"]


def risk_tiers(current: DataFrame, anchor: dt.date = ANCHOR, rows_per_bucket: int | None = None) -> DataFrame:
    """Tier table for one anchor month: one row per member with positive spend
    in any period."""
    return blend(rerank(period_spend(current, anchor), rows_per_bucket=rows_per_bucket)).select(*TIER_COLUMNS)


def tier_history(current: DataFrame, anchors: Sequence[dt.date], rows_per_bucket: int | None = None) -> DataFrame:
    """Tiers recomputed for every anchor in one pass (anchor as group column)."""
    ranked = rerank(anchored_spend(current, anchors), group=["anchor"], rows_per_bucket=rows_per_bucket)
    return blend(ranked).select("anchor", "member_code", "rank_int", "target")


def period_reranks(current: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Long table of the per-period re-rankings used before blending."""
    ranked = stage(rerank(period_spend(current, anchor)), "reranks")
    parts = [ranked.select(F.lit(p).alias("period"), "member_code", F.col(f"{p}_gasto").alias("spend"),
                           F.col(f"{p}_pos").alias("position"), F.col(f"{p}_pct").alias("pct"),
                           F.col(f"{p}_acumulado").alias("acumulado"))
             for p in ("d0", "d1", "d6")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def tier_profile(tiers: DataFrame) -> DataFrame:
    """Size, share of members and mean anchor-month spend of each tier."""
    per_tier = tiers.groupBy("target").agg(F.avg(F.col("d0_gasto").cast("double")).alias("mean_d0_gasto"),
                                           F.count(F.lit(1)).alias("qtd"))
    return per_tier.withColumn("qtd_benef", F.col("qtd") / F.sum("qtd").over(Window.partitionBy()))


def cohorts(tiers: DataFrame) -> DataFrame:
    """Member list with the tier's class label (tipo)."""
    tipo = (F.when(F.col("target") == 1, TIER_LABELS[1]).when(F.col("target") == 2, TIER_LABELS[2])
            .otherwise(TIER_LABELS[3]))
    return tiers.select("member_code", tipo.alias("tipo"))


def restatement(raw_claims: DataFrame, cutoff: dt.datetime, anchor: dt.date = ANCHOR) -> DataFrame:
    """Tier of every member with the loads known at ``cutoff`` and with all loads."""
    at_cutoff = latest_version(raw_claims.filter(F.col("loaded_at") < F.lit(cutoff)), "item_id")
    final = latest_version(raw_claims, "item_id")
    runs = (anchored_spend(at_cutoff, [anchor]).withColumn("run", F.lit("cutoff"))
            .unionByName(anchored_spend(final, [anchor]).withColumn("run", F.lit("final"))))
    tiers = blend(rerank(runs.drop("anchor"), group=["run"]))
    out = tiers.groupBy("member_code").agg(
        F.coalesce(F.max(F.when(F.col("run") == "cutoff", F.col("target"))), F.lit(0)).alias("tier_cutoff"),
        F.coalesce(F.max(F.when(F.col("run") == "final", F.col("target"))), F.lit(0)).alias("tier_final"))
    return out.withColumn("changed", F.col("tier_cutoff") != F.col("tier_final"))


def transitions(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Count of members per (anchor, from_tier, to_tier), month over month."""
    now = history.select("anchor", "member_code", F.col("target").alias("to_tier"), F.lit(None).cast("int").alias("from_tier"))
    before = history.select(F.add_months("anchor", 1).alias("anchor"), "member_code",
                            F.lit(None).cast("int").alias("to_tier"), F.col("target").alias("from_tier"))
    pairs = (now.unionByName(before)
             .filter((F.col("anchor") >= F.lit(first)) & (F.col("anchor") <= F.lit(last)))
             .groupBy("anchor", "member_code")
             .agg(F.coalesce(F.max("from_tier"), F.lit(0)).alias("from_tier"),
                  F.coalesce(F.max("to_tier"), F.lit(0)).alias("to_tier")))
    return pairs.groupBy("anchor", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("n"))


# --------------------------------------------------------------------------
# jobs: (spark, data_dir) -> DataFrame
# --------------------------------------------------------------------------

def member_period_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_period_spend(current_claim_items(spark, data_dir))


def cumulative_share_d0_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_share(current_claim_items(spark, data_dir), "d0")


def cumulative_share_d1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_share(current_claim_items(spark, data_dir), "d1")


def cumulative_share_d6_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_share(current_claim_items(spark, data_dir), "d6")


def spend_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_concentration(current_claim_items(spark, data_dir))


def period_reranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_reranks(current_claim_items(spark, data_dir))


def tiers_for(spark: SparkSession, data_dir: str, anchor: dt.date = ANCHOR) -> DataFrame:
    """Tier table of one anchor month, staged for reuse by later steps."""
    return stage(risk_tiers(current_claim_items(spark, data_dir), anchor), "risk-tiers")


def risk_tiers_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Tier the members and publish the tier table (replacing an earlier one)."""
    path = out or f"{table_root(spark)}/risk_tiers"
    return publish(risk_tiers(current_claim_items(spark, data_dir)), path)


def tier_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_profile(tiers_for(spark, data_dir))


def risk_cohorts_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish one cohort table per tier; returns the three cohorts together."""
    root = out or table_root(spark)
    members = cohorts(tiers_for(spark, data_dir))
    published = [publish(members.filter(F.col("tipo") == label), f"{root}/cohort_{label}")
                 for label in TIER_LABELS.values()]
    return published[0].unionByName(published[1]).unionByName(published[2])


# Cut-off of the scoring run: loads after it were not known when tiers were published.
SCORING_CUTOFF = dt.datetime(2021, 4, 15)
HISTORY_FIRST = dt.date(2020, 3, 1)
HISTORY_LAST = dt.date(2021, 6, 1)


def tier_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement(claims(spark, data_dir), SCORING_CUTOFF)


def tier_history_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    anchors = months_between(HISTORY_FIRST, HISTORY_LAST)
    return tier_history(current_claim_items(spark, data_dir), anchors)


def tier_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    anchors = months_between(HISTORY_FIRST, HISTORY_LAST)
    history = stage(tier_history(current_claim_items(spark, data_dir), anchors), "tier-history")
    return transitions(history, add_months(HISTORY_FIRST, 1), HISTORY_LAST)


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests to check the jobs above
# --------------------------------------------------------------------------

CURRENT_ITEMS_CTE = """
cur AS (
  SELECT * FROM claim_items
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1
),
ms AS (
  SELECT member_code,
    sum(CASE WHEN service_date >= DATE '2021-03-01' AND service_date < DATE '2021-04-01' THEN paid END) AS d0,
    sum(CASE WHEN service_date >= DATE '2021-02-01' AND service_date < DATE '2021-03-01' THEN paid END) AS d1,
    sum(CASE WHEN service_date >= DATE '2020-10-01' AND service_date < DATE '2021-04-01' THEN paid END) AS d6
  FROM cur WHERE member_code IS NOT NULL
  GROUP BY member_code
)"""

MEMBER_PERIOD_SPEND_SQL = f"""
WITH {CURRENT_ITEMS_CTE}
SELECT 'd0' AS period, member_code, d0 AS spend FROM ms WHERE d0 > 0
UNION ALL SELECT 'd1', member_code, d1 FROM ms WHERE d1 > 0
UNION ALL SELECT 'd6', member_code, d6 FROM ms WHERE d6 > 0
"""


def cumulative_share_sql(period: str) -> str:
    return f"""
WITH {CURRENT_ITEMS_CTE},
p AS (SELECT member_code, {period} AS spend FROM ms WHERE {period} > 0),
r AS (
  SELECT member_code, spend,
    row_number() OVER (ORDER BY spend DESC, member_code) AS position,
    sum(spend) OVER (ORDER BY spend DESC, member_code ROWS UNBOUNDED PRECEDING) AS run,
    sum(spend) OVER () AS total
  FROM p)
SELECT member_code, spend, position, spend::DOUBLE / total::DOUBLE AS pct,
       run::DOUBLE / total::DOUBLE AS acumulado
FROM r
"""


CUMULATIVE_SHARE_D0_SQL = cumulative_share_sql("d0")
CUMULATIVE_SHARE_D1_SQL = cumulative_share_sql("d1")
CUMULATIVE_SHARE_D6_SQL = cumulative_share_sql("d6")

RERANK_CTE = """
z AS (
  SELECT member_code,
    CASE WHEN d0 > 0 THEN d0 ELSE 0 END AS d0_gasto,
    CASE WHEN d1 > 0 THEN d1 ELSE 0 END AS d1_gasto,
    CASE WHEN d6 > 0 THEN d6 ELSE 0 END AS d6_gasto
  FROM ms WHERE d0 > 0 OR d1 > 0 OR d6 > 0
),
r AS (
  SELECT *,
    row_number() OVER o0 AS d0_pos, sum(d0_gasto) OVER (o0 ROWS UNBOUNDED PRECEDING) AS d0_run, sum(d0_gasto) OVER () AS d0_t,
    row_number() OVER o1 AS d1_pos, sum(d1_gasto) OVER (o1 ROWS UNBOUNDED PRECEDING) AS d1_run, sum(d1_gasto) OVER () AS d1_t,
    row_number() OVER o6 AS d6_pos, sum(d6_gasto) OVER (o6 ROWS UNBOUNDED PRECEDING) AS d6_run, sum(d6_gasto) OVER () AS d6_t
  FROM z
  WINDOW o0 AS (ORDER BY d0_gasto DESC, member_code),
         o1 AS (ORDER BY d1_gasto DESC, d0_gasto DESC, member_code),
         o6 AS (ORDER BY d6_gasto DESC, d1_gasto DESC, d0_gasto DESC, member_code)
),
a AS (
  SELECT *,
    (d0_run + 0.00001 * d0_pos)::DOUBLE / d0_t::DOUBLE AS d0_acumulado,
    (d1_run + 0.00001 * d1_pos)::DOUBLE / d1_t::DOUBLE AS d1_acumulado,
    (d6_run + 0.00001 * d6_pos)::DOUBLE / d6_t::DOUBLE AS d6_acumulado
  FROM r
),
t AS (
  SELECT *, 0.6 * d0_acumulado + 0.25 * d1_acumulado + 0.15 * d6_acumulado AS rank_int FROM a
),
tiers AS (
  SELECT member_code, d0_gasto, d1_gasto, d6_gasto, d0_acumulado, d1_acumulado, d6_acumulado, rank_int,
    CASE WHEN rank_int <= 0.75 THEN 1 WHEN rank_int <= 0.9 THEN 2 ELSE 3 END AS target
  FROM t
)"""

RISK_TIERS_SQL = f"""
WITH {CURRENT_ITEMS_CTE},
{RERANK_CTE}
SELECT * FROM tiers
"""

PERIOD_RERANKS_SQL = f"""
WITH {CURRENT_ITEMS_CTE},
{RERANK_CTE}
SELECT 'd0' AS period, member_code, d0_gasto AS spend, d0_pos AS position,
       (d0_gasto + 0.00001)::DOUBLE / d0_t::DOUBLE AS pct, d0_acumulado AS acumulado FROM a
UNION ALL
SELECT 'd1', member_code, d1_gasto, d1_pos, (d1_gasto + 0.00001)::DOUBLE / d1_t::DOUBLE, d1_acumulado FROM a
UNION ALL
SELECT 'd6', member_code, d6_gasto, d6_pos, (d6_gasto + 0.00001)::DOUBLE / d6_t::DOUBLE, d6_acumulado FROM a
"""

TIER_PROFILE_SQL = f"""
WITH {CURRENT_ITEMS_CTE},
{RERANK_CTE}
SELECT target, avg(d0_gasto::DOUBLE) AS mean_d0_gasto, count(*) AS qtd,
       count(*) / sum(count(*)) OVER () AS qtd_benef
FROM tiers GROUP BY target
"""

RISK_COHORTS_SQL = f"""
WITH {CURRENT_ITEMS_CTE},
{RERANK_CTE}
SELECT member_code, CASE target WHEN 1 THEN 'alto_risco' WHEN 2 THEN 'medio_risco' ELSE 'baixo_risco' END AS tipo
FROM tiers
"""

SPEND_CONCENTRATION_SQL = f"""
WITH {CURRENT_ITEMS_CTE},
long AS (
  SELECT 'd0' AS period, member_code, d0 AS spend FROM ms WHERE d0 > 0
  UNION ALL SELECT 'd1', member_code, d1 FROM ms WHERE d1 > 0
  UNION ALL SELECT 'd6', member_code, d6 FROM ms WHERE d6 > 0
),
r AS (
  SELECT period, member_code,
    row_number() OVER (PARTITION BY period ORDER BY spend DESC, member_code) AS position,
    sum(spend) OVER (PARTITION BY period ORDER BY spend DESC, member_code ROWS UNBOUNDED PRECEDING) AS run,
    sum(spend) OVER (PARTITION BY period) AS total,
    count(*) OVER (PARTITION BY period) AS n
  FROM long
),
levels AS (SELECT unnest([0.5, 0.75, 0.9, 1.0]) AS level)
SELECT period, level::DOUBLE AS level, min(position) AS members_needed,
       min(position) / any_value(n) AS member_share
FROM r JOIN levels ON run >= total * level
GROUP BY period, level
"""
