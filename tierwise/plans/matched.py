"""The care-model study's effect on spend, against members of equal risk outside the study.

Spend around a study start rises and falls for reasons of its own: members enter the study when they are ill.  So each study
member is compared with all members who had the same risk tier in the month before and never took part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.periods import months_between
from tierwise.plans.common import current_claim_items
from tierwise.plans.risk import HISTORY_FIRST, HISTORY_LAST, tier_history
from tierwise.plans.scorehistory import TIER_HISTORY_CTE
from tierwise.plans.spending import AFTER, BEFORE, STUDY_DAYS, around_start, daily_spend, member_key, spent, study_members
from tierwise.session import stage
from tierwise.sources.tables import load


def study_matched_effect(study: DataFrame, current: DataFrame, tiers: DataFrame) -> DataFrame:
    """Change in spend after the study start, of study members and of their controls, per study group.

    Controls with the same tier and start day share one mean, so their spend is summed by tier and day before it meets
    the study members; no member is ever paired with another.  ``tiers`` has columns anchor, member_code and target.
    """
    cell = ["start_month", "tier"]
    days = stage(daily_spend(current), "daily-spend")
    tiered = (tiers.groupBy(F.add_months("anchor", 1).alias("start_month"), member_key().alias("member"))
              .agg(F.min("target").alias("tier")))
    members = study_members(study).withColumn("start_month", F.trunc("start", "month"))
    members = stage(members.join(tiered, ["start_month", "member"], "left"), "study-members")

    taking_part = study.select(member_key().alias("member")).distinct()
    controls = stage(tiered.join(members.select(*cell).distinct(), cell, "left_semi")
                     .join(taking_part, "member", "left_anti"), "study-controls")
    # A day's spend counts for every month in which a study start lies near enough.
    near = F.sequence(F.trunc(F.date_sub("service_date", STUDY_DAYS - 1), "month"),
                      F.trunc(F.date_add("service_date", STUDY_DAYS), "month"), F.expr("INTERVAL 1 MONTH"))
    spend = (days.withColumn("start_month", F.explode(near)).join(controls, ["start_month", "member"])
             .groupBy(*cell, "service_date").agg(F.sum("spend").alias("spend")))
    change = (spent(F.expr(AFTER)) - spent(F.expr(BEFORE))).alias("change")
    sums = (around_start(members.select("start", *cell).distinct().join(spend, cell))
            .groupBy("start", *cell).agg(change.alias("control_sum")))
    sizes = controls.groupBy(*cell).agg(F.count(F.lit(1)).alias("controls"))

    own = around_start(members.select("member", "start").join(days, "member")).groupBy("member").agg(change)
    matched = F.col("controls").isNotNull()
    compared = members.join(own, "member", "left").join(sizes, cell, "left").join(sums, ["start", *cell], "left")
    return compared.groupBy("study_group").agg(
        F.count_if(matched).alias("matched"), F.count_if(~matched).alias("unmatched"),
        F.avg(F.when(matched, F.coalesce("change", F.lit(0.0)))).alias("mean_change"),
        F.avg(F.when(matched, F.coalesce("control_sum", F.lit(0.0)) / F.col("controls"))).alias("control_change"),
    ).withColumn("effect", F.col("mean_change") - F.col("control_change"))


def study_matched_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_claim_items(spark, data_dir)
    tiers = stage(tier_history(current, months_between(HISTORY_FIRST, HISTORY_LAST)), "tier-history")
    return study_matched_effect(load(spark, data_dir, "study_encounters"), current, tiers)


# Reference SQL of the job above: every study member next to each of their controls.

STUDY_MATCHED_EFFECT_SQL = f"""
WITH {TIER_HISTORY_CTE},
study AS (SELECT upper(trim(member_code, ' ')) AS member, service_date, study_group FROM study_encounters WHERE member_code IS NOT NULL),
starts AS (SELECT member, min(service_date) AS start FROM study WHERE service_date IS NOT NULL GROUP BY member),
members AS (SELECT s.member, start, min(study_group) AS study_group
            FROM starts s JOIN study t ON s.member = t.member AND service_date = start GROUP BY ALL),
tiered AS (SELECT anchor, upper(trim(member_code, ' ')) AS member, min(target) AS tier FROM tiers GROUP BY ALL),
days AS (SELECT upper(trim(member_code, ' ')) AS member, service_date, sum(paid) AS paid FROM cur
         WHERE service_date IS NOT NULL GROUP BY ALL),
placed AS (SELECT m.*, tier, date_trunc('month', start) - INTERVAL 1 MONTH AS anchor
           FROM members m LEFT JOIN tiered t ON t.member = m.member AND anchor = date_trunc('month', start) - INTERVAL 1 MONTH),
pairs AS (
  SELECT p.member, c.member AS control, start FROM placed p JOIN tiered c ON c.anchor = p.anchor AND c.tier = p.tier
  WHERE c.member NOT IN (SELECT member FROM study)
),
changes AS (
  SELECT w.member, start, coalesce(sum(CASE WHEN service_date >= start THEN paid ELSE -paid END), 0)::DOUBLE AS change
  FROM (SELECT DISTINCT control AS member, start FROM pairs UNION SELECT member, start FROM members) w
  LEFT JOIN days d ON d.member = w.member AND service_date BETWEEN start - 30 AND start + 29 GROUP BY ALL
),
controls AS (SELECT p.member, avg(change) AS control_change
             FROM pairs p JOIN changes c ON c.member = control AND c.start = p.start GROUP BY ALL)
SELECT study_group, count(control_change) AS matched, count(*) - count(control_change) AS unmatched,
  avg(change) FILTER (WHERE control_change IS NOT NULL) AS mean_change, avg(control_change) AS control_change,
  avg(change - control_change) AS effect
FROM members m JOIN changes c ON c.member = m.member AND c.start = m.start LEFT JOIN controls k ON k.member = m.member
GROUP BY study_group
"""
