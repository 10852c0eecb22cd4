"""Claim spend by plan and by study group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.plans.common import current_claim_items, enrollment
from tierwise.sources.tables import load

STUDY_DAYS = 30


def plan_by_month(register: DataFrame, months: list) -> DataFrame:
    """(month, member_code, plan): the plan that each member has on the first day of each month.

    Of several valid rows the one that started last counts, then the one written last, then the smallest plan.
    """
    valid = F.filter(F.lit(months).cast("array<date>"), lambda m: (m >= F.col("valid_from")) & (m <= F.col("valid_to")))
    rows = register.withColumn("plan", F.trim("plan")).withColumn("month", F.explode(valid))
    latest = Window.partitionBy("month", "member_code").orderBy(
        F.desc("valid_from"), F.desc_nulls_last("updated_at"), F.asc_nulls_last("plan"))
    return (rows.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1")
            .select("month", "member_code", "plan"))


def plan_cost_monthly(current: DataFrame, register: DataFrame) -> DataFrame:
    """Members, claimants and spend per month and plan; spend without a member or plan has plan NULL.

    Items are summed per member before they meet the register, so a member with very many items is one row a month.
    """
    spend = (current.filter(F.col("service_date").isNotNull())
             .groupBy(F.trunc("service_date", "month").alias("month"), "member_code")
             .agg(F.sum("paid").alias("spend")).withColumn("claims", F.lit(True)))
    # One row for each calendar month.
    months = [r.month for r in spend.select("month").distinct().collect()]
    plans = plan_by_month(register, months).filter(F.col("plan").isNotNull())
    return (spend.join(plans, ["month", "member_code"], "full").groupBy("month", "plan").agg(
        F.when(F.col("plan").isNull(), 0).otherwise(F.count(F.lit(1))).cast("long").alias("members"),
        F.count(F.when(F.col("claims"), F.col("member_code"))).alias("claimants"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"))
        .withColumn("cost_per_member", F.try_divide(F.col("spend").cast("double"), F.col("members"))))


def member_key(column: str = "member_code") -> Column:
    """A member code as study tables are compared: without surrounding spaces and in upper case."""
    return F.upper(F.trim(column))


def study_members(study: DataFrame) -> DataFrame:
    """(member, start, study_group): each study member's first encounter day and the group they had on it."""
    first = F.min(F.struct("service_date", F.col("study_group").isNull().alias("missing"), "study_group"))
    return (study.filter(F.col("member_code").isNotNull() & F.col("service_date").isNotNull())
            .groupBy(member_key().alias("member")).agg(first.alias("first"))
            .select("member", F.col("first.service_date").alias("start"), "first.study_group"))


def daily_spend(current: DataFrame) -> DataFrame:
    """(member, service_date, spend) over the current claim items."""
    return (current.filter(F.col("service_date").isNotNull()).groupBy(member_key().alias("member"), "service_date")
            .agg(F.sum("paid").cast("decimal(28,2)").alias("spend")))


def around_start(rows: DataFrame) -> DataFrame:
    """The rows whose service_date lies in the days before or after ``start``, with their distance as ``offset``."""
    return (rows.withColumn("offset", F.datediff("service_date", "start"))
            .filter((F.col("offset") >= -STUDY_DAYS) & (F.col("offset") < STUDY_DAYS)))


def spent(window: Column) -> Column:
    return F.coalesce(F.sum(F.when(window, F.col("spend"))), F.lit(0)).cast("double")


BEFORE, AFTER = "offset < 0", "offset >= 0"


def study_spend_effect(study: DataFrame, current: DataFrame) -> DataFrame:
    """Mean spend of study members in the 30 days before and the 30 days from their first study encounter."""
    members = study_members(study)
    before, after = F.expr(BEFORE), F.expr(AFTER)
    sums = around_start(members.join(daily_spend(current), "member")).groupBy("member").agg(
        spent(before).alias("before"), spent(after).alias("after"),
        F.max(before).alias("claims_before"), F.max(after).alias("claims_after"))
    return members.join(sums, "member", "left").groupBy("study_group").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if("claims_before").alias("claimants_before"), F.count_if("claims_after").alias("claimants_after"),
        F.avg(F.coalesce("before", F.lit(0.0))).alias("mean_before"),
        F.avg(F.coalesce("after", F.lit(0.0))).alias("mean_after"))


def plan_cost_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_cost_monthly(current_claim_items(spark, data_dir), enrollment(spark, data_dir))


def study_spend_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_spend_effect(load(spark, data_dir, "study_encounters"), current_claim_items(spark, data_dir))


# Reference SQL of the jobs above.

CURRENT_CTE = """
cur AS (
  SELECT * FROM claim_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1
)"""

PLAN_COST_MONTHLY_SQL = f"""
WITH {CURRENT_CTE},
items AS (SELECT date_trunc('month', service_date)::DATE AS month, member_code, paid FROM cur WHERE service_date IS NOT NULL),
months AS (SELECT DISTINCT month FROM items),
plans AS (
  SELECT month, member_code, trim(plan, ' ') AS plan FROM enrollment JOIN months ON month BETWEEN valid_from AND valid_to
  QUALIFY row_number() OVER (PARTITION BY month, member_code
    ORDER BY valid_from DESC, updated_at DESC NULLS LAST, trim(plan, ' ') NULLS LAST) = 1
),
enrolled AS (SELECT month, plan, count(*) AS members FROM plans WHERE plan IS NOT NULL GROUP BY ALL),
spent AS (
  SELECT i.month, p.plan, count(DISTINCT i.member_code) AS claimants, coalesce(sum(paid), 0) AS spend
  FROM items i LEFT JOIN plans p ON i.month = p.month AND i.member_code = p.member_code GROUP BY ALL
)
SELECT coalesce(e.month, s.month) AS month, coalesce(e.plan, s.plan) AS plan, coalesce(members, 0) AS members,
       coalesce(claimants, 0) AS claimants, coalesce(spend, 0) AS spend, coalesce(spend, 0)::DOUBLE / members AS cost_per_member
FROM enrolled e FULL JOIN spent s ON e.month = s.month AND e.plan = s.plan
"""

STUDY_SPEND_EFFECT_SQL = f"""
WITH {CURRENT_CTE},
study AS (SELECT upper(trim(member_code, ' ')) AS member, service_date, study_group FROM study_encounters
          WHERE member_code IS NOT NULL AND service_date IS NOT NULL),
starts AS (SELECT member, min(service_date) AS start FROM study GROUP BY member),
members AS (SELECT s.member, start, min(study_group) AS study_group
            FROM starts s JOIN study t ON s.member = t.member AND service_date = start GROUP BY ALL),
spent AS (
  SELECT m.member, m.study_group,
    count(*) FILTER (WHERE service_date < start AND service_date >= start - 30) AS n_before,
    count(*) FILTER (WHERE service_date >= start AND service_date < start + 30) AS n_after,
    coalesce(sum(paid) FILTER (WHERE service_date < start AND service_date >= start - 30), 0)::DOUBLE AS before,
    coalesce(sum(paid) FILTER (WHERE service_date >= start AND service_date < start + 30), 0)::DOUBLE AS after
  FROM members m LEFT JOIN cur ON upper(trim(member_code, ' ')) = m.member GROUP BY ALL
)
SELECT study_group, count(*) AS members, count(*) FILTER (WHERE n_before > 0) AS claimants_before,
       count(*) FILTER (WHERE n_after > 0) AS claimants_after, avg(before) AS mean_before, avg(after) AS mean_after
FROM spent GROUP BY study_group
"""
