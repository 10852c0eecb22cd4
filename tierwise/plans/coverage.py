"""Claims paid for days on which the member was not registered, gathered by gap in the register history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.plans.common import current_claim_items, enrollment

# Earlier service dates are placeholders.
FIRST_SERVICE = dt.date(2000, 1, 1)


def gap_spend(current: DataFrame, register: DataFrame) -> DataFrame:
    """Items and spend per member and gap, a gap being a longest run of days that no register row covers.

    Items are summed per member and day first, so a member with very many items has few rows afterwards.  Days
    and register rows are then lined up by date: the greatest end so far and the next beginning say whether a
    day is covered, and if not, which gap it is in.  Overlapping rows need no merging for that.
    """
    items = current.filter(F.col("member_code").isNotNull() & (F.col("service_date") >= F.lit(FIRST_SERVICE)))
    days = items.groupBy("member_code", F.col("service_date").alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("spend"))
    periods = (register.filter("member_code IS NOT NULL AND valid_from <= valid_to")
               .groupBy("member_code", F.col("valid_from").alias("day")).agg(F.max("valid_to").alias("until")))
    lined_up = days.unionByName(periods.withColumn("begins", F.col("day")), allowMissingColumns=True)
    by_day = Window.partitionBy("member_code").orderBy("day")
    ended = F.max("until").over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    begins = F.min("begins").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (lined_up.withColumns({"ended": ended, "next": begins})
            .filter("items IS NOT NULL AND (ended IS NULL OR ended < day)")
            .groupBy("member_code", F.date_add("ended", 1).alias("gap_from"), F.date_sub("next", 1).alias("gap_to"))
            .agg(F.sum("items").alias("items"), F.sum("spend").cast("decimal(28,2)").alias("spend")))


def coverage_gap_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_spend(current_claim_items(spark, data_dir), enrollment(spark, data_dir))


COVERAGE_GAP_SPEND_SQL = """
WITH cur AS (
  SELECT * FROM claim_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1
),
periods AS (SELECT DISTINCT member_code, valid_from, valid_to FROM enrollment WHERE valid_from <= valid_to),
open AS (
  SELECT * FROM cur c WHERE member_code IS NOT NULL AND service_date >= DATE '2000-01-01' AND NOT EXISTS (
    SELECT 1 FROM periods p WHERE p.member_code = c.member_code AND c.service_date BETWEEN valid_from AND valid_to)
),
placed AS (
  SELECT o.item_id, any_value(o.member_code) AS member_code, any_value(o.paid) AS paid,
    (max(valid_to) FILTER (WHERE valid_to < o.service_date) + INTERVAL 1 DAY)::DATE AS gap_from,
    (min(valid_from) FILTER (WHERE valid_from > o.service_date) - INTERVAL 1 DAY)::DATE AS gap_to
  FROM open o LEFT JOIN periods p ON p.member_code = o.member_code GROUP BY o.item_id
)
SELECT member_code, gap_from, gap_to, count(*) AS items, CAST(coalesce(sum(paid), 0) AS DECIMAL(28,2)) AS spend
FROM placed GROUP BY ALL
"""
