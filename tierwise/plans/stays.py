"""Hospital stays put together from inpatient claim items, and which of them were followed by a readmission."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.plans.common import current_claim_items
from tierwise.plans.coverage import FIRST_SERVICE

LAST_SERVICE = dt.date(2021, 6, 30)
READMISSION_DAYS = 30


def hospital_stays(current: DataFrame, last_day: dt.date = LAST_SERVICE) -> DataFrame:
    """One row per stay, a longest run of a member's consecutive inpatient days.

    ``readmitted`` says whether the next stay began within 30 days; it is NULL where the data end before that.
    Items are summed per member and day before the days are put in order."""
    items = current.filter((F.col("flg_inpatient") == "S") & F.col("member_code").isNotNull()
                           & (F.col("service_date") >= F.lit(FIRST_SERVICE)))
    days = items.groupBy("member_code", "service_date").agg(F.count(F.lit(1)).alias("items"), F.sum("paid").alias("spend"))
    # Consecutive days less their number in order give the same date.
    order = F.row_number().over(Window.partitionBy("member_code").orderBy("service_date"))
    stays = (days.withColumn("run", F.date_sub("service_date", order)).groupBy("member_code", "run")
             .agg(F.min("service_date").alias("admitted"), F.max("service_date").alias("discharged"), F.sum("items").alias("items"),
                  F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend")))
    following = F.lead("admitted").over(Window.partitionBy("member_code").orderBy("admitted"))
    known = F.date_add("discharged", READMISSION_DAYS) <= F.lit(last_day)
    again = F.coalesce(following <= F.date_add("discharged", READMISSION_DAYS), F.lit(False))
    return stays.withColumn("readmitted", again).select("member_code", "admitted", "discharged", "items", "spend",
                                                        F.when(known, F.col("readmitted")).alias("readmitted"))


def hospital_readmissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_stays(current_claim_items(spark, data_dir))


HOSPITAL_READMISSIONS_SQL = """
WITH items AS (
  SELECT * FROM (SELECT * FROM claim_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1)
  WHERE flg_inpatient = 'S' AND member_code IS NOT NULL AND service_date >= DATE '2000-01-01'
),
marked AS (
  SELECT *, coalesce(service_date - lag(service_date) OVER (PARTITION BY member_code ORDER BY service_date) > 1, true) AS begins
  FROM items
),
numbered AS (
  SELECT *, count_if(begins) OVER (PARTITION BY member_code ORDER BY service_date) AS stay FROM marked
),
stays AS (
  SELECT member_code, min(service_date) AS admitted, max(service_date) AS discharged, count(*) AS items,
    CAST(coalesce(sum(paid), 0) AS DECIMAL(28,2)) AS spend
  FROM numbered GROUP BY member_code, stay
)
SELECT *, CASE WHEN discharged <= DATE '2021-05-31' THEN EXISTS (
    SELECT 1 FROM stays n WHERE n.member_code = s.member_code AND n.admitted > s.discharged AND n.admitted - s.discharged <= 30) END
  AS readmitted
FROM stays s
"""
