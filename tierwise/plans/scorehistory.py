"""Scores of successive model runs: next to the tiers they foretell, and against each other.

A scoring run publishes class probabilities for an anchor month.  The jobs here put them beside the tiers recomputed
for that month and the next, sum up how well each run foretold them, and measure how far the scores
drift from run to run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.functions.periods import add_months, months_between
from tierwise.operators.current import latest_version
from tierwise.operators.evaluate import roc_auc
from tierwise.plans.common import CLASSES, current_claim_items, tier_label
from tierwise.plans.risk import HISTORY_FIRST, HISTORY_LAST, tier_history
from tierwise.session import stage
from tierwise.sources.tables import load

PROBABILITIES = [f"pred_{c}" for c in CLASSES]
BIN_EDGES = [i / 10 for i in range(1, 10)]
EMPTY_BIN = 0.99


def latest_scores(runs: DataFrame) -> DataFrame:
    """The score published last for every anchor month and member."""
    return latest_version(runs, ["anchor_month", "member_code"], "scored_at")


def score_history(runs: DataFrame, tiers: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Every score with the member's tier at its anchor month and the month after.

    ``tiers`` (anchor, member_code, target) covers ``months``.  A member without a tier in a covered month has 0, in
    another month NULL; ``hit`` says whether the predicted class is the next tier's.
    """
    now = tiers.select(F.col("anchor").alias("anchor_month"), "member_code", F.col("target").alias("tier"))
    following = tiers.select(F.add_months("anchor", -1).alias("anchor_month"), "member_code",
                             F.col("target").alias("next_tier"))
    key = ["anchor_month", "member_code"]

    def known(tier: str, covered: Sequence[dt.date]) -> Column:
        return F.when(F.col("anchor_month").isin(list(covered)), F.coalesce(tier, F.lit(0)))

    return (latest_scores(runs).join(now, key, "left").join(following, key, "left")
            .select(*key, "pred_class", *PROBABILITIES, known("tier", months).alias("tier"),
                    known("next_tier", [add_months(m, -1) for m in months]).alias("next_tier"))
            .withColumn("hit", F.col("pred_class") == tier_label("next_tier")))


def forecast_quality(history: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per run: how often its class and the unchanged tier were the next month's tier, and the exact AUC for tier 1."""
    judged = F.col("next_tier") > 0
    runs = history.groupBy("anchor_month").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(judged).alias("judged"),
        F.avg(F.when(judged, F.coalesce("hit", F.lit(False)).cast("double"))).alias("accuracy"),
        F.avg(F.when(judged, F.coalesce(F.col("tier") == F.col("next_tier"), F.lit(False)).cast("double")))
        .alias("no_change_accuracy"))
    auc = roc_auc(history.filter(judged), "pred_alto_risco", F.col("next_tier") == 1, ["anchor_month"])
    tiered = tiers.groupBy(F.add_months("anchor", -1).alias("anchor_month")).agg(F.count(F.lit(1)).alias("tiered"))
    # Only the first day of a month has a month after it.
    return (runs.join(auc.select("anchor_month", F.col("auc").alias("high_auc")), "anchor_month", "left")
            .join(tiered, "anchor_month", "left")
            .withColumn("unscored", F.coalesce(F.col("tiered") - F.col("judged"), F.lit(0)).cast("long")).drop("tiered"))


def run_drift(runs: DataFrame) -> DataFrame:
    """Population stability index of each class probability against the run before.

    Scores are counted in ten bins of width 0.1; an empty bin counts as 0.99 members.
    """
    long = latest_scores(runs).unpivot(["anchor_month", "member_code"], PROBABILITIES, "score", "p")
    place = sum(((F.col("p") >= edge).cast("int") for edge in BIN_EDGES), F.lit(0))
    counted = long.withColumn("place", place).groupBy("anchor_month", "score").agg(
        F.count(F.lit(1)).alias("members"),
        F.array(*[F.count_if(F.col("place") == i) for i in range(len(BIN_EDGES) + 1)]).alias("bins"))
    before = Window.partitionBy("score").orderBy("anchor_month")
    pairs = counted.withColumns({"previous_month": F.lag("anchor_month").over(before),
                                 "members_before": F.lag("members").over(before),
                                 "bins_before": F.lag("bins").over(before)}).filter("previous_month IS NOT NULL")

    def shares(bins: str, members: str) -> Column:
        return F.transform(bins, lambda n: F.when(n == 0, EMPTY_BIN).otherwise(n.cast("double")) / F.col(members))

    terms = F.zip_with(shares("bins", "members"), shares("bins_before", "members_before"),
                       lambda p, q: (p - q) * F.log(p / q))
    return pairs.select("anchor_month", "score", "previous_month", "members", "members_before",
                        F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("psi"))


def calibrated_scores(history: DataFrame) -> DataFrame:
    """High-risk scores as probabilities that hold, by an isotonic fit to the outcomes of all earlier runs.

    A run with no outcome before it has NULL, like a missing score.  Scores are counted before the fits, so these get
    one row for each different score and not one for each member.
    """
    score = F.col("pred_alto_risco")
    usable = score.isNotNull() & ~F.isnan(score)
    outcomes = stage(history.filter(usable & F.col("next_tier").isNotNull()).groupBy("anchor_month", score).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("next_tier") == 1).alias("high")), "score-outcomes")
    key = ["anchor_month", "member_code", "pred_alto_risco"]
    first = outcomes.agg(F.min("anchor_month")).first()[0]
    later = usable & (F.col("anchor_month") > F.lit(first))
    calibrated = history.filter(~F.coalesce(later, F.lit(False))).select(*key, F.lit(None).cast("double").alias("calibrated"))
    # One row for each scoring run.
    for month, in sorted(history.filter(later).select("anchor_month").distinct().collect()):
        earlier = outcomes.filter(F.col("anchor_month") < F.lit(month)).groupBy(score).agg(
            F.sum("n").cast("double").alias("n"), (F.sum("high") / F.sum("n")).alias("share"))
        fit = IsotonicRegression(featuresCol="pred_alto_risco", labelCol="share", weightCol="n",
                                 predictionCol="calibrated").fit(earlier)
        run = fit.transform(history.filter(usable & (F.col("anchor_month") == F.lit(month))).select(*key))
        calibrated = calibrated.unionByName(run)
    return calibrated.withColumn("calibrated", F.when(F.col("calibrated").isNotNull(), F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0))))


def _history_for(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    months = months_between(HISTORY_FIRST, HISTORY_LAST)
    tiers = stage(tier_history(current_claim_items(spark, data_dir), months), "tier-history")
    return score_history(load(spark, data_dir, "score_runs"), tiers, months), tiers


def tier_score_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history_for(spark, data_dir)[0]


def score_forecast_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    history, tiers = _history_for(spark, data_dir)
    return forecast_quality(stage(history, "score-history"), tiers)


def score_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrated_scores(stage(_history_for(spark, data_dir)[0], "score-history"))


def score_run_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_drift(load(spark, data_dir, "score_runs"))


# Reference SQL of the jobs above.

TIER_HISTORY_CTE = """
cur AS (
  SELECT * FROM claim_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1
),
anchors AS (SELECT unnest(generate_series(DATE '2020-03-01', DATE '2021-06-01', INTERVAL 1 MONTH))::DATE AS anchor),
spend AS (
  SELECT anchor, member_code,
    greatest(coalesce(sum(paid) FILTER (WHERE service_date >= anchor), 0), 0) AS d0,
    greatest(coalesce(sum(paid) FILTER (WHERE service_date < anchor AND service_date >= anchor - INTERVAL 1 MONTH), 0), 0) AS d1,
    greatest(coalesce(sum(paid), 0), 0) AS d6
  FROM cur JOIN anchors ON service_date >= anchor - INTERVAL 5 MONTH AND service_date < anchor + INTERVAL 1 MONTH
  WHERE member_code IS NOT NULL GROUP BY ALL
  HAVING d0 > 0 OR d1 > 0 OR d6 > 0
),
ranks AS (
  SELECT anchor, member_code,
    0.6 * (sum(d0) OVER o0 + 0.00001 * row_number() OVER o0)::DOUBLE / (sum(d0) OVER a)::DOUBLE
    + 0.25 * (sum(d1) OVER o1 + 0.00001 * row_number() OVER o1)::DOUBLE / (sum(d1) OVER a)::DOUBLE
    + 0.15 * (sum(d6) OVER o6 + 0.00001 * row_number() OVER o6)::DOUBLE / (sum(d6) OVER a)::DOUBLE AS rank_int
  FROM spend
  WINDOW a AS (PARTITION BY anchor),
    o0 AS (PARTITION BY anchor ORDER BY d0 DESC, member_code ROWS UNBOUNDED PRECEDING),
    o1 AS (PARTITION BY anchor ORDER BY d1 DESC, d0 DESC, member_code ROWS UNBOUNDED PRECEDING),
    o6 AS (PARTITION BY anchor ORDER BY d6 DESC, d1 DESC, d0 DESC, member_code ROWS UNBOUNDED PRECEDING)
),
tiers AS (
  SELECT anchor, member_code, rank_int, CASE WHEN rank_int <= 0.75 THEN 1 WHEN rank_int <= 0.9 THEN 2 ELSE 3 END AS target
  FROM ranks
)"""

SCORES_CTE = """
scores AS (
  SELECT * FROM score_runs QUALIFY row_number() OVER (PARTITION BY anchor_month, member_code ORDER BY scored_at DESC) = 1
)"""

TIER_HISTORY_MONTHLY_SQL = f"WITH {TIER_HISTORY_CTE} SELECT * FROM tiers"

SCORE_HISTORY_CTE = f"""
{TIER_HISTORY_CTE},
{SCORES_CTE},
history AS (
  SELECT anchor_month, s.member_code, pred_class, pred_alto_risco, pred_medio_risco, pred_baixo_risco,
    CASE WHEN anchor_month IN (SELECT anchor FROM anchors) THEN coalesce(t.target, 0) END AS tier,
    CASE WHEN day(anchor_month) = 1 AND anchor_month + INTERVAL 1 MONTH IN (SELECT anchor FROM anchors)
         THEN coalesce(n.target, 0) END AS next_tier,
    CASE n.target WHEN 1 THEN pred_class = 'alto_risco' WHEN 2 THEN pred_class = 'medio_risco'
                  WHEN 3 THEN pred_class = 'baixo_risco' END AS hit
  FROM scores s
  LEFT JOIN tiers t ON t.anchor = anchor_month AND t.member_code = s.member_code
  LEFT JOIN tiers n ON n.anchor = anchor_month + INTERVAL 1 MONTH AND n.member_code = s.member_code AND day(anchor_month) = 1
)"""

TIER_SCORE_HISTORY_SQL = f"WITH {SCORE_HISTORY_CTE} SELECT * FROM history"

SCORE_FORECAST_QUALITY_SQL = f"""
WITH {SCORE_HISTORY_CTE},
ordered AS (
  SELECT anchor_month, next_tier = 1 AS high,
    rank() OVER w + (count(*) OVER (PARTITION BY anchor_month, pred_alto_risco) - 1) / 2.0 AS place
  FROM history WHERE next_tier > 0 WINDOW w AS (PARTITION BY anchor_month ORDER BY pred_alto_risco)
),
auc AS (
  SELECT anchor_month, (sum(place) FILTER (WHERE high) - count_if(high) * (count_if(high) + 1) / 2.0)
    / nullif(count_if(high) * count_if(NOT high), 0) AS high_auc
  FROM ordered GROUP BY anchor_month
),
runs AS (
  SELECT anchor_month, count(*) AS scored, count_if(next_tier > 0) AS judged,
    avg(coalesce(hit, false)::INT) FILTER (WHERE next_tier > 0) AS accuracy,
    avg(coalesce(tier = next_tier, false)::INT) FILTER (WHERE next_tier > 0) AS no_change_accuracy
  FROM history GROUP BY anchor_month
)
SELECT r.*, high_auc,
  CASE WHEN day(r.anchor_month) = 1 THEN greatest(
    (SELECT count(*) FROM tiers WHERE anchor = r.anchor_month + INTERVAL 1 MONTH) - judged, 0) ELSE 0 END AS unscored
FROM runs r LEFT JOIN auc USING (anchor_month)
"""

SCORE_RUN_DRIFT_SQL = f"""
WITH {SCORES_CTE},
long AS (
  UNPIVOT (SELECT anchor_month, pred_alto_risco, pred_medio_risco, pred_baixo_risco FROM scores)
  ON pred_alto_risco, pred_medio_risco, pred_baixo_risco INTO NAME score VALUE p
),
runs AS (SELECT anchor_month, count(*) AS members, lag(anchor_month) OVER (ORDER BY anchor_month) AS previous_month,
                lag(count(*)) OVER (ORDER BY anchor_month) AS members_before FROM scores GROUP BY anchor_month),
bins AS (
  SELECT anchor_month, score, e.edge, count(*) FILTER (WHERE (p >= e.edge OR e.edge = 0) AND (p < e.upper OR e.upper = 1)) AS n
  FROM long CROSS JOIN (VALUES (0, 0.1), (0.1, 0.2), (0.2, 0.3), (0.3, 0.4), (0.4, 0.5), (0.5, 0.6), (0.6, 0.7), (0.7, 0.8),
                               (0.8, 0.9), (0.9, 1)) e(edge, upper)
  GROUP BY ALL
),
shares AS (
  SELECT r.anchor_month, b.score, previous_month, members, members_before,
    (CASE b.n WHEN 0 THEN 0.99 ELSE b.n END)::DOUBLE / members AS p,
    (CASE q.n WHEN 0 THEN 0.99 ELSE q.n END)::DOUBLE / members_before AS q
  FROM runs r JOIN bins b ON b.anchor_month = r.anchor_month
  JOIN bins q ON q.anchor_month = previous_month AND q.score = b.score AND q.edge = b.edge
)
SELECT anchor_month, score, previous_month, members, members_before, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
"""
