"""Audits of a published score table and of who it covers.

* who has activity but no score (encounters of unscored members),
* one member's recent history for case review,
* class mix of the scores within each group of a care-model study,
* how the published classes compare with the tiers members actually fell
  into (confusion table, accuracy, exact ROC AUC / curve, Hand-Till AUC),
* quality counts of the score table itself.

Member codes are compared exactly everywhere (a lower-cased or space-padded
code is a different member).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.functions.periods import Period, add_months
from tierwise.operators.current import latest_version
from tierwise.operators.evaluate import confusion, hand_till_auc, roc_auc, roc_curve
from tierwise.plans.common import (ANCHOR, CLASSES, claims, encounters, enrollment, member_scores,
                                   tier_label)
from tierwise.plans.risk import CURRENT_ITEMS_CTE, RERANK_CTE, tiers_for
from tierwise.sources.tables import load

PROB_COLUMNS = {"alto_risco": "pred_alto_risco", "medio_risco": "pred_medio_risco",
                "baixo_risco": "pred_baixo_risco"}
# Window of the care-model study whose class mix is reported.
STUDY_WINDOW = Period("study", dt.date(2021, 2, 1), dt.date(2021, 4, 1))
# Window of the unscored-activity report.
UNCOVERED_YEARS = Period("years", dt.date(2020, 1, 1), dt.date(2022, 1, 1))
# Window of the case-review history.
HISTORY_WINDOW = Period("history", dt.date(2021, 1, 1), dt.date(2021, 4, 1))
SUM_TOLERANCE = 1e-5


def scored_codes(scores: DataFrame) -> DataFrame:
    return scores.select("member_code").distinct()


def uncovered_encounters(encs: DataFrame, scores: DataFrame, window: Period) -> DataFrame:
    """Encounters in ``window`` of members with no score (NULL members kept)."""
    rows = encs.filter(window.contains("service_date"))
    return rows.join(scored_codes(scores), "member_code", "left_anti")


def uncovered_members(encs: DataFrame, scores: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    month = Period("d0", anchor, add_months(anchor, 1))
    return uncovered_encounters(encs, scores, month).select("encounter_id", "member_code", "service_date",
                                                            "paid_total")


def uncovered_monthly(encs: DataFrame, scores: DataFrame) -> DataFrame:
    rows = uncovered_encounters(encs, scores, UNCOVERED_YEARS)
    return (rows.groupBy("member_code", F.year("service_date").alias("year"), F.month("service_date").alias("month"))
            .agg(F.sum("paid_total").cast("decimal(28,2)").alias("gasto"),
                 F.count(F.lit(1)).alias("encounters")))


def busiest_member(raw_claims: DataFrame) -> DataFrame:
    """One-row table: the member with the most claim rows (ties: smallest code)."""
    counts = raw_claims.filter(F.col("member_code").isNotNull()).groupBy("member_code").count()
    return counts.orderBy(F.desc("count"), F.asc("member_code")).limit(1).select("member_code")


def member_history(encs: DataFrame, register: DataFrame, member: DataFrame) -> DataFrame:
    """Encounters in the review window and distinct register rows of the
    member(s) in the one-column table ``member``."""
    who = F.broadcast(member.select("member_code"))
    visits = (encs.filter(HISTORY_WINDOW.contains("service_date")).join(who, "member_code")
              .select(F.lit("encounter").alias("kind"), "member_code", "encounter_id", "service_date",
                      "paid_total", F.lit(None).cast("date").alias("valid_from"),
                      F.lit(None).cast("date").alias("valid_to"), F.lit(None).cast("string").alias("plan"),
                      F.lit(None).cast("string").alias("portfolio")))
    rows = (register.join(who, "member_code").distinct()
            .select(F.lit("register").alias("kind"), "member_code", F.lit(None).cast("long").alias("encounter_id"),
                    F.lit(None).cast("date").alias("service_date"),
                    F.lit(None).cast("decimal(18,2)").alias("paid_total"), "valid_from", "valid_to", "plan",
                    "portfolio"))
    return visits.unionByName(rows)


def study_class_mix(study: DataFrame, scores: DataFrame) -> DataFrame:
    """Joined-row counts per (study_group, pred_class) and share within the group.

    Both sides are counted per member before the join, so a member with many
    study rows and several score rows costs one row on each side.
    """
    s = (study.filter(STUDY_WINDOW.contains("service_date"))
         .groupBy("member_code", "study_group").agg(F.count(F.lit(1)).alias("_ns")))
    c = scores.groupBy("member_code", "pred_class").agg(F.count(F.lit(1)).alias("_nc"))
    joined = s.join(c, "member_code")
    per = joined.groupBy("study_group", "pred_class").agg(F.sum(F.col("_ns") * F.col("_nc")).alias("n"))
    return per.withColumn("pct", F.col("n") / F.sum("n").over(Window.partitionBy("study_group")))


def score_class_counts(scores: DataFrame) -> DataFrame:
    """Distinct members per predicted class and their share of all scored members."""
    pairs = scores.select("member_code", "pred_class").distinct()
    per = pairs.groupBy("pred_class").agg(F.count(F.lit(1)).alias("members"))
    overall = scores.agg(F.countDistinct("member_code").alias("_all")).withColumn("_k", F.lit(1))
    return (per.withColumn("_k", F.lit(1)).join(F.broadcast(overall), "_k")
            .select("pred_class", "members", (F.col("members") / F.col("_all")).alias("share")))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score row per member: the latest scored_at (copies collapse)."""
    return latest_version(scores, "member_code", "scored_at")


def matched(tiers: DataFrame, scores: DataFrame) -> DataFrame:
    """Members with both a tier and a published score: truth label and scores."""
    truth = tiers.select("member_code", tier_label("target").alias("truth"))
    return truth.join(latest_scores(scores), "member_code")


def published_confusion(m: DataFrame) -> DataFrame:
    return confusion(m, "truth", "pred_class", CLASSES)


def published_accuracy(m: DataFrame) -> DataFrame:
    return m.agg(F.count(F.lit(1)).alias("members"),
                 F.avg((F.col("pred_class") == F.col("truth")).cast("double")).alias("accuracy"))


def published_roc_auc_high(m: DataFrame) -> DataFrame:
    return roc_auc(m, "pred_alto_risco", F.col("truth") == "alto_risco")


def published_roc_curve_high(m: DataFrame) -> DataFrame:
    return roc_curve(m, "pred_alto_risco", F.col("truth") == "alto_risco")


def published_multiclass_auc(m: DataFrame) -> DataFrame:
    return hand_till_auc(m, "truth", PROB_COLUMNS)


def score_table_audit(scores: DataFrame, register: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """One row of quality counts over a score table."""
    probs = [F.col(c) for c in PROB_COLUMNS.values()]
    total = probs[0] + probs[1] + probs[2]
    chosen = None
    for label, col in PROB_COLUMNS.items():
        chosen = (F.when(F.col("pred_class") == label, F.col(col)) if chosen is None
                  else chosen.when(F.col("pred_class") == label, F.col(col)))
    row_stats = scores.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.abs(total - 1.0) > SUM_TOLERANCE, True)).alias("bad_sum"),
        F.count(F.when(F.coalesce(chosen < F.greatest(*probs), F.lit(True)), True)).alias("bad_class"),
    )
    distinct_rows = scores.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    codes = (scores.select("member_code", F.lit(1).alias("s"), F.lit(0).alias("e"), F.lit(0).alias("c"))
             .unionByName(register.select("member_code", F.lit(0).alias("s"), F.lit(1).alias("e"), F.lit(0).alias("c")))
             .unionByName(raw_claims.select("member_code", F.lit(0).alias("s"), F.lit(0).alias("e"), F.lit(1).alias("c")))
             .filter(F.col("member_code").isNotNull())
             .groupBy("member_code").agg(F.max("s").alias("s"), F.max("e").alias("e"), F.max("c").alias("c")))
    code_stats = codes.agg(
        F.count(F.when(F.col("s") == 1, True)).alias("members"),
        F.count(F.when((F.col("s") == 1) & (F.col("e") == 0) & (F.col("c") == 0), True)).alias("unknown_members"),
        F.count(F.when((F.col("e") == 1) & (F.col("s") == 0), True)).alias("unscored_enrolled"),
    )
    one = (row_stats.unionByName(distinct_rows, allowMissingColumns=True)
           .unionByName(code_stats, allowMissingColumns=True))
    merged = one.agg(*[F.max(c).alias(c) for c in ["rows", "bad_sum", "bad_class", "distinct_rows", "members",
                                                   "unknown_members", "unscored_enrolled"]])
    return merged.select(
        F.col("rows").cast("long"), (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
        F.col("members").cast("long"), F.col("unknown_members").cast("long"), F.col("bad_sum").cast("long"),
        F.col("bad_class").cast("long"), F.col("unscored_enrolled").cast("long"))


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------

def uncovered_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uncovered_members(encounters(spark, data_dir), member_scores(spark, data_dir))


def uncovered_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uncovered_monthly(encounters(spark, data_dir), member_scores(spark, data_dir))


def member_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_history(encounters(spark, data_dir), enrollment(spark, data_dir),
                          busiest_member(claims(spark, data_dir)))


def study_class_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_class_mix(load(spark, data_dir, "study_encounters"), member_scores(spark, data_dir))


def score_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_class_counts(member_scores(spark, data_dir))


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched(tiers_for(spark, data_dir), member_scores(spark, data_dir))


def published_confusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_confusion(_matched(spark, data_dir))


def published_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_accuracy(_matched(spark, data_dir))


def published_roc_auc_high_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_roc_auc_high(_matched(spark, data_dir))


def published_roc_curve_high_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_roc_curve_high(_matched(spark, data_dir))


def published_multiclass_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_multiclass_auc(_matched(spark, data_dir))


def score_table_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_table_audit(member_scores(spark, data_dir), enrollment(spark, data_dir), claims(spark, data_dir))


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests to check the jobs above
# --------------------------------------------------------------------------

_ENC = "enc AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1)"

UNCOVERED_MEMBERS_SQL = f"""
WITH {_ENC}
SELECT encounter_id, member_code, service_date, paid_total FROM enc
WHERE service_date >= DATE '2021-03-01' AND service_date < DATE '2021-04-01'
  AND (member_code IS NULL OR member_code NOT IN (SELECT member_code FROM member_scores))
"""

UNCOVERED_MONTHLY_SQL = f"""
WITH {_ENC}
SELECT member_code, year(service_date)::INT AS year, month(service_date)::INT AS month,
       sum(paid_total) AS gasto, count(*) AS encounters
FROM enc
WHERE service_date >= DATE '2020-01-01' AND service_date < DATE '2022-01-01'
  AND (member_code IS NULL OR member_code NOT IN (SELECT member_code FROM member_scores))
GROUP BY ALL
"""

MEMBER_HISTORY_SQL = f"""
WITH {_ENC},
m AS (SELECT member_code FROM claim_items WHERE member_code IS NOT NULL
      GROUP BY member_code ORDER BY count(*) DESC, member_code LIMIT 1)
SELECT 'encounter' AS kind, member_code, encounter_id, service_date, paid_total,
       NULL::DATE AS valid_from, NULL::DATE AS valid_to, NULL AS plan, NULL AS portfolio
FROM enc WHERE member_code IN (SELECT member_code FROM m)
  AND service_date >= DATE '2021-01-01' AND service_date < DATE '2021-04-01'
UNION ALL
SELECT 'register', member_code, NULL, NULL, NULL, valid_from, valid_to, plan, portfolio
FROM (SELECT DISTINCT * FROM enrollment WHERE member_code IN (SELECT member_code FROM m))
"""

STUDY_CLASS_MIX_SQL = """
WITH j AS (
  SELECT s.study_group, c.pred_class FROM study_encounters s JOIN member_scores c ON s.member_code = c.member_code
  WHERE s.service_date >= DATE '2021-02-01' AND s.service_date < DATE '2021-04-01'
)
SELECT study_group, pred_class, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY study_group) AS pct
FROM j GROUP BY study_group, pred_class
"""

SCORE_CLASS_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_scores)
SELECT pred_class, count(DISTINCT member_code) AS members,
       count(DISTINCT member_code) / (SELECT count(DISTINCT member_code) FROM d) AS share
FROM d GROUP BY pred_class
"""

_MATCHED = f"""WITH {CURRENT_ITEMS_CTE},
{RERANK_CTE},
sc AS (SELECT * FROM member_scores QUALIFY row_number() OVER (PARTITION BY member_code ORDER BY scored_at DESC) = 1),
m AS (
  SELECT t.member_code,
    CASE target WHEN 1 THEN 'alto_risco' WHEN 2 THEN 'medio_risco' ELSE 'baixo_risco' END AS truth,
    pred_class, pred_alto_risco, pred_medio_risco, pred_baixo_risco
  FROM tiers t JOIN sc ON t.member_code = sc.member_code
)"""

PUBLISHED_CONFUSION_SQL = _MATCHED + """,
cls AS (SELECT unnest(['alto_risco', 'medio_risco', 'baixo_risco']) AS k)
SELECT tc.k AS truth, pc.k AS pred_class, count(m.member_code) AS n
FROM cls tc JOIN cls pc ON true LEFT JOIN m ON m.truth = tc.k AND m.pred_class = pc.k
GROUP BY ALL
"""

PUBLISHED_ACCURACY_SQL = _MATCHED + """
SELECT count(*) AS members, avg(CASE WHEN pred_class = truth THEN 1.0 ELSE 0.0 END) AS accuracy FROM m
"""

PUBLISHED_ROC_AUC_HIGH_SQL = _MATCHED + """,
ranks AS (SELECT pred_alto_risco AS s, truth = 'alto_risco' AS e, rank() OVER (ORDER BY pred_alto_risco) AS rk,
        count(*) OVER (PARTITION BY pred_alto_risco) AS ties FROM m)
SELECT count(*) FILTER (WHERE e) AS positives, count(*) FILTER (WHERE NOT e) AS negatives,
  CASE WHEN count(*) FILTER (WHERE e) > 0 AND count(*) FILTER (WHERE NOT e) > 0 THEN
    (sum(rk + (ties - 1) / 2.0) FILTER (WHERE e) - count(*) FILTER (WHERE e) * (count(*) FILTER (WHERE e) + 1) / 2.0)
    / (count(*) FILTER (WHERE e) * count(*) FILTER (WHERE NOT e))::DOUBLE END AS auc
FROM ranks
"""

PUBLISHED_ROC_CURVE_HIGH_SQL = _MATCHED + """,
x AS (SELECT pred_alto_risco AS s, truth = 'alto_risco' AS e FROM m),
tot AS (SELECT count(*) FILTER (WHERE e) AS P, count(*) FILTER (WHERE NOT e) AS N FROM x),
thr AS (SELECT DISTINCT s FROM x)
SELECT thr.s AS threshold,
  (SELECT count(*) FROM x WHERE e AND x.s >= thr.s) / (SELECT P FROM tot)::DOUBLE AS sensitivity,
  (SELECT count(*) FROM x WHERE NOT e AND x.s < thr.s) / (SELECT N FROM tot)::DOUBLE AS specificity
FROM thr WHERE (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0
UNION ALL
SELECT 'inf'::DOUBLE, 0.0, 1.0 FROM tot WHERE P > 0 AND N > 0
"""

PUBLISHED_MULTICLASS_AUC_SQL = _MATCHED + """,
cls AS (SELECT * FROM (VALUES ('alto_risco'), ('medio_risco'), ('baixo_risco')) v(k)),
d AS (
  SELECT i.k AS ci, j.k AS cj, m.truth = i.k AS e,
    CASE i.k WHEN 'alto_risco' THEN pred_alto_risco WHEN 'medio_risco' THEN pred_medio_risco
             ELSE pred_baixo_risco END AS s
  FROM cls i JOIN cls j ON i.k <> j.k JOIN m ON m.truth IN (i.k, j.k)
),
pr AS (
  SELECT ci, cj,
    (SELECT count(*) FROM d a JOIN d b ON a.ci = b.ci AND a.cj = b.cj AND a.e AND NOT b.e
       WHERE a.ci = o.ci AND a.cj = o.cj AND a.s > b.s)
    + 0.5 * (SELECT count(*) FROM d a JOIN d b ON a.ci = b.ci AND a.cj = b.cj AND a.e AND NOT b.e
       WHERE a.ci = o.ci AND a.cj = o.cj AND a.s = b.s) AS wins,
    count(*) FILTER (WHERE e) AS P, count(*) FILTER (WHERE NOT e) AS N
  FROM d o GROUP BY ci, cj
),
pa AS (
  SELECT least(ci, cj) AS a, greatest(ci, cj) AS b, avg(wins / (P * N)::DOUBLE) AS v, count(*) AS k
  FROM pr WHERE P > 0 AND N > 0 GROUP BY ALL
)
SELECT count(*)::INT AS pairs, avg(v) AS auc FROM pa WHERE k = 2
"""

SCORE_TABLE_AUDIT_SQL = """
SELECT count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM member_scores)) AS exact_repeats,
  count(DISTINCT member_code) AS members,
  (SELECT count(DISTINCT member_code) FROM member_scores
     WHERE member_code NOT IN (SELECT member_code FROM enrollment WHERE member_code IS NOT NULL)
       AND member_code NOT IN (SELECT member_code FROM claim_items WHERE member_code IS NOT NULL)) AS unknown_members,
  count(*) FILTER (WHERE abs(pred_alto_risco + pred_medio_risco + pred_baixo_risco - 1) > 1e-5) AS bad_sum,
  count(*) FILTER (WHERE CASE pred_class WHEN 'alto_risco' THEN pred_alto_risco
                                         WHEN 'medio_risco' THEN pred_medio_risco
                                         WHEN 'baixo_risco' THEN pred_baixo_risco END
                         IS DISTINCT FROM greatest(pred_alto_risco, pred_medio_risco, pred_baixo_risco)
                   AND NOT coalesce(CASE pred_class WHEN 'alto_risco' THEN pred_alto_risco
                                         WHEN 'medio_risco' THEN pred_medio_risco
                                         WHEN 'baixo_risco' THEN pred_baixo_risco END
                         >= greatest(pred_alto_risco, pred_medio_risco, pred_baixo_risco), false)) AS bad_class,
  (SELECT count(DISTINCT member_code) FROM enrollment
     WHERE member_code NOT IN (SELECT member_code FROM member_scores)) AS unscored_enrolled
FROM member_scores
"""
