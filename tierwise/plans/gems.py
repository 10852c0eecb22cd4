"""Binary scoring examples on the graded-gem table: is a stone's cut 'Ideal'?

Two pipelines share the same exact resampling:

* raw features - depth, price, table width, x and the price-by-x
  interaction, standardised with training-row statistics;
* weight of evidence - each predictor replaced by the WOE of its bin, bins
  fitted on training rows (at most 8 bins, each with at least 5 % of rows).

Both: stratified 80/20 split, training rows down-sampled to balanced classes,
unpenalised logistic regression (binomial GLM), five-fold cross-validation
with out-of-fold predictions and per-fold metrics, exact test metrics and ROC
curve, and scoring of new rows that carry no label.  Fitted preparation is
expressed as a ``SQLTransformer`` with the fitted statistics as literals, so
a fitted model is one Spark ML ``PipelineModel``.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.operators.evaluate import accuracy, roc_auc, roc_curve
from tierwise.operators.models import INTERCEPT, SeparationError, coefficient_table, fit_logistic
from tierwise.operators.prep import Standardizer, dummy_encode, with_interaction
from tierwise.operators.ranked import asc, running_rank
from tierwise.operators.resample import downsample, stratified_folds, stratified_split
from tierwise.operators.woe import apply_woe, fit_cuts, woe_table
from tierwise.session import stage, table_root
from tierwise.sources.sinks import publish
from tierwise.sources.tables import load

SPLIT_SEED = 1234
FOLD_SEED = 2345
BALANCE_SEED = 3456
TRAIN_SHARE = 0.8
FOLDS = 5
PREDICTORS = ["depth", "price", "table_pct", "x"]
RAW_FEATURES = PREDICTORS + ["price_x"]
# Category levels in binary string order; the first is the dummy-coding base.
COLOR_LEVELS = ["D", "E", "F", "G", "H", "I", "J"]
CLARITY_LEVELS = ["I1", "IF", "SI1", "SI2", "VS1", "VS2", "VVS1", "VVS2"]
# Cut points of the fixed-cut WOE table, per predictor.
FIXED_CUTS = {"depth": [61.0, 62.0, 63.0], "price": [1000.0, 2500.0, 5000.0],
              "table_pct": [55.0, 57.0, 59.0], "x": [5.0, 6.0, 7.0]}


def labelled(gems: DataFrame) -> DataFrame:
    """Add is_ideal (1 when cut is exactly 'Ideal')."""
    return gems.withColumn("is_ideal", (F.col("cut") == "Ideal").cast("int"))


def row_ids(gems: DataFrame) -> DataFrame:
    ranked = running_rank(labelled(gems), [asc("gem_id")], position="row_id", running=None)
    return ranked.select("gem_id", "row_id", "is_ideal",
                         F.when(F.col("is_ideal") == 1, "Ideal").otherwise("Outro").alias("cut_label"))


def split(gems: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return stratified_split(labelled(gems), ["is_ideal"], ["gem_id"], TRAIN_SHARE, seed)


def folds(train: DataFrame, seed: int = FOLD_SEED) -> DataFrame:
    return stratified_folds(train, ["is_ideal"], ["gem_id"], FOLDS, seed)


def balanced(train: DataFrame, seed: int = BALANCE_SEED) -> DataFrame:
    return downsample(train, "is_ideal", ["gem_id"], 1.0, seed)


def _double(v: float) -> str:
    return f"CAST('{v!r}' AS DOUBLE)"


def standardize_stage(std: Standardizer, suffix: str = "_z") -> SQLTransformer:
    """A fitted standardiser as a SQL stage adding ``<column>_z`` (NULL where the sd is 0)."""
    parts = []
    for c in std.columns:
        m, s = std.means.get(c), std.sds.get(c)
        expr = "CAST(NULL AS DOUBLE)" if m is None or not s else f"(CAST({c} AS DOUBLE) - {_double(m)}) / {_double(s)}"
        parts.append(f"{expr} AS {c}{suffix}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


SCALED_FEATURES = [f"{c}_z" for c in RAW_FEATURES]


def interaction_normalize(gems: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Every gem with its split and standardised predictors (train statistics)."""
    rows = with_interaction(split(gems, seed).withColumn("price", F.col("price").cast("double")),
                            "price", "x", "price_x")
    rows = stage(rows, "gems-split")
    std = Standardizer(RAW_FEATURES).fit(rows.filter(F.col("split") == "train"))
    return std.transform(rows).select("gem_id", "split", *RAW_FEATURES)


def dummies(gems: DataFrame) -> DataFrame:
    return dummy_encode(gems.select("gem_id", "color", "clarity"),
                        {"color": COLOR_LEVELS, "clarity": CLARITY_LEVELS})


# --------------------------------------------------------------------------
# unpenalised logistic fit on all gems
# --------------------------------------------------------------------------

def logit_all(gems: DataFrame) -> PipelineModel:
    return fit_logistic(labelled(gems), PREDICTORS, "is_ideal", prediction="prob_ideal")


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(coefficient_table(model, PREDICTORS), COEFFICIENTS)


def with_class(scored: DataFrame, positive: str = "Ideal", negative: str = "Outro") -> DataFrame:
    return scored.withColumn("pred_class", F.when(F.col("prob_ideal") >= 0.5, positive).otherwise(negative))


# --------------------------------------------------------------------------
# full scoring pipelines
# --------------------------------------------------------------------------

@dataclass
class FittedScorer:
    """Preparation + logistic model as one PipelineModel."""

    model: PipelineModel
    positive: str
    negative: str

    def score(self, rows: DataFrame) -> DataFrame:
        return with_class(self.model.transform(rows), self.positive, self.negative)


def prepare_raw(train: DataFrame, seed: int = BALANCE_SEED) -> tuple[list[SQLTransformer], DataFrame]:
    """Interaction, standardising on ``train`` (before balancing), balancing: the fitted steps and the rows to fit on."""
    interaction = SQLTransformer(statement="SELECT *, CAST(price AS DOUBLE) * CAST(x AS DOUBLE) AS price_x FROM __THIS__")
    prepared = interaction.transform(train)
    std = Standardizer(RAW_FEATURES).fit(prepared)
    scale = standardize_stage(std)
    return [interaction, scale], balanced(scale.transform(prepared), seed)


def fit_raw(train: DataFrame, seed: int = BALANCE_SEED) -> FittedScorer:
    steps, rows = prepare_raw(train, seed)
    logit = fit_logistic(rows, SCALED_FEATURES, "is_ideal", prediction="prob_ideal")
    return FittedScorer(PipelineModel([*steps, *logit.stages]), "Ideal", "Outro")


def woe_stage(table_rows, cuts) -> SQLTransformer:
    """WOE replacement as a SQL stage: ``<v>_woe`` per predictor."""
    by_var: dict[str, dict[int, float]] = {}
    for r in table_rows:
        by_var.setdefault(r["variable"], {})[int(r["bin"])] = float(r["woe"])
    parts = []
    for v, cs in cuts.items():
        cases = []
        edges = [None, *cs, None]
        for b in range(1, len(edges)):
            lo, hi = edges[b - 1], edges[b]
            cond = " AND ".join(x for x in [f"{v} >= {_double(lo)}" if lo is not None else None,
                                            f"{v} < {_double(hi)}" if hi is not None else None] if x) or "TRUE"
            cases.append(f"WHEN {cond} THEN {_double(by_var[v][b])}")
        parts.append(f"CASE WHEN {v} IS NULL THEN CAST(NULL AS DOUBLE) {' '.join(cases)} END AS {v}_woe")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


WOE_FEATURES = [f"{v}_woe" for v in PREDICTORS]


def fit_woe(train: DataFrame, cuts: dict[str, list[float]], table_rows, seed: int = BALANCE_SEED) -> FittedScorer:
    """WOE stage (bins fixed), balancing, fit on the WOE columns only."""
    stage_ = woe_stage(table_rows, cuts)
    rows = balanced(stage_.transform(train), seed)
    logit = fit_logistic(rows, WOE_FEATURES, "is_ideal", prediction="prob_ideal")
    return FittedScorer(PipelineModel([stage_, *logit.stages]), "1", "0")


def cross_validate(train_folds: DataFrame, fit) -> DataFrame:
    """Out-of-fold predictions: each fold scored by a model fitted on the
    others (preparation refitted inside ``fit``).  Fold models are fitted
    concurrently; each fit is itself a distributed Spark ML job."""
    def one(i: int) -> DataFrame:
        scorer = fit(train_folds.filter(F.col("fold") != i))
        return scorer.score(train_folds.filter(F.col("fold") == i))

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        parts = list(pool.map(one, range(1, FOLDS + 1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_metrics(oof: DataFrame, positive: str) -> DataFrame:
    """Per-fold accuracy and exact AUC, then mean, n and standard error."""
    hit = (F.col("pred_class") == F.when(F.col("is_ideal") == 1, positive).otherwise(
        "Outro" if positive == "Ideal" else "0")).cast("double")
    acc = oof.groupBy("fold").agg(F.avg(hit).alias("estimate")).withColumn("metric", F.lit("accuracy"))
    auc = (roc_auc(oof, "prob_ideal", F.col("is_ideal") == 1, partition_by=["fold"])
           .select("fold", F.col("auc").alias("estimate")).withColumn("metric", F.lit("roc_auc")))
    per_fold = acc.unionByName(auc)
    return per_fold.groupBy("metric").agg(
        F.avg("estimate").alias("mean"), F.count(F.lit(1)).cast("int").alias("n"),
        (F.stddev_samp("estimate") / F.sqrt(F.count(F.lit(1)))).alias("std_err"))


def test_metrics(scored: DataFrame, positive: str) -> DataFrame:
    truth = F.when(F.col("is_ideal") == 1, positive).otherwise("Outro" if positive == "Ideal" else "0")
    acc = accuracy(scored, truth, "pred_class").select(F.lit("accuracy").alias("metric"),
                                                        F.col("accuracy").alias("estimate"))
    auc = roc_auc(scored, "prob_ideal", F.col("is_ideal") == 1).select(F.lit("roc_auc").alias("metric"),
                                                                      F.col("auc").alias("estimate"))
    return acc.unionByName(auc).select("metric", F.lit("binary").alias("estimator"), "estimate")


COEFFICIENTS = "term string, estimate double, std_error double, statistic double, p_value double"


@dataclass
class ScoringRun:
    """Everything one scoring pipeline produces."""

    test_predictions: DataFrame
    oof: DataFrame
    cv_metrics: DataFrame
    test_metrics: DataFrame
    roc: DataFrame
    new_rows_scored: DataFrame
    coefficients: DataFrame

    def publish(self, folder: str) -> None:
        """Write every table under ``folder``, each replacing the one of the run before."""
        for name, table in vars(self).items():
            publish(table, f"{folder}/{name}")


def _train_and_test(gems: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = stage(split(gems), "gems-split")
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def woe_bins(train: DataFrame) -> tuple[dict[str, list[float]], DataFrame]:
    """Cuts fitted on the training gems, and the table of the bins between them."""
    cuts = fit_cuts(train, "is_ideal", PREDICTORS)
    return cuts, woe_table(train, "is_ideal", cuts)


def woe_fitter(train: DataFrame):
    """Fits a scorer on any of the training rows, with the bins of them all."""
    cuts, table = woe_bins(train)
    bins = table.collect()
    return lambda rows: fit_woe(rows, cuts, bins)


def out_of_fold(train: DataFrame, fit) -> DataFrame:
    return stage(cross_validate(stage(folds(train), "gems-folds"), fit), "gems-oof")


def fitted_terms(spark: SparkSession, scorer: FittedScorer | None, features: list[str], suffix: str) -> DataFrame:
    """Coefficient table with the predictors' plain names; all NULL without a scorer."""
    rows = coefficient_table(scorer.model, features) if scorer else [(t, *[None] * 4) for t in [INTERCEPT, *features]]
    return spark.createDataFrame([(row[0].removesuffix(suffix), *row[1:]) for row in rows], COEFFICIENTS)


def _run(train: DataFrame, test: DataFrame, fit, positive: str, features: list[str], suffix: str) -> ScoringRun:
    oof = out_of_fold(train, fit)
    final = fit(train)
    scored = stage(final.score(test), "gems-test")
    new_rows = final.score(test.select("gem_id", *PREDICTORS)).select("gem_id", "prob_ideal", "pred_class")
    plain = ["gem_id", "is_ideal", "prob_ideal", "pred_class"]
    return ScoringRun(scored.select(*plain), oof.select("fold", *plain), fold_metrics(oof, positive),
                      test_metrics(scored, positive), roc_curve(scored, "prob_ideal", F.col("is_ideal") == 1), new_rows,
                      fitted_terms(train.sparkSession, final, features, suffix))


def run_raw(gems: DataFrame) -> ScoringRun:
    train, test = _train_and_test(gems)
    return _run(train, test, fit_raw, "Ideal", SCALED_FEATURES, "_z")


def run_woe(gems: DataFrame) -> ScoringRun:
    train, test = _train_and_test(gems)
    return _run(train, test, woe_fitter(train), "1", WOE_FEATURES, "")


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------

def _gems(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "gems")


def gems_row_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_ids(_gems(spark, data_dir))


def gems_stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split(_gems(spark, data_dir)).select("gem_id", "is_ideal", "split")


def gems_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split(_gems(spark, data_dir)).filter(F.col("split") == "train")
    return folds(train).select("gem_id", "is_ideal", "fold")


def gems_downsample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stage(split(_gems(spark, data_dir)).filter(F.col("split") == "train"), "gems-train")
    return balanced(train).select("gem_id", "is_ideal")


def gems_interaction_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction_normalize(_gems(spark, data_dir))


def gems_dummy_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dummies(_gems(spark, data_dir))


def gems_logit_coefficients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coefficients(spark, logit_all(_gems(spark, data_dir)))


def gems_logit_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    gems = labelled(_gems(spark, data_dir))
    model = logit_all(gems)
    return with_class(model.transform(gems)).select("gem_id", "prob_ideal", "pred_class")


def gems_logit_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw-feature pipeline, publish all its tables and return the test predictions."""
    run = run_raw(_gems(spark, data_dir))
    run.publish(f"{table_root(spark)}/gems_raw")
    return run.test_predictions


def gems_cv_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_metrics(out_of_fold(_train_and_test(_gems(spark, data_dir))[0], fit_raw), "Ideal")


def gems_oof_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    oof = out_of_fold(_train_and_test(_gems(spark, data_dir))[0], fit_raw)
    return oof.select("gem_id", "fold", "is_ideal", "prob_ideal", "pred_class")


def gems_metrics_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_and_test(_gems(spark, data_dir))
    return test_metrics(stage(fit_raw(train).score(test), "gems-test"), "Ideal")


def gems_woe_table_fixed_cuts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return woe_table(labelled(_gems(spark, data_dir)), "is_ideal", FIXED_CUTS)


def gems_woe_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    gems = labelled(_gems(spark, data_dir))
    table = woe_table(gems, "is_ideal", FIXED_CUTS).collect()
    return apply_woe(gems, table, FIXED_CUTS).select("gem_id", "is_ideal", *WOE_FEATURES)


def gems_information_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = woe_table(labelled(_gems(spark, data_dir)), "is_ideal", FIXED_CUTS)
    per = table.groupBy("variable").agg(F.first("total_iv").alias("iv"),
                                        F.count(F.when(F.col("count") > 0, True)).cast("int").alias("bins_nonempty"))
    rank = F.row_number().over(Window.orderBy(F.desc("iv"), F.asc("variable")))
    return per.withColumn("iv_rank", rank.cast("int"))


def gems_woe_logit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weight-of-evidence pipeline, publish all its tables and return the test predictions."""
    run = run_woe(_gems(spark, data_dir))
    run.publish(f"{table_root(spark)}/gems_woe")
    return run.test_predictions


def gems_woe_roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_and_test(_gems(spark, data_dir))
    scored = stage(woe_fitter(train)(train).score(test), "gems-test")
    return roc_curve(scored, "prob_ideal", F.col("is_ideal") == 1)


def gems_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised, balanced gems that the raw-feature model is fitted on."""
    _, rows = prepare_raw(_train_and_test(_gems(spark, data_dir))[0])
    return rows.select("gem_id", "is_ideal", *[F.col(z).alias(c) for c, z in zip(RAW_FEATURES, SCALED_FEATURES)])


def gems_woe_fitted_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bins that the weight-of-evidence model fits."""
    _, table = woe_bins(_train_and_test(_gems(spark, data_dir))[0])
    return publish(table, f"{table_root(spark)}/gems_woe_bins")


def gems_fitted_coefficients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of both final gem models; all NULL for a model whose classes can be separated perfectly."""
    train, _ = _train_and_test(_gems(spark, data_dir))

    def terms(name: str, fit, features: list[str], suffix: str) -> DataFrame:
        try:
            scorer = fit(train)
        except SeparationError:
            scorer = None
        return fitted_terms(spark, scorer, features, suffix).select(F.lit(name).alias("model"), "*")

    return terms("raw", fit_raw, SCALED_FEATURES, "_z").union(terms("woe", woe_fitter(train), WOE_FEATURES, ""))


# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests to check the jobs above
# --------------------------------------------------------------------------

GEMS_ROW_IDS_SQL = """
SELECT gem_id, row_number() OVER (ORDER BY gem_id) AS row_id, (cut = 'Ideal')::INT AS is_ideal,
  CASE WHEN cut = 'Ideal' THEN 'Ideal' ELSE 'Outro' END AS cut_label
FROM gems
"""

GEMS_DUMMY_ENCODE_SQL = "SELECT gem_id, " + ", ".join(
    [f"(color = '{lv}')::INT AS color_{lv}" for lv in COLOR_LEVELS[1:]]
    + [f"(clarity = '{lv}')::INT AS clarity_{lv}" for lv in CLARITY_LEVELS[1:]]) + " FROM gems"


def _woe_table_sql() -> str:
    cuts_rows = []
    for v, cs in FIXED_CUTS.items():
        edges = [None, *cs, None]
        for b in range(1, len(edges)):
            lo = "NULL" if edges[b - 1] is None else repr(edges[b - 1])
            hi = "NULL" if edges[b] is None else repr(edges[b])
            cuts_rows.append(f"('{v}', {b}, {lo}::DOUBLE, {hi}::DOUBLE)")
    long = " UNION ALL ".join(f"SELECT '{v}' AS variable, {v}::DOUBLE AS val, (cut = 'Ideal')::INT AS y FROM gems"
                              for v in FIXED_CUTS)
    return f"""
WITH grid(variable, bin, lower, upper) AS (VALUES {', '.join(cuts_rows)}),
long AS ({long}),
gems_y AS (SELECT (cut = 'Ideal')::INT AS y FROM gems),
tot AS (SELECT sum(y) AS P, count(*) - sum(y) AS N FROM gems_y),
c AS (
  SELECT g.variable, g.bin, g.lower, g.upper, count(l.val) AS count,
    coalesce(sum(l.y), 0) AS pos, count(l.val) - coalesce(sum(l.y), 0) AS neg
  FROM grid g LEFT JOIN long l ON l.variable = g.variable
    AND (g.lower IS NULL OR l.val >= g.lower) AND (g.upper IS NULL OR l.val < g.upper)
  GROUP BY ALL
),
w AS (
  SELECT c.*, ln(((CASE WHEN pos = 0 THEN 0.99 ELSE pos END) / P) / ((CASE WHEN neg = 0 THEN 0.99 ELSE neg END) / N)) AS woe,
    (CASE WHEN pos = 0 THEN 0.99 ELSE pos END) / P - (CASE WHEN neg = 0 THEN 0.99 ELSE neg END) / N AS d
  FROM c, tot
)
SELECT variable, bin, lower, upper, count, pos, neg, woe, d * woe AS bin_iv,
  sum(d * woe) OVER (PARTITION BY variable) AS total_iv
FROM w
"""


GEMS_WOE_TABLE_FIXED_CUTS_SQL = _woe_table_sql()

GEMS_INFORMATION_VALUE_SQL = f"""
WITH t AS ({GEMS_WOE_TABLE_FIXED_CUTS_SQL})
SELECT variable, any_value(total_iv) AS iv, count(*) FILTER (WHERE count > 0)::INT AS bins_nonempty,
  row_number() OVER (ORDER BY any_value(total_iv) DESC, variable)::INT AS iv_rank
FROM t GROUP BY variable
"""


def _woe_apply_sql() -> str:
    cols = []
    for v, cs in FIXED_CUTS.items():
        b = f"(CASE {' '.join(f'WHEN {v} >= {c!r} THEN {i + 2}' for i, c in reversed(list(enumerate(cs))))} ELSE 1 END)"
        cols.append(f"(SELECT woe FROM t WHERE t.variable = '{v}' AND t.bin = {b}) AS {v}_woe")
    return f"""
WITH t AS ({GEMS_WOE_TABLE_FIXED_CUTS_SQL})
SELECT gem_id, (cut = 'Ideal')::INT AS is_ideal, {', '.join(cols)} FROM gems
"""


GEMS_WOE_APPLY_SQL = _woe_apply_sql()
