"""The tier model: predict a member's risk tier from the blended feature table.

Steps, all on Spark:

* a stratified three-quarter train/test split of the blended rows (exact
  sizes per tier, membership fixed by a seed, see
  :mod:`tierwise.operators.resample`);
* ten stratified cross-validation folds over the training rows;
* preparation fitted on the rows a model is trained on: registry dates,
  birth date and state dropped, member_code kept as an id, numeric features
  standardised (mean, sample sd), plan and portfolio dummy-coded with the
  alphabetically first level as base, majority tiers down-sampled to twice
  the smallest (down-sampling applies to fitting only);
* a multiclass boosted-tree classifier (15 rounds of trees of depth 6, learning
  rate 0.3, see :mod:`tierwise.operators.boosting`);
* out-of-fold class probabilities, their confusion table, a final fit on all
  training rows, and the score table for every blended row.

The ten fold models and the final one are fitted in the same passes over the
training rows.  Each has bin edges of its own, from the rows it learns from;
standardising would not change them, since it keeps the order of values, on
which alone trees depend.  A missing value has its own way through the trees.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.boosting import Booster, fit_boosters
from tierwise.operators.evaluate import confusion, hand_till_auc
from tierwise.operators.prep import Standardizer, learn_levels
from tierwise.operators.resample import downsample, downsampled_without, stratified_folds, stratified_split
from tierwise.operators.stats import six_numbers
from tierwise.plans.common import CLASSES
from tierwise.plans.features import FEATURE_COLUMNS, blended_for
from tierwise.session import stage, table_root
from tierwise.sources.sinks import publish
from tierwise.sources.tables import table_path

SPLIT_SEED = 123
FOLD_SEED = 124
BALANCE_SEED = 125
TRAIN_SHARE = 0.75
FOLDS = 10
UNDER_RATIO = 2.0
CONFIDENT_MEDIUM = 0.6

ID = "member_code"
LABEL = "target"
DROPPED = ["valid_from", "valid_to", "birth_date", "state"]
CATEGORIES = ["plan", "portfolio"]
NUMERIC = [c for c in FEATURE_COLUMNS if c not in {ID, LABEL, *DROPPED, *CATEGORIES}]
PROB_COLUMNS = [f"pred_{c}" for c in CLASSES]
SCORE_COLUMNS = [ID, "pred_class", *PROB_COLUMNS]


# ---------------------------------------------------------------------------
# resampling


FINGERPRINT = ["_fp1", "_fp2"]


def fingerprinted(base: DataFrame) -> DataFrame:
    """Add a 96-bit fingerprint of every row's values.

    Blended rows have no key, so a row is identified by all its values; the
    fingerprint stands in for them in the resampling order, which keeps those
    plans narrow.  Fully equal rows share a fingerprint and are interchangeable.
    """
    cols = [F.col(c) for c in base.columns]
    return base.withColumns({"_fp1": F.xxhash64(*cols), "_fp2": F.hash(*cols)})


def split_rows(base: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Every blended row with split = 'train' for floor(0.75 n) rows of each
    tier, and its fingerprint."""
    return stratified_split(fingerprinted(base), [LABEL], FINGERPRINT, TRAIN_SHARE, seed)


def fold_rows(train: DataFrame, seed: int = FOLD_SEED) -> DataFrame:
    """Fingerprinted training rows with fold in 1..10, stratified by tier."""
    return stratified_folds(train, [LABEL], FINGERPRINT, FOLDS, seed)


def downsampled(train: DataFrame, seed: int = BALANCE_SEED) -> DataFrame:
    """At most twice the smallest tier's row count of every tier (fingerprinted rows)."""
    return downsample(train, LABEL, FINGERPRINT, UNDER_RATIO, seed)


# ---------------------------------------------------------------------------
# preparation and model


@dataclass
class TierModel:
    """A fitted tier model; the names of its 0/1 features tell the category levels it knows."""

    booster: Booster

    @property
    def dummies(self) -> list[str]:
        return self.booster.features[len(NUMERIC):]

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with pred_<tier> probabilities and pred_class; needs no target column.

        A level that the training rows did not have counts as the base level."""
        return self.booster.score(rows, feature_values(self.dummies))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.booster.save(spark, folder)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "TierModel":
        return TierModel(Booster.load(spark, folder))


def feature_values(dummies: Sequence[str]) -> list[Column]:
    """The numeric features, then one 0/1 value for every <category>_<level> of ``dummies``."""
    levels = [name.split("_", 1) for name in dummies]
    return [*map(F.col, NUMERIC), *[F.coalesce(F.col(c) == level, F.lit(False)).cast("int") for c, level in levels]]


def fit_tier_models(train_folds: DataFrame, rounds: int = 15, depth: int = 6) -> list[TierModel]:
    """A model without each fold in turn, then one of all training rows; all are fitted in the same passes."""
    dummies = [name for name, _ in dummy_columns({c: learn_levels(train_folds, c) for c in CATEGORIES})]
    rows = downsampled_without(train_folds, LABEL, "fold", FOLDS, FINGERPRINT, UNDER_RATIO, BALANCE_SEED)
    fitted = fit_boosters(rows, [*NUMERIC, *dummies], LABEL, CLASSES, feature_values(dummies), F.col("learns"), FOLDS + 1,
                          rounds, depth)
    return [TierModel(booster) for booster in fitted]


def dummy_columns(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """Name and condition of every 0/1 column; the first level of a category is its base and has none."""
    return [(f"{c}_{level}", F.col(c) == level) for c, lv in levels.items() for level in lv[1:]]


def training_table(train: DataFrame) -> DataFrame:
    """The standardised, balanced rows that the model learns from, with the names of their 0/1 columns that are 1."""
    std = Standardizer(NUMERIC).fit(train)
    columns = dummy_columns({c: learn_levels(train, c) for c in CATEGORIES})
    names = F.array_sort(F.array_compact(F.array(*[F.when(cond, name) for name, cond in columns]))).cast("array<string>")
    return std.transform(downsampled(train)).select(ID, LABEL, *NUMERIC, names.alias("dummies"))


def cross_validated(train_folds: DataFrame, models: list[TierModel]) -> DataFrame:
    """Out-of-fold probabilities: each fold scored by the model that did not see it."""
    parts = [model.score(train_folds.filter(F.col("fold") == i)) for i, model in enumerate(models[:FOLDS], 1)]
    return reduce(DataFrame.unionByName, parts).select(ID, "fold", LABEL, *PROB_COLUMNS, "pred_class")


def losses_by_round(train_folds: DataFrame, models: list[TierModel]) -> DataFrame:
    """(rounds, log_loss): the cross-validated loss after each number of boosting rounds, from one set of fitted models."""
    parts = []
    for i, model in enumerate(models[:FOLDS], 1):
        chances = model.booster.chances_by_round(feature_values(model.dummies), F.col(LABEL))
        parts.append(train_folds.filter(F.col("fold") == i).select(F.posexplode(chances).alias("round", "p")))
    return reduce(DataFrame.unionByName, parts).groupBy((F.col("round") + 1).alias("rounds")).agg(
        F.avg(-F.log(F.greatest("p", F.lit(1e-15)))).alias("log_loss"))


def tune(spark: SparkSession, train_folds: DataFrame, folder: str, depths: Sequence[int] = (2, 4, 6)) -> DataFrame:
    """(depth, rounds, log_loss, best) of every setting; the model with the best one is saved in ``folder``.

    Rounds build on one another, so one fit for each depth gives the losses of all numbers of rounds, and the best
    model is the final one of its depth without its later rounds."""
    models = {depth: fit_tier_models(train_folds, depth=depth) for depth in depths}
    rows = [(depth, r.rounds, r.log_loss) for depth, own in models.items() for r in losses_by_round(train_folds, own).collect()]
    best = min(rows, key=lambda r: (r[2], r[1], r[0]), default=None)
    if best:
        booster = models[best[0]][-1].booster
        TierModel(replace(booster, rounds=booster.rounds[:best[1]])).save(spark, folder)
    return spark.createDataFrame([(*r, r == best) for r in rows], "depth int, rounds int, log_loss double, best boolean")


REASONS = ["d0", "d1", "d6", "clinical", "register"]


def reason_of(feature: str) -> int:
    """The place in ``REASONS`` of the group that a feature belongs to."""
    if feature.startswith(("d0_", "d1_")):
        return REASONS.index(feature[:2])
    return REASONS.index("d6" if feature.startswith("d6_gasto") else "clinical" if feature.startswith("d6_") else "register")


def score_reasons(model: TierModel, rows: DataFrame, train: DataFrame) -> DataFrame:
    """How much spend, clinical counts and register data each raise or lower every row's probability of high risk.

    Typical values are the training rows' means and the categories' base levels."""
    means = Standardizer(NUMERIC).fit(train).means
    features = model.booster.features
    found = model.booster.reasons(feature_values(model.dummies), [reason_of(f) for f in features],
                                  [means[f] if f in means else 0.0 for f in features], CLASSES[0])
    names = [PROB_COLUMNS[0], "typical", *REASONS]
    return rows.select(ID, found.alias("_found")).select(ID, *[F.col("_found")[i].alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------------------
# one run over a data set


@dataclass
class TierRun:
    """Tables and model of one run; every table is staged (lineage cut)."""

    rows: DataFrame
    train_folds: DataFrame
    oof: DataFrame
    model: TierModel
    scored: DataFrame
    scores: DataFrame
    model_folder: str
    scores_table: str


def run(spark: SparkSession, base: DataFrame, out_root: str | None = None) -> TierRun:
    """Split, cross-validate, fit on all training rows, score every row, and save the model under ``out_root`` in a
    folder of its own."""
    root = (out_root or f"{table_root(spark)}/tier_model").rstrip("/")
    folder = f"{root}/model-{uuid.uuid4().hex[:12]}"
    rows = stage(split_rows(base), "tier-split")
    train = rows.filter(F.col("split") == "train")
    train_folds = stage(fold_rows(train), "tier-folds")
    models = fit_tier_models(train_folds)
    oof = stage(cross_validated(train_folds, models), "tier-oof")
    model = models[-1]
    model.save(spark, folder)
    scored = stage(model.score(rows).select(LABEL, *SCORE_COLUMNS), "tier-scores")
    return TierRun(rows, train_folds, oof, model, scored, scored.drop(LABEL), folder, f"{root}/scores")


_RUNS: dict[tuple, TierRun] = {}


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever a file of the input tables does; reads no file's content."""
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
             .select("path", "length", "modificationTime") for name in ("claim_items", "encounters", "enrollment")]
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files[0].union(files[1]).union(files[2]).agg(F.count(F.lit(1)), F.sum(mark)).first())


def run_for(spark: SparkSession, data_dir: str) -> TierRun:
    """The run over ``data_dir``, made once per application for unchanged input and
    reused by the jobs below (they all read the same fitted model and tables)."""
    key = (spark.sparkContext.applicationId, data_dir, input_state(spark, data_dir))
    if key not in _RUNS:
        _RUNS[key] = run(spark, blended_for(spark, data_dir))
    return _RUNS[key]


# ---------------------------------------------------------------------------
# jobs


def tier_train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(blended_for(spark, data_dir))
    return rows.select(ID, LABEL, "qtd_idade", "tempo_sas", "plan", "portfolio", "split")


def tier_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stage(split_rows(blended_for(spark, data_dir)), "tier-split")
    return fold_rows(rows.filter(F.col("split") == "train")).select(ID, LABEL, "fold")


def tier_downsample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stage(split_rows(blended_for(spark, data_dir)), "tier-split")
    return downsampled(rows.filter(F.col("split") == "train")).select(ID, LABEL, "qtd_idade", "tempo_sas")


def tier_model_oof_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_for(spark, data_dir).oof


def tier_model_cv_confusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion(run_for(spark, data_dir).oof, LABEL, "pred_class", CLASSES)


def cv_metrics(oof: DataFrame) -> DataFrame:
    """Per fold accuracy and Hand-Till ROC AUC of the out-of-fold predictions,
    then per metric the mean over folds, the fold count and the standard error."""
    per_fold_acc = (oof.groupBy("fold").agg(F.avg((F.col("pred_class") == F.col(LABEL)).cast("double"))
                                            .alias("estimate"))
                    .withColumn("metric", F.lit("accuracy")))
    per_fold_auc = (hand_till_auc(oof, LABEL, {c: f"pred_{c}" for c in CLASSES}, partition_by=["fold"])
                    .select("fold", F.col("auc").alias("estimate")).withColumn("metric", F.lit("roc_auc")))
    per_fold = per_fold_acc.unionByName(per_fold_auc)
    return per_fold.groupBy("metric").agg(
        F.avg("estimate").alias("mean"), F.count("estimate").cast("int").alias("n"),
        (F.stddev_samp("estimate") / F.sqrt(F.count("estimate"))).alias("std_err"))


def tier_model_cv_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cv_metrics(run_for(spark, data_dir).oof)


def tier_score_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scores of every blended row; they replace the ones published before, whatever input those had."""
    fitted = run_for(spark, data_dir)
    return publish(fitted.scores, fitted.scores_table)


def tier_model_save_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved model in a new session and score every blended row."""
    fitted = run_for(spark, data_dir)
    other = spark.newSession()
    reloaded = TierModel.load(other, fitted.model_folder)
    rows = other.read.parquet(*fitted.rows.inputFiles()).drop("split", *FINGERPRINT)
    return reloaded.score(rows).select(*SCORE_COLUMNS)


def confident_medium_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = run_for(spark, data_dir)
    test = fitted.rows.filter(F.col("split") == "test").drop("split", *FINGERPRINT)
    scored = fitted.model.score(test)
    return (scored.filter(F.col("pred_medio_risco") > CONFIDENT_MEDIUM)
            .groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")))


def medium_prediction_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    medium = run_for(spark, data_dir).oof.filter(F.col("pred_class") == "medio_risco")
    return six_numbers(medium, PROB_COLUMNS, with_nulls=False)


def tier_score_confusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted tier over all scored rows, training rows included."""
    return confusion(run_for(spark, data_dir).scored, LABEL, "pred_class", CLASSES)


def tier_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stage(split_rows(blended_for(spark, data_dir)), "tier-split")
    return publish(training_table(rows.filter(F.col("split") == "train")), f"{table_root(spark)}/tier_training_table")


def tier_model_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the gain of all splits of the final model."""
    shares = run_for(spark, data_dir).model.booster.importance()
    return spark.createDataFrame([(f, float(share)) for f, share in shares.items()], "feature string, importance double")


def tier_score_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = run_for(spark, data_dir)
    return score_reasons(fitted.model, fitted.rows, fitted.rows.filter(F.col("split") == "train"))


def tier_model_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stage(split_rows(blended_for(spark, data_dir)), "tier-split")
    train_folds = stage(fold_rows(rows.filter(F.col("split") == "train")), "tier-folds")
    return tune(spark, train_folds, f"{table_root(spark)}/tier_model/tuned-{uuid.uuid4().hex[:12]}")
