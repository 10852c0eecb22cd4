"""Gem scoring jobs: reference SQL where the result is fixed, laws (exact
sizes, determinism, partitions, probability ranges) where membership is a
seeded choice, and a NumPy Newton fit as the brute-force check of the
logistic coefficients."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierwise.operators import resample
from tierwise.operators.resample import downsample, stratified_folds, stratified_split
from tierwise.plans import gems
from tests.conftest import check_against_sql

SQL_CASES = [
    (gems.gems_row_ids_job, gems.GEMS_ROW_IDS_SQL),
    (gems.gems_dummy_encode_job, gems.GEMS_DUMMY_ENCODE_SQL),
    (gems.gems_woe_table_fixed_cuts_job, gems.GEMS_WOE_TABLE_FIXED_CUTS_SQL),
    (gems.gems_woe_apply_job, gems.GEMS_WOE_APPLY_SQL),
    (gems.gems_information_value_job, gems.GEMS_INFORMATION_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_gem_job_matches_sql(spark, data_dir, job, sql):
    check_against_sql(job(spark, data_dir), sql, data_dir)


def test_split_sizes_exact_and_independent_of_partitioning(spark, data_dir):
    a = gems.gems_stratified_split_job(spark, data_dir)
    raw = gems._gems(spark, data_dir).repartition(7)
    b = gems.split(raw).select("gem_id", "is_ideal", "split")
    sizes = {(r["is_ideal"], r["split"]): r["count"] for r in a.groupBy("is_ideal", "split").count().collect()}
    for label in (0, 1):
        n = sizes.get((label, "train"), 0) + sizes.get((label, "test"), 0)
        assert sizes.get((label, "train"), 0) == math.floor(0.8 * n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_folds_partition_training_rows(spark, data_dir):
    f = gems.gems_folds_job(spark, data_dir)
    train = gems.gems_stratified_split_job(spark, data_dir).filter("split = 'train'")
    assert f.count() == train.count() == f.select("gem_id").distinct().count()
    per = f.groupBy("is_ideal", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in per if r["is_ideal"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_downsample_balances_classes(spark, data_dir):
    d = gems.gems_downsample_job(spark, data_dir)
    counts = {r["is_ideal"]: r["count"] for r in d.groupBy("is_ideal").count().collect()}
    train = gems.gems_stratified_split_job(spark, data_dir).filter("split = 'train'")
    sizes = {r["is_ideal"]: r["count"] for r in train.groupBy("is_ideal").count().collect()}
    assert counts[0] == counts[1] == min(sizes.values())
    assert d.select("gem_id").distinct().count() == d.count()


def test_resampling_with_odd_strata(spark):
    # a one-row class, a many-row class and repeated identical rows
    rows = [(1, "a")] + [(i, "b") for i in range(2, 40)] + [(50, "c"), (50, "c"), (50, "c")]
    df = spark.createDataFrame(rows, "id long, k string")
    s = stratified_split(df, ["k"], ["id"], 0.75, seed=1)
    got = {(r["k"], r["split"]): r["count"] for r in s.groupBy("k", "split").count().collect()}
    assert got.get(("a", "train"), 0) == 0 and got[("a", "test")] == 1
    assert got[("b", "train")] == math.floor(0.75 * 38) and got[("c", "train")] == 2
    f = stratified_folds(df, ["k"], ["id"], 10, seed=2)
    assert f.count() == len(rows)
    d = downsample(df, "k", ["id"], 2.0, seed=3)
    assert {r["k"]: r["count"] for r in d.groupBy("k").count().collect()} == {"a": 1, "b": 2, "c": 2}


def test_interaction_normalize_uses_training_statistics(spark, data_dir):
    out = gems.gems_interaction_normalize_job(spark, data_dir).toPandas().set_index("gem_id")
    raw = gems._gems(spark, data_dir).toPandas().set_index("gem_id")
    raw["price_x"] = raw["price"].astype(float) * raw["x"]
    train = raw.loc[out.index[out["split"] == "train"]]
    for c in ["depth", "price", "table_pct", "x", "price_x"]:
        expected = (raw[c].astype(float) - train[c].mean()) / train[c].std(ddof=1)
        assert np.allclose(out[c].values, expected.loc[out.index].values, rtol=1e-9, atol=1e-9)


def _newton(X, y, iters=50):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        W = p * (1 - p)
        H = X.T @ (X * W[:, None])
        beta = beta + np.linalg.solve(H, X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ beta))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    return beta, np.sqrt(np.diag(cov))


def test_logit_coefficients_match_newton_fit(spark, data_dir):
    table = {r["term"]: r for r in gems.gems_logit_coefficients_job(spark, data_dir).collect()}
    pdf = gems._gems(spark, data_dir).toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float).values for c in gems.PREDICTORS])
    y = (pdf["cut"] == "Ideal").astype(float).values
    beta, se = _newton(X, y)
    for i, term in enumerate(["(Intercept)"] + gems.PREDICTORS):
        assert math.isclose(table[term]["estimate"], beta[i], rel_tol=1e-5, abs_tol=1e-8)
        assert math.isclose(table[term]["std_error"], se[i], rel_tol=1e-4)
        z = beta[i] / se[i]
        assert math.isclose(table[term]["p_value"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-3, abs_tol=1e-12)


def test_separable_labels_fail(spark):
    from tierwise.operators.models import SeparationError, fit_logistic
    # made-up rows where x alone decides the label
    df = spark.createDataFrame([(float(i), 1 if i > 10 else 0) for i in range(20)], "x double, y int")
    with pytest.raises(SeparationError):
        fit_logistic(df, ["x"], "y")


def test_raw_pipeline_outputs(spark, data_dir):
    run = gems.run_raw(gems._gems(spark, data_dir))
    test = run.test_predictions.toPandas()
    assert test["prob_ideal"].between(0, 1).all()
    assert set(test["pred_class"]) <= {"Ideal", "Outro"}
    metrics = {r["metric"]: r["estimate"] for r in run.test_metrics.collect()}
    assert metrics["roc_auc"] > 0.5 and 0 <= metrics["accuracy"] <= 1
    oof = run.oof.toPandas()
    train_n = gems.gems_stratified_split_job(spark, data_dir).filter("split = 'train'").count()
    assert len(oof) == train_n == oof["gem_id"].nunique()
    cv = {r["metric"]: r for r in run.cv_metrics.collect()}
    assert cv["accuracy"]["n"] == 5 and cv["roc_auc"]["mean"] > 0.5
    new = run.new_rows_scored.select("gem_id", "prob_ideal").toPandas().set_index("gem_id")["prob_ideal"]
    assert np.allclose(new.loc[test["gem_id"]].values, test["prob_ideal"].values)
    roc = run.roc.orderBy(F.desc("threshold")).toPandas()
    assert roc["sensitivity"].is_monotonic_increasing and roc["specificity"].is_monotonic_decreasing


def test_woe_pipeline_outputs(spark, data_dir):
    run = gems.run_woe(gems._gems(spark, data_dir))
    test = run.test_predictions.toPandas()
    assert set(test["pred_class"]) <= {"0", "1"}
    metrics = {r["metric"]: r["estimate"] for r in run.test_metrics.collect()}
    assert metrics["roc_auc"] > 0.5
    roc = run.roc.orderBy(F.desc("threshold")).toPandas()
    fpr = 1 - roc["specificity"].values
    tpr = roc["sensitivity"].values
    area = float(np.sum((fpr[1:] - fpr[:-1]) * (tpr[1:] + tpr[:-1]) / 2))
    assert math.isclose(area, metrics["roc_auc"], rel_tol=1e-9)


def test_training_table_is_balanced_and_standardised(spark, data_dir):
    table = gems.gems_training_table_job(spark, data_dir).toPandas()
    train = gems.gems_stratified_split_job(spark, data_dir).filter("split = 'train'").toPandas()
    raw = gems._gems(spark, data_dir).toPandas().set_index("gem_id")
    assert set(table.gem_id) <= set(train.gem_id) and table.gem_id.is_unique
    assert (table.is_ideal == 1).sum() == (table.is_ideal == 0).sum() == train.is_ideal.value_counts().min()
    for column in gems.PREDICTORS:
        values = raw.loc[train.gem_id, column]
        want = (raw.loc[table.gem_id, column] - values.mean()) / values.std()
        assert np.allclose(table[column], want)


def test_fitted_bins_are_few_and_not_small(spark, data_dir):
    table = gems.gems_woe_fitted_bins_job(spark, data_dir).toPandas()
    n = gems.gems_stratified_split_job(spark, data_dir).filter("split = 'train'").count()
    for _, bins in table.groupby("variable"):
        bins = bins.sort_values("bin")
        assert list(bins.bin) == list(range(1, len(bins) + 1)) and len(bins) <= 8
        assert bins["count"].sum() == n and bins["count"].min() >= 0.05 * n
        assert list(bins.lower[1:]) == list(bins.upper[:-1])
        assert np.isclose(bins.bin_iv.sum(), bins.total_iv.iloc[0])


def test_fitted_coefficients_give_the_published_probabilities(spark, data_dir):
    terms = gems.gems_fitted_coefficients_job(spark, data_dir).toPandas()
    raw = terms[terms.model == "raw"].set_index("term").estimate
    assert set(terms.term[terms.model == "woe"]) == {"(Intercept)", *gems.WOE_FEATURES}
    rows = gems.gems_interaction_normalize_job(spark, data_dir).filter("split = 'test'").toPandas().set_index("gem_id")
    odds = raw["(Intercept)"] + sum(raw[c] * rows[c] for c in gems.RAW_FEATURES)
    scored = gems.gems_logit_raw_job(spark, data_dir).toPandas().set_index("gem_id")
    assert np.allclose(scored.prob_ideal, 1 / (1 + np.exp(-odds.loc[scored.index])))


def test_dependent_predictors_are_left_out(spark):
    from tierwise.operators.models import coefficient_table, fit_logistic

    rows = [(float(i), 2.0 * i + 1, 5.0, float(i * i % 7), int(i % 3 == 0)) for i in range(60)]
    table = spark.createDataFrame(rows, "a double, b double, c double, d double, y int")
    terms = {t[0]: t[1] for t in coefficient_table(fit_logistic(table, ["a", "b", "c", "d"], "y"), ["a", "b", "c", "d"])}
    assert terms["b"] is None and terms["c"] is None and terms["a"] is not None and terms["d"] is not None


def test_cut_hashes_pick_the_first_rows_without_moving_any(spark, monkeypatch):
    monkeypatch.setattr(resample, "LAST_ROWS", 3)  # so that a small table takes several passes
    df = spark.range(30_000).select("id", F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 2).alias("k"))
    marked = stratified_split(df, ["k"], ["id"], 0.3, seed=5)
    assert "Exchange" not in marked._jdf.queryExecution().executedPlan().toString()
    rows = marked.withColumn("h", resample.hash_order(["id"], 5)).toPandas()
    for _, stratum in rows.groupby("k", dropna=False):
        first = stratum.sort_values("h").head(int(len(stratum) * 3 // 10))
        assert set(first.id) == set(stratum.id[stratum.split == "train"])
    assert downsample(df.limit(0), "k", ["id"], 1.0, seed=1).count() == 0
