"""Tier model: exact resampling laws, cross-validation, scoring and the
save/load round trip, checked against brute-force recomputation."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from tierwise.plans import tiermodel as tm
from tierwise.plans.features import blended_for


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return tm.run_for(spark, data_dir)


def counts(df, *cols):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*cols).count().collect()}


def test_split_sizes_are_exact_and_fixed_by_seed(spark, data_dir):
    base = blended_for(spark, data_dir)
    split = tm.split_rows(base)
    per = counts(split, "target", "split")
    for (target,), n in counts(base, "target").items():
        assert per.get((target, "train"), 0) == int(0.75 * n)
        assert per.get((target, "train"), 0) + per.get((target, "test"), 0) == n
    again = tm.split_rows(base.repartition(7, "member_code").sortWithinPartitions(F.rand(3)))
    key = ["_fp1", "_fp2", "split"]
    assert sorted(map(tuple, split.select(*key).collect())) == sorted(map(tuple, again.select(*key).collect()))


def test_folds_partition_training_rows(fitted):
    folds = fitted.train_folds
    train = fitted.rows.filter("split = 'train'")
    assert folds.count() == train.count()
    per = counts(folds, "target", "fold")
    for (target,), n in counts(train, "target").items():
        sizes = [per.get((target, f), 0) for f in range(1, 11)]
        assert sum(sizes) == n
        assert max(sizes) - min(sizes) <= 1
        if n >= 10:
            assert min(sizes) >= 1


def test_downsample_keeps_twice_the_smallest(fitted):
    train = fitted.rows.filter("split = 'train'")
    sizes = counts(train, "target")
    smallest = min(sizes.values())
    kept = counts(tm.downsampled(train), "target")
    assert kept == {k: min(n, 2 * smallest) for k, n in sizes.items()}


def test_oof_probabilities_and_class(fitted):
    oof = fitted.oof.toPandas()
    assert len(oof) == fitted.rows.filter("split = 'train'").count()
    probs = oof[tm.PROB_COLUMNS].to_numpy()
    assert ((probs >= 0) & (probs <= 1)).all()
    assert np.allclose(probs.sum(axis=1), 1.0, atol=1e-9)
    best = np.array([c.replace("pred_", "") for c in tm.PROB_COLUMNS])[probs.argmax(axis=1)]
    assert (best == oof["pred_class"].to_numpy()).all()


def test_confusion_counts_oof_rows(spark, data_dir, fitted):
    table = tm.tier_model_cv_confusion_job(spark, data_dir).toPandas()
    assert len(table) == 9
    oof = fitted.oof.toPandas()
    brute = oof.groupby(["target", "pred_class"]).size().to_dict()
    for r in table.itertuples():
        assert r.n == brute.get((r.target, r.pred_class), 0)


def test_scores_cover_every_row_and_beat_majority(spark, data_dir, fitted):
    scores = tm.tier_score_publish_job(spark, data_dir)
    assert scores.count() == fitted.rows.count()
    test = fitted.rows.filter("split = 'test'").drop("split", *tm.FINGERPRINT)
    scored = fitted.model.score(test).toPandas()
    accuracy = (scored["pred_class"] == scored["target"]).mean()
    majority = scored["target"].value_counts(normalize=True).max()
    assert accuracy > majority


def test_reloaded_model_scores_identically(spark, data_dir, fitted):
    again = tm.tier_model_save_load_job(spark, data_dir)
    original = sorted(map(tuple, fitted.scores.collect()))
    assert sorted(map(tuple, again.collect())) == original
    unlabeled = fitted.rows.drop("split", "target", *tm.FINGERPRINT)
    assert tm.TierModel.load(spark, fitted.model_folder).score(unlabeled).count() == fitted.rows.count()


def test_confident_medium_counts_brute_force(spark, data_dir, fitted):
    got = {r.target: r.n for r in tm.confident_medium_counts_job(spark, data_dir).collect()}
    test = fitted.rows.filter("split = 'test'").drop("split", *tm.FINGERPRINT)
    scored = fitted.model.score(test).toPandas()
    kept = scored[scored["pred_medio_risco"] > 0.6]
    assert got == kept.groupby("target").size().to_dict()


def test_medium_summary_brute_force(spark, data_dir, fitted):
    got = {r.column: r for r in tm.medium_prediction_summary_job(spark, data_dir).collect()}
    medium = fitted.oof.toPandas().query("pred_class == 'medio_risco'")
    assert set(got) == (set(tm.PROB_COLUMNS) if len(medium) else set())
    for c, r in got.items():
        v = medium[c].to_numpy()
        q = np.quantile(v, [0.25, 0.5, 0.75])
        assert np.allclose([r["min"], r.q1, r.median, r.mean, r.q3, r["max"]],
                           [v.min(), q[0], q[1], v.mean(), q[2], v.max()], atol=1e-12)


def pair_auc(pos, neg):
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def hand_till_brute(frame):
    classes = [c.replace("pred_", "") for c in tm.PROB_COLUMNS]
    pairs = []
    for a in range(len(classes)):
        for b in range(a + 1, len(classes)):
            ca, cb = classes[a], classes[b]
            ra, rb = frame[frame.target == ca], frame[frame.target == cb]
            if len(ra) == 0 or len(rb) == 0:
                continue
            a_b = pair_auc(ra[f"pred_{ca}"].tolist(), rb[f"pred_{ca}"].tolist())
            b_a = pair_auc(rb[f"pred_{cb}"].tolist(), ra[f"pred_{cb}"].tolist())
            pairs.append((a_b + b_a) / 2)
    return sum(pairs) / len(pairs)


def test_cv_metrics_brute_force(spark, data_dir, fitted):
    got = {r.metric: r for r in tm.tier_model_cv_metrics_job(spark, data_dir).collect()}
    oof = fitted.oof.toPandas()
    per_fold = {
        "accuracy": [float((g.pred_class == g.target).mean()) for _, g in oof.groupby("fold")],
        "roc_auc": [hand_till_brute(g) for _, g in oof.groupby("fold")],
    }
    for metric, values in per_fold.items():
        v = np.array(values)
        assert got[metric].n == len(v) == 10
        assert np.isclose(got[metric].mean, v.mean(), atol=1e-12)
        assert np.isclose(got[metric].std_err, v.std(ddof=1) / np.sqrt(len(v)), atol=1e-12)


def test_confusion_counts_every_scored_row(spark, data_dir, fitted):
    table = {(r.target, r.pred_class): r.n for r in tm.tier_score_confusion_job(spark, data_dir).collect()}
    assert len(table) == 9 and sum(table.values()) == fitted.rows.count() == fitted.scores.count()
    for (target,), n in counts(fitted.rows, "target").items():
        assert sum(v for (t, _), v in table.items() if t == target) == n


def test_importance_is_a_share_of_all_gain(spark, data_dir, fitted):
    found = {r.feature: r.importance for r in tm.tier_model_importance_job(spark, data_dir).collect()}
    assert set(found) == {*tm.NUMERIC, *fitted.model.dummies}
    assert min(found.values()) >= 0 and abs(sum(found.values()) - 1) < 1e-9


def test_training_table_is_standardised_before_balancing(spark, data_dir, fitted):
    table = tm.tier_training_table_job(spark, data_dir).toPandas()
    train = fitted.rows.filter("split = 'train'").toPandas()
    assert len(table) == tm.downsampled(fitted.rows.filter("split = 'train'")).count()
    ages = train.qtd_idade.astype(float)
    known = np.sort(((ages - ages.mean()) / ages.std()).dropna().unique())
    assert all(np.isclose(known, v).any() for v in table.qtd_idade.dropna())
    assert table.dummies.map(lambda names: list(names) == sorted(names)).all()


def test_models_learn_from_the_balanced_rows_of_the_other_folds(fitted):
    learners = tm.downsampled_without(fitted.train_folds, "target", "fold", tm.FOLDS, tm.FINGERPRINT, tm.UNDER_RATIO,
                                      tm.BALANCE_SEED)
    assert learners.count() == fitted.train_folds.count()
    for model in (0, 6, tm.FOLDS):
        own = learners.filter(F.getbit("learns", F.lit(model)) == 1)
        expected = tm.downsampled(fitted.train_folds.filter(F.col("fold") != model + 1))
        assert sorted(map(tuple, own.select("_fp1", "_fp2").collect())) == sorted(map(tuple, expected.select("_fp1", "_fp2").collect()))


def test_scores_are_published_anew_on_every_call(spark, data_dir, fitted):
    other = fitted.scores.limit(1)
    tm.publish(other, fitted.scores_table)
    assert tm.tier_score_publish_job(spark, data_dir).count() == fitted.scores.count() > 1


def test_reasons_add_up_to_the_score(spark, data_dir, fitted):
    found = tm.tier_score_reasons_job(spark, data_dir).toPandas()
    assert sorted(found.pred_alto_risco) == pytest.approx(sorted(r.pred_alto_risco for r in fitted.scores.collect()), abs=1e-12)
    assert found.typical.nunique() == 1
    assert np.allclose(found.typical + found[tm.REASONS].sum(axis=1), found.pred_alto_risco, atol=1e-9)
    assert (found[tm.REASONS].abs().max() > 0).all()


def test_tuning_finds_the_least_loss(spark, fitted, tmp_path):
    table = tm.tune(spark, fitted.train_folds, f"{tmp_path}/best", depths=(1, 2)).toPandas()
    assert len(table) == 30 and table.best.sum() == 1
    best = table[table.best].iloc[0]
    assert best.log_loss == table.log_loss.min() < np.log(3)
    saved = tm.TierModel.load(spark, f"{tmp_path}/best").booster
    assert len(saved.rounds) == best.rounds and len(saved.rounds[0][0].feature) == 2 ** (best.depth + 1) - 1
    known = tm.losses_by_round(fitted.train_folds, tm.fit_tier_models(fitted.train_folds, rounds=1, depth=2)).first()
    assert known.log_loss == pytest.approx(table[(table.depth == 2) & (table.rounds == 1)].log_loss.item())
