"""Tier movements and restated tiers against single-month tiers, approximate figures against exact ones, gem scores by hand."""

import numpy as np
import pytest

from tests.conftest import duck
from tierwise.operators.models import fit_logistic
from tierwise.operators.prep import MOST_LEVELS, learn_levels
from tierwise.plans import gems, risk, scorehistory
from tierwise.sources.tables import load


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_restatement_compares_the_tiers_of_two_cut_offs(spark, folder):
    known = {}
    for name, condition in (("cutoff", f"loaded_at < TIMESTAMP '{risk.SCORING_CUTOFF}'"), ("final", "true")):
        con = duck(folder)
        con.execute(f"CREATE TABLE kept AS SELECT * FROM claim_items WHERE {condition}")
        con.execute("DROP VIEW claim_items; ALTER TABLE kept RENAME TO claim_items")
        known[name] = dict(con.execute(f"SELECT member_code, target FROM ({risk.RISK_TIERS_SQL})").fetchall())
    expected = {(m, a := known["cutoff"].get(m, 0), b := known["final"].get(m, 0), a != b) for m in {*known["cutoff"], *known["final"]}}
    rows = risk.tier_restatement_job(spark, folder).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert any(r.changed for r in rows)


def test_transitions_count_every_move(spark, folder):
    tiers = {}
    for anchor, member, target in duck(folder).execute(
            f"SELECT anchor, member_code, target FROM ({scorehistory.TIER_HISTORY_MONTHLY_SQL})").fetchall():
        tiers.setdefault(anchor, {})[member] = target
    expected = {}
    for before, now in zip(sorted(tiers), sorted(tiers)[1:]):
        for member in {*tiers[before], *tiers[now]}:
            move = now, tiers[before].get(member, 0), tiers[now].get(member, 0)
            expected[move] = expected.get(move, 0) + 1
    assert {(r.anchor, r.from_tier, r.to_tier): r.n for r in risk.tier_transitions_job(spark, folder).collect()} == expected


def test_gem_scores_follow_from_the_coefficients(spark, data_dir):
    table = {r["term"]: r["estimate"] for r in gems.gems_logit_coefficients_job(spark, data_dir).collect()}
    stones = {r.gem_id: r for r in load(spark, data_dir, "gems").collect()}
    rows = gems.gems_logit_scores_job(spark, data_dir).collect()
    assert len(rows) == len(stones)
    for r in rows:
        z = sum(b * (1 if term == "(Intercept)" else stones[r.gem_id][term]) for term, b in table.items())
        assert r.prob_ideal == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-9)
        assert r.pred_class == ("Ideal" if r.prob_ideal >= 0.5 else "Outro")


def test_missing_predictors_and_endless_categories_are_errors(spark):
    rows = spark.createDataFrame([(1.0, 0), (2.0, 1), (3.0, 0), (None, 1)], "x double, y int")
    with pytest.raises(Exception, match="x is missing in some rows"):
        fit_logistic(rows, ["x"], "y")
    with pytest.raises(ValueError):
        learn_levels(spark.range(MOST_LEVELS + 1).selectExpr("CAST(id AS STRING) AS c"), "c")
