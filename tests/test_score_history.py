"""Spend by plan and study group, and scores over time, against reference SQL over the same tables."""

import numpy as np
import pytest

from tests.conftest import check_against_sql
from tierwise.plans import matched, risk, scorehistory, spending

CASES = [
    (spending.plan_cost_monthly_job, spending.PLAN_COST_MONTHLY_SQL),
    (spending.study_spend_effect_job, spending.STUDY_SPEND_EFFECT_SQL),
    (matched.study_matched_effect_job, matched.STUDY_MATCHED_EFFECT_SQL),
    (risk.tier_history_monthly_job, scorehistory.TIER_HISTORY_MONTHLY_SQL),
    (scorehistory.tier_score_history_job, scorehistory.TIER_SCORE_HISTORY_SQL),
    (scorehistory.score_forecast_quality_job, scorehistory.SCORE_FORECAST_QUALITY_SQL),
    (scorehistory.score_run_drift_job, scorehistory.SCORE_RUN_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(job(spark, path), sql, path)


def monotone_means(total, n):
    """The non-decreasing fit by its definition: the greatest over starts of the least mean over ends."""
    sums, counts = np.concatenate([[0], np.cumsum(total)]), np.concatenate([[0], np.cumsum(n)])
    with np.errstate(all="ignore"):
        means = (sums[None, 1:] - sums[:-1, None]) / (counts[None, 1:] - counts[:-1, None])
    means[np.tril_indices(len(n), -1)] = np.inf
    least = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return np.array([least[:i + 1, i].max() for i in range(len(n))])


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_calibration_is_the_monotone_fit_to_earlier_runs(spark, request, folder):
    path = request.getfixturevalue(folder)
    history = scorehistory.tier_score_history_job(spark, path).toPandas()
    found = scorehistory.score_calibration_job(spark, path).toPandas()
    assert len(found) == len(history) and found.calibrated.dropna().between(0, 1).all()
    for month, run in found.groupby("anchor_month"):
        past = history[(history.anchor_month < month) & history.next_tier.notna() & history.pred_alto_risco.notna()]
        if past.empty:
            assert run.calibrated.isna().all()
            continue
        by_score = (past.next_tier == 1).groupby(past.pred_alto_risco).agg(["sum", "count"])
        expected = np.interp(run.pred_alto_risco, by_score.index, monotone_means(by_score["sum"], by_score["count"]))
        np.testing.assert_allclose(run.calibrated.astype(float), expected, atol=1e-9)
