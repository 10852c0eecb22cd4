"""Profiling jobs against reference SQL, and the exact quantile operator
against interpolated order statistics computed in Python."""

import math
import random

import pytest

from tierwise.operators.stats import quantiles
from tierwise.plans import profiling
from tests.conftest import check_against_sql

CASES = [
    (profiling.column_profile_blended_job, profiling.COLUMN_PROFILE_BLENDED_SQL),
    (profiling.age_tenure_summary_job, profiling.AGE_TENURE_SUMMARY_SQL),
    (profiling.age_density_by_tier_job, profiling.AGE_DENSITY_BY_TIER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_profile_job_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(job(spark, path), sql, path)


def _type7(values, p):
    v = sorted(values)
    h = 1 + p * (len(v) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo - 1] + (h - lo) * (v[hi - 1] - v[lo - 1])


def test_quantiles_match_order_statistics_with_ties_and_buckets(spark):
    rng = random.Random(3)
    rows = [("a", float(rng.choice([0, 0, 0, 1, 2, 5, 7]))) for _ in range(400)]
    rows += [("b", rng.random()) for _ in range(37)] + [("c", 4.0)] + [("d", None)]
    df = spark.createDataFrame(rows, "column string, value double")
    spark.conf.set("tierwise.rank.rowsPerBucket", "5")
    try:
        got = {r["column"]: r for r in quantiles(df, [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    finally:
        spark.conf.unset("tierwise.rank.rowsPerBucket")
    for g in ("a", "b", "c"):
        vals = [v for k, v in rows if k == g and v is not None]
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert math.isclose(got[g][f"q{p}"], _type7(vals, p), rel_tol=1e-12, abs_tol=1e-12)
    assert "d" not in got
