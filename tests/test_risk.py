"""Risk tiering jobs against reference SQL over the same tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierwise.functions.periods import add_months
from tierwise.operators.ranked import asc, sample_bounds, with_bucket
from tierwise.plans import risk
from tierwise.plans.common import current_claim_items
from tests.conftest import check_against_sql, rows_of_spark

CASES = [
    (risk.member_period_spend_job, risk.MEMBER_PERIOD_SPEND_SQL),
    (risk.cumulative_share_d0_job, risk.CUMULATIVE_SHARE_D0_SQL),
    (risk.cumulative_share_d1_job, risk.CUMULATIVE_SHARE_D1_SQL),
    (risk.cumulative_share_d6_job, risk.CUMULATIVE_SHARE_D6_SQL),
    (risk.risk_tiers_job, risk.RISK_TIERS_SQL),
    (risk.period_reranks_job, risk.PERIOD_RERANKS_SQL),
    (risk.tier_profile_job, risk.TIER_PROFILE_SQL),
    (risk.risk_cohorts_job, risk.RISK_COHORTS_SQL),
    (risk.spend_concentration_job, risk.SPEND_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_risk_job_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(job(spark, path), sql, path)


@pytest.mark.parametrize("job,sql", [CASES[3], CASES[4], CASES[8]], ids=["share", "tiers", "concentration"])
def test_rankings_are_the_same_in_many_buckets(spark, odd_dir, job, sql):
    spark.conf.set("tierwise.rank.rowsPerBucket", "40")
    try:
        check_against_sql(job(spark, odd_dir), sql, odd_dir)
    finally:
        spark.conf.unset("tierwise.rank.rowsPerBucket")


def test_many_spaced_anchors_give_only_these_months(spark, odd_dir):
    current = current_claim_items(spark, odd_dir)
    anchors = [add_months(dt.date(2004, 1, 1), 3 * i) for i in range(70)]
    got = risk.anchored_spend(current, anchors)
    one = dt.date(2021, 1, 1)
    assert {r.anchor for r in got.select("anchor").distinct().collect()} <= set(anchors)
    assert rows_of_spark(got.filter(got.anchor == one)) == rows_of_spark(risk.anchored_spend(current, [one]))


def test_a_rank_exactly_on_a_cut_is_within_it(spark):
    def member(name, part, whole):
        row = [name]
        for _ in ("d0", "d1", "d6"):
            row += [float(Decimal(part) / Decimal(whole)), Decimal(part), Decimal(whole)]
        return tuple(row)

    schema = "member_code string, " + ", ".join(
        f"{p}_acumulado double, {p}_part decimal(21,0), {p}_whole decimal(21,0)" for p in ("d0", "d1", "d6"))
    rows = [member("on", 3, 4), member("above", 3 * 10**19 + 1, 4 * 10**19), member("high", 9, 10), member("last", 10, 10)]
    got = {r.member_code: r.target for r in risk.blend(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"on": 1, "above": 2, "high": 2, "last": 3}


def test_large_rankings_are_spread_over_tasks(spark):
    bounds, _ = sample_bounds(spark.range(500_000), [asc("id")])
    assert len(bounds) == 4
    sizes = [after - before for before, after in zip([0, *[b[0] for b in bounds]], [*[b[0] for b in bounds], 500_000])]
    assert max(sizes) < 250_000


def test_months_are_shuffled_once_for_all_anchors(spark, odd_dir):
    anchors = [dt.date(2021, month, 1) for month in range(1, 7)]
    plan = risk.anchored_spend(current_claim_items(spark, odd_dir), anchors)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(member_code" in plan and "Exchange hashpartitioning(anchor" not in plan


def test_buckets_are_found_like_by_counting_boundaries(spark):
    rows = spark.range(-5, 30).withColumn("key", F.struct("id"))
    schema = rows.schema["key"].dataType
    for size in (0, 1, 2, 7, 8):
        bounds = [(3 * i,) for i in range(size)]
        got = with_bucket(rows, "bucket", bounds, schema, F.col("key")).select("id", "bucket").collect()
        assert all(bucket == sum(b <= i for b, in bounds) for i, bucket in got)
