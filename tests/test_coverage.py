"""Spend outside the register's validity periods, hospital stays, and dates that reach the scan."""

import datetime as dt

import pytest

from tests.conftest import check_against_sql
from tierwise.plans import coverage, features, stays
from tierwise.plans.common import encounters


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_gap_spend_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(coverage.coverage_gap_spend_job(spark, path), coverage.COVERAGE_GAP_SPEND_SQL, path)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_stays_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(stays.hospital_readmissions_job(spark, path), stays.HOSPITAL_READMISSIONS_SQL, path)


def test_gaps_between_overlapping_and_adjoining_rows(spark):
    def day(n):
        return dt.date(2021, 1, 1) + dt.timedelta(n)

    register = spark.createDataFrame(
        [("m", day(10), day(19)), ("m", day(10), day(12)), ("m", day(12), day(15)), ("m", day(20), day(20)), ("m", day(30), day(25)),
         ("m", day(40), dt.date(9999, 12, 31)), ("m", None, day(39)), ("n", day(0), None)],
        "member_code string, valid_from date, valid_to date")
    claims = spark.createDataFrame([(m, day(n), None if n == 5 else n) for m in "mn" for n in (5, 9, 10, 20, 21, 35, 39, 40, 300)],
                                   "member_code string, service_date date, paid int")
    got = {tuple(r) for r in coverage.gap_spend(claims, register).collect()}
    assert got == {("m", None, day(9), 2, 9), ("m", day(21), day(39), 3, 95), ("n", None, None, 9, 474)}


def test_service_dates_of_encounters_reach_the_scan(spark, odd_dir):
    counts = features.semester_flag_counts(encounters(spark, odd_dir))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(service_date,2020-10-01)" in pushed and "LessThan(service_date," in pushed
