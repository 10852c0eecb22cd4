"""Best bins against exhaustive search, signs of a rise, and span profiles against the claims themselves."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from tests.conftest import duck
from tierwise.operators.woe import best_bins, bin_value
from tierwise.plans import risesigns, spans


def test_best_bins_equal_exhaustive_search():
    pick = random.Random(4)
    for _ in range(30):
        cells = [(pick.choice([0, pick.randint(0, 9)]), pick.randint(0, 30)) for _ in range(pick.randint(1, 9))]
        P, N = map(sum, zip(*cells))
        best = {}
        for begins in itertools.chain.from_iterable(itertools.combinations(range(1, len(cells)), k) for k in range(4)):
            edges = [0, *begins, len(cells)]
            bins = [tuple(map(sum, zip(*cells[a:b]))) for a, b in zip(edges, edges[1:])]
            if P and N and min(map(sum, bins)) >= 0.05 * (P + N):
                best[len(bins)] = max(best.get(len(bins), -1), sum(bin_value(p, n, P, N) for p, n in bins))
        found = best_bins(cells, 4)
        assert [v for v, _ in found] == pytest.approx([best[k] for k in sorted(best)])
        assert [len(begins) + 1 for _, begins in found] == sorted(best)


def test_fine_bins_begin_at_exact_positions(spark):
    pick = random.Random(5)
    values = [pick.choice([0, 0, 0, pick.randint(0, 400)]) for _ in range(733)]
    cases = spark.createDataFrame([(v, pick.random() < 0.2) for v in values], "x int, rises boolean")
    found = risesigns.fine_bins(cases, ["x"], "rises").orderBy("cell").collect()
    ordered = sorted(values)
    begins = sorted({ordered[math.ceil(k * len(values) / 50) - 1] for k in range(1, 50)})
    assert sorted(r.lower for r in found) == sorted({*begins, ordered[0]})
    assert sum(r.pos + r.neg for r in found) == len(values)
    assert risesigns.rise_signs(cases.filter("rises"), ["x"]).first().asDict() == {"variable": "x", "information_value": None, "cuts": []}


def test_rise_signs_cases(spark, odd_dir):
    found = {r.variable: r for r in risesigns.tier_rise_signs_job(spark, odd_dir).collect()}
    assert set(found) == {*risesigns.COUNT_COLUMNS, *risesigns.SPEND_COLUMNS}
    assert all(r.information_value >= 0 and len(r.cuts) < 8 and r.cuts == sorted(r.cuts) for r in found.values())
    assert found["d0_gasto"].information_value > 0.1


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_span_profiles(spark, request, folder):
    path = request.getfixturevalue(folder)
    claims = duck(path).execute("""
        SELECT date_trunc('month', service_date)::DATE AS month, paid::DOUBLE AS paid, member_code FROM
        (SELECT * FROM claim_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1)""").df()
    rows = spans.claims_span_profile_job(spark, path).collect()
    assert len({(r.first_month, r.last_month) for r in rows}) == len(rows) == 231
    month = claims.month.dt.date
    for r in rows[::5]:
        own = claims[(month >= r.first_month) & (month <= r.last_month)]
        paid = np.sort(own.paid.dropna())
        assert (r["items"], r.missing) == (len(own), len(own) - len(paid))
        assert [r.mean, r.sd, r.p0, r.p100] == pytest.approx([paid.mean(), paid.std(ddof=1), paid[0], paid[-1]])
        for name, q in spans.QUARTILES.items():
            low, high = np.searchsorted(paid, r[name], "left") + 1, np.searchsorted(paid, r[name], "right")
            assert paid[low - 1] == r[name] and low - 0.01 * len(paid) <= q * len(paid) + 1 and high + 0.01 * len(paid) >= q * len(paid)
        assert r.members == pytest.approx(own.member_code.nunique(), rel=0.05)


def test_spans_without_items_keep_their_row(spark):
    months = [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    claims = spark.createDataFrame([("m", months[1], 5)], "member_code string, service_date date, paid int")
    got = {(r.first_month.month, r.last_month.month): tuple(r)[2:] for r in
           spans.span_profiles(spans.month_summaries(claims, months), months).collect()}
    one = (1, 0, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0, 1)
    assert got == {(1, 1): (0, 0, None, None, None, None, None, None, None, 0), (1, 2): one, (2, 2): one}
