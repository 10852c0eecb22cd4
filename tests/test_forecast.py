"""The tier forecast and the monthly scoring run."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from tierwise.plans import features, monthly
from tierwise.plans import tiermodel as tm

MARCH, APRIL = dt.date(2021, 3, 1), dt.date(2021, 4, 1)


def pair_auc(positive, negative):
    return np.mean([(p > n) + 0.5 * (p == n) for p in positive for n in negative])


def test_next_month_is_scored_by_the_fitted_model_and_replaces_only_itself(spark, data_dir, monkeypatch):
    table = tempfile.mkdtemp(prefix="tierwise-history-") + "/scores"
    tm.run_for(spark, data_dir)
    monkeypatch.setattr(tm, "fit_boosters", None)  # nothing is fitted from here on
    april = monthly.score_next_month_job(spark, data_dir, table)
    base = features.blended_for(spark, data_dir, APRIL)
    assert rows_of_spark(april, ["member_code", "target"]) == rows_of_spark(base, ["member_code", "target"])
    assert {r.anchor_month for r in april.select("anchor_month").distinct().collect()} == {APRIL}
    before = monthly.read_history(spark, table)
    march = {f for f in before.inputFiles() if "2021-03-01" in f}
    assert march and before.count() == april.count() + tm.run_for(spark, data_dir).rows.count()
    again = monthly.score_next_month_job(spark, data_dir, table)
    after = monthly.read_history(spark, table)
    assert rows_of_spark(again) == rows_of_spark(april) and after.count() == before.count()
    assert march == {f for f in after.inputFiles() if "2021-03-01" in f}
    assert not {f for f in after.inputFiles()} - march & set(before.inputFiles())


def test_a_stopped_month_leaves_the_history_as_it_was(spark):
    table = tempfile.mkdtemp(prefix="tierwise-history-") + "/scores"
    scores = spark.createDataFrame([("m1", "alto_risco", "alto_risco", 1.0, 0.0, 0.0)],
                                   "member_code string, target string, pred_class string, pred_alto_risco double, "
                                   "pred_medio_risco double, pred_baixo_risco double")
    monthly.record_month(scores, table, APRIL)
    with pytest.raises(Exception):
        monthly.record_month(scores.withColumn("target", F.raise_error(F.lit("stopped"))), table, APRIL)
    assert monthly.read_history(spark, table).collect()[0].target == "alto_risco"
