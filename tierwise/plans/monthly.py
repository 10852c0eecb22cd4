"""The monthly scoring run: score a new month with the model that is already fitted, and keep all months' scores.

The history table has one part for each anchor month.  A run writes its own month only, so it can be repeated after a stop
or a correction without touching the others.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.periods import add_months
from tierwise.plans.common import ANCHOR
from tierwise.plans.features import blended_for
from tierwise.plans.tiermodel import ID, LABEL, PROB_COLUMNS, TierModel, run_for
from tierwise.session import table_root
from tierwise.sources.snapshots import read_parts, replace_part

SCORE_HISTORY = T.StructType([
    T.StructField("anchor_month", T.DateType()),
    *[T.StructField(c, T.StringType()) for c in (ID, LABEL, "pred_class")],
    *[T.StructField(c, T.DoubleType()) for c in PROB_COLUMNS],
])


def record_month(scored: DataFrame, table: str, month: dt.date) -> DataFrame:
    """Put one month's scores into the history ``table``, replacing only what it held of that month."""
    rows = scored.withColumn("anchor_month", F.lit(month)).select(*SCORE_HISTORY.names)
    return replace_part(rows, table, month.isoformat())


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The scores of every month in the history."""
    months = read_parts(spark, table, SCORE_HISTORY).values()
    return reduce(DataFrame.unionByName, months, spark.createDataFrame([], SCORE_HISTORY))


def score_next_month_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Score the month after the fitted model's with that model, loaded from where it was saved.

    The features are rebuilt for the new month; the model and what it learned of its training rows stay.  The model's own month
    enters the history first if it is not there yet.  Returns the new month's scores."""
    table = table or f"{table_root(spark)}/tier_score_history"
    fitted = run_for(spark, data_dir)
    if ANCHOR.isoformat() not in read_parts(spark, table, SCORE_HISTORY):
        record_month(fitted.scored, table, ANCHOR)
    month = add_months(ANCHOR, 1)
    model = TierModel.load(spark, fitted.model_folder)
    return record_month(model.score(blended_for(spark, data_dir, month)), table, month)
