"""Which figures foretell that a member below the top tier rises into it next month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.periods import add_months, months_between
from tierwise.operators.ranked import asc, running_rank
from tierwise.operators.woe import best_bins
from tierwise.plans.common import current_claim_items, encounters
from tierwise.plans.features import COUNT_COLUMNS
from tierwise.plans.forecast import KEY, encounter_months, spread_months
from tierwise.plans.risk import HISTORY_FIRST, HISTORY_LAST, anchored_spend, blend, rerank
from tierwise.session import stage

SPEND_COLUMNS = ["d0_gasto", "d1_gasto", "d6_gasto"]
FINE_BINS = 50


def rise_cases(current: DataFrame, encs: DataFrame, anchors: Sequence[dt.date]) -> DataFrame:
    """Members in tier 2 or 3 at each anchor, their figures there, and whether they are in tier 1 a month later (rises)."""
    anchors = sorted(anchors)
    tiers = stage(blend(rerank(anchored_spend(current, [*anchors, add_months(anchors[-1], 1)]), group=["anchor"]))
                  .select(*KEY, "target", *SPEND_COLUMNS), "tier-history")
    risen = tiers.filter("target = 1").select(F.add_months("anchor", -1).alias("anchor"), "member_code", F.lit(True).alias("rises"))
    months = encounter_months(encs, add_months(anchors[0], -5), anchors[-1])
    counts = spread_months(months, anchors).groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    below = tiers.filter((F.col("target") > 1) & F.col("anchor").isin(anchors)).drop("target")
    return (below.join(risen, KEY, "left").join(counts, KEY, "left")
            .withColumns({"rises": F.coalesce("rises", F.lit(False)), **{c: F.coalesce(c, F.lit(0)) for c in COUNT_COLUMNS}}))


def fine_bins(cases: DataFrame, variables: Sequence[str], event: str) -> DataFrame:
    """(variable, cell, lower, pos, neg): each variable's cases in at most 50 cells, cut at exact positions in its order.

    Cases are counted by value first; running counts over the values then give every value its cell.
    """
    long = cases.select(event, *[F.col(v).cast("double").alias(v) for v in variables]).unpivot(event, list(variables), "variable", "value")
    values = stage(long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if(event).alias("pos")), "value-counts")
    ranked = running_rank(values, [asc("value")], value="n", partition_by=["variable"], running="upto", group_total="total")
    cell = F.least(F.expr(f"{FINE_BINS} * upto div total"), F.lit(FINE_BINS - 1))
    return ranked.groupBy("variable", cell.alias("cell")).agg(
        F.min("value").alias("lower"), F.sum("pos").alias("pos"), F.sum(F.col("n") - F.col("pos")).alias("neg"))


def rise_signs(cases: DataFrame, variables: Sequence[str], event: str = "rises") -> DataFrame:
    """(variable, information_value, cuts): the best cutting of each variable into 1 to 8 bins with 5 % of the cases each.

    ``cuts`` holds where the later bins begin.  Without events, or without other cases, there is no value and no cut.
    """
    cells: dict[str, list] = {v: [] for v in variables}
    for r in fine_bins(cases, variables, event).orderBy("variable", "cell").collect():  # at most 50 a variable
        cells[r.variable].append(r)
    rows = []
    for v, own in cells.items():
        value, begins = max(best_bins([(r.pos, r.neg) for r in own]), key=lambda b: b[0], default=(None, []))
        rows.append((v, value, [own[i].lower for i in begins]))
    return cases.sparkSession.createDataFrame(rows, "variable string, information_value double, cuts array<double>")


def tier_rise_signs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    anchors = months_between(HISTORY_FIRST, add_months(HISTORY_LAST, -1))
    cases = rise_cases(current_claim_items(spark, data_dir), encounters(spark, data_dir), anchors)
    return rise_signs(stage(cases, "rise-cases"), [*COUNT_COLUMNS, *SPEND_COLUMNS])
