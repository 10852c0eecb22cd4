"""Feature preparation fitted on training rows and applied to any rows:
interaction columns, standardising and dummy coding.

Fitted statistics are tiny (one mean and sd per column, one level list per
category) and are carried as literals in the applying expressions, so
applying them needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LEVELS = 1000


def with_interaction(df: DataFrame, left: str, right: str, name: str | None = None) -> DataFrame:
    """Add the product of two numeric columns (as double)."""
    return df.withColumn(name or f"{left}_{right}", F.col(left).cast("double") * F.col(right).cast("double"))


@dataclass
class Standardizer:
    """Per-column mean and sample standard deviation, fitted on training rows."""

    columns: list[str]
    means: dict[str, float | None] = field(default_factory=dict)
    sds: dict[str, float | None] = field(default_factory=dict)
    with_gaps: set[str] = field(default_factory=set)

    def fit(self, train: DataFrame) -> "Standardizer":
        """Means, sample sds and the columns with missing values, in one aggregate."""
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in self.columns:
            v = F.col(c).cast("double")
            aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_samp(v).alias(f"s_{c}"), F.count(v).alias(f"n_{c}")]
        row = train.agg(*aggs).first()
        self.means = {c: row[f"m_{c}"] for c in self.columns}
        self.sds = {c: row[f"s_{c}"] for c in self.columns}
        self.with_gaps = {c for c in self.columns if row[f"n_{c}"] < row["_rows"]}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """(value - mean) / sd for every column; NULL where the sd is 0 or unknown."""
        out = {}
        for c in self.columns:
            m, s = self.means.get(c), self.sds.get(c)
            if m is None or s is None or s == 0:
                out[c] = F.lit(None).cast("double")
            else:
                out[c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        return df.withColumns(out)


def learn_levels(train: DataFrame, column: str) -> list[str]:
    """Distinct non-NULL values of a category column in binary string order.

    The level list of a category is small (a handful of plan or grade names),
    so it is brought to the driver and used as literals.  A column with more than ``MOST_LEVELS`` is no category: an error."""
    found = train.select(column).filter(F.col(column).isNotNull()).distinct().limit(MOST_LEVELS + 1).collect()
    if len(found) > MOST_LEVELS:
        raise ValueError(f"{column} has more than {MOST_LEVELS} different values")
    return sorted(r[0] for r in found)


def dummy_columns(column: str, levels: Sequence[str]) -> dict[str, F.Column]:
    """0/1 columns ``<column>_<level>`` for every level but the first (the base).

    A base or unseen value gives all zeros."""
    return {f"{column}_{lv}": F.when(F.col(column) == lv, 1).otherwise(0).cast("int") for lv in list(levels)[1:]}


def dummy_encode(df: DataFrame, levels: dict[str, Sequence[str]], drop: bool = True) -> DataFrame:
    out = df.withColumns({k: v for c, lv in levels.items() for k, v in dummy_columns(c, lv).items()})
    return out.drop(*levels) if drop else out
