"""Calendar periods of the tiering method.

A tiering run is anchored on a month A.  Spend is looked at in three periods:

* ``d0`` - the anchor month itself,
* ``d1`` - the month before,
* ``d6`` - the six months ending with the anchor month.

Every period is a half-open date range ``[start, end)``.  Expressing periods as
ranges (not as ``year(d) = y AND month(d) = m``) lets Spark push them into the
Parquet scan as min/max filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_start(day: dt.date) -> dt.date:
    return dt.date(day.year, day.month, 1)


@dataclass(frozen=True)
class Period:
    name: str
    start: dt.date
    end: dt.date

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return (c >= F.lit(self.start)) & (c < F.lit(self.end))


def tiering_periods(anchor: dt.date) -> tuple[Period, Period, Period]:
    """The d0, d1 and d6 periods around ``anchor`` (any day of the anchor month)."""
    a = month_start(anchor)
    return (
        Period("d0", a, add_months(a, 1)),
        Period("d1", add_months(a, -1), a),
        Period("d6", add_months(a, -5), add_months(a, 1)),
    )


def span(periods) -> Period:
    """Smallest range covering all ``periods``."""
    return Period("span", min(p.start for p in periods), max(p.end for p in periods))


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive."""
    out, m = [], month_start(first)
    while m <= last:
        out.append(m)
        m = add_months(m, 1)
    return out
