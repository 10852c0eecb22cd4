"""Spend alerts over a stream of small loads, with corrections, late rows, copies and a restart."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tierwise.plans.ingest import TableSet
from tierwise.sources.tables import SCHEMAS
from tierwise.streaming import alerts


def claim_rows(spark, rows):
    short = spark.createDataFrame(
        [(item, dt.datetime(2021, 1, loaded, 12), member, date, Decimal(paid) if paid else None) for item, loaded, member, date, paid in rows],
        alerts.VERSIONS)
    return short.select(*[F.col(f.name) if f.name in short.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS["claim_items"]])


def test_alerts_survive_corrections_and_restarts(spark):
    january, february = dt.date(2021, 1, 5), dt.date(2021, 2, 1)
    first = [(1, 5, "A", january, "9000"), (2, 6, "A", january, "1000"),  # exactly the limit: no alert
             (3, 6, "B", january, "12000"), (4, 7, "C", dt.date(1900, 1, 1), "50000"), (5, 7, None, january, "50000"),
             (6, 7, "C", january, None)]
    second = [(3, 8, "B", january, "10"),  # corrected after its alert, which stays
              (2, 9, "A", january, "1000.01"), (1, 10, "A", february, "9000"),
              (7, 11, "A", february, "2000"), (7, 11, "A", february, "2000")]
    root = tempfile.mkdtemp(prefix="tierwise-alerts-")
    tables = TableSet(f"{root}/tables")
    for load in (first, second, first):  # the last one repeats rows that were loaded before
        claim_rows(spark, load).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        alerts.spend_alert_stream(spark, f"{root}/feed", tables, f"{root}/checkpoint").awaitTermination()
    found = {(r.member_code, r.month.isoformat()): (r.alerted_at.day, r.spend) for r in alerts.read_alerts(spark, tables).collect()}
    assert found == {("B", "2021-01-01"): (6, Decimal("12000.00")), ("A", "2021-01-01"): (9, Decimal("10000.01")),
                     ("A", "2021-02-01"): (11, Decimal("11000.00"))}
