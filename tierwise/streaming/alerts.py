"""Spend alerts: the first moment at which the claims loaded so far put a member's month above a limit.

What a member's month costs changes with every load: new items add to it, and a correction takes back what the item's earlier
version had added, in whatever month that was.  Three bucketed tables keep this history: the versions of
every item, the changes to each member's months by load time, and the alerts.  New loads wait beside
them until merging pays off, and readers count them in; a merge reads and writes only the buckets of its items and their members, all in one commit.  Alerts follow from the whole history of changes, so late rows, copies, batch boundaries and
restarts make no difference, and an alert outlives the corrections that bring the sum down.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierwise.plans.ingest import MONTH_SPEND, TableSet
from tierwise.session import stage
from tierwise.sources.buckets import BucketStore
from tierwise.sources.tables import SCHEMAS
from tierwise.streaming.loads import each_batch, load_stream, start_stream

LIMIT = Decimal("10000.00")
# Earlier service dates are placeholders.
FIRST_DATE = dt.date(2000, 1, 1)

VERSIONS = T.StructType([SCHEMAS["claim_items"][c] for c in ("item_id", "loaded_at", "member_code", "service_date", "paid")])
LOADED_AT = SCHEMAS["claim_items"]["loaded_at"].dataType
CHANGES = T.StructType([T.StructField("member_code", T.StringType()), T.StructField("month", T.DateType()),
                        T.StructField("loaded_at", LOADED_AT), T.StructField("spend", MONTH_SPEND)])
ALERTS = T.StructType([T.StructField("member_code", T.StringType()), T.StructField("month", T.DateType()),
                       T.StructField("alerted_at", LOADED_AT), T.StructField("spend", MONTH_SPEND)])


def spend_changes(versions: DataFrame) -> DataFrame:
    """What each version of an item adds to its member's month when it is loaded, and takes back when the next one is."""
    following = F.lead("loaded_at").over(Window.partitionBy("item_id").orderBy("loaded_at"))
    counted = (versions.withColumn("until", following)
               .filter(F.col("member_code").isNotNull() & F.col("paid").isNotNull() & (F.col("service_date") >= F.lit(FIRST_DATE)))
               .withColumn("month", F.trunc("service_date", "month")))
    steps = F.array(F.struct(F.col("loaded_at").alias("at"), F.col("paid").cast(MONTH_SPEND).alias("spend")),
                    F.struct(F.col("until").alias("at"), (-F.col("paid")).cast(MONTH_SPEND).alias("spend")))
    return (counted.select("member_code", "month", F.explode(steps).alias("step"))
            .select("member_code", "month", F.col("step.at").alias("loaded_at"), "step.spend").filter("loaded_at IS NOT NULL"))


def total_changes(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("member_code", "month", "loaded_at").agg(F.sum("spend").cast(MONTH_SPEND).alias("spend"))
            .filter("spend <> 0"))


def first_alerts(changes: DataFrame, limit: Decimal = LIMIT) -> DataFrame:
    """The earliest load time at which each member's month is above the limit, and the sum at that time.

    ``changes`` has one row for each member, month and load time.  Sums run over load days first and then within
    each day, so a month with very many changes is spread over its days.
    """
    key = ["member_code", "month"]
    dated = changes.withColumn("day", F.to_date("loaded_at"))
    days = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = dated.groupBy(*key, "day").agg(F.sum("spend").alias("added")).select(
        *key, "day", F.coalesce(F.sum("added").over(days), F.lit(0)).alias("opening"))
    within = Window.partitionBy(*key, "day").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    running = (dated.withColumn("spend", F.sum("spend").over(within)).join(opening, [*key, "day"])
               .withColumn("spend", (F.col("opening") + F.col("spend")).cast(MONTH_SPEND)))
    return (running.filter(F.col("spend") > F.lit(limit)).groupBy(*key)
            .agg(F.min("loaded_at").alias("alerted_at"), F.min_by("spend", "loaded_at").alias("spend")))


def add_alerts(store: BucketStore, batch: DataFrame, limit: Decimal = LIMIT) -> None:
    """Merge one load of item versions into the three tables of ``store``, without a commit."""
    items = store.touched("versions", batch, "item_id")
    old = store.read("versions", VERSIONS, items)
    versions = store.replace("versions", old.unionByName(batch).dropDuplicates(["item_id", "loaded_at"]), "item_id", items)
    taken_back = spend_changes(old).withColumn("spend", (-F.col("spend")).cast(MONTH_SPEND))
    change = stage(total_changes(spend_changes(versions).unionByName(taken_back)), "spend-changes")
    members = {name: store.touched(name, change, "member_code") for name in ("changes", "alerts")}
    changes = store.replace("changes", total_changes(store.read("changes", CHANGES, members["changes"]).unionByName(change)),
                            "member_code", members["changes"])
    store.replace("alerts", first_alerts(changes, limit), "member_code", members["alerts"])


def read_alerts(spark: SparkSession, tables: TableSet, limit: Decimal = LIMIT) -> DataFrame:
    """All alerts so far; ``limit`` is the one that the stream has."""
    return BucketStore(spark, tables.root).merge_waiting(VERSIONS, partial(add_alerts, limit=limit)).read("alerts", ALERTS)


def spend_alert_stream(spark: SparkSession, source: str, tables: TableSet, checkpoint: str,
                       max_files_per_trigger: int | None = None, once: bool = True, limit: Decimal = LIMIT) -> StreamingQuery:
    """Keep the alert table current as claim loads arrive."""
    stream = load_stream(spark, source, "claim_items", max_files_per_trigger)
    handler = each_batch(lambda batch: BucketStore(batch.sparkSession, tables.root).take(
        batch.select(*VERSIONS.names), partial(add_alerts, limit=limit)))
    return start_stream(stream, handler, checkpoint, "spend_alert_stream", once)


# Reference SQL: the alerts over all loads at once, with a limit of 10000.

SPEND_ALERTS_SQL = """
WITH versions AS (
  SELECT DISTINCT ON (item_id, loaded_at) item_id, loaded_at, member_code, service_date, paid
  FROM claim_items
),
spans AS (
  SELECT member_code, date_trunc('month', service_date)::DATE AS month, paid, service_date, loaded_at AS since,
    lead(loaded_at) OVER (PARTITION BY item_id ORDER BY loaded_at) AS until
  FROM versions
),
counted AS (SELECT * FROM spans WHERE member_code IS NOT NULL AND paid IS NOT NULL AND service_date >= DATE '2000-01-01'),
moments AS (SELECT member_code, month, since AS moment FROM counted
            UNION SELECT member_code, month, until FROM counted WHERE until IS NOT NULL),
sums AS (
  SELECT m.member_code, m.month, moment, sum(paid) AS spend
  FROM moments m JOIN counted c ON c.member_code = m.member_code AND c.month = m.month AND since <= moment AND (until IS NULL OR until > moment)
  GROUP BY ALL HAVING sum(paid) > 10000
)
SELECT member_code, month, min(moment) AS alerted_at, arg_min(spend, moment)::DECIMAL(28,2) AS spend FROM sums GROUP BY ALL
"""
