"""Streaming loaders: claim and encounter loads arriving as files.

Each stream reads a folder of load files with the table's declared schema,
keeps its progress in a checkpoint folder, and hands every micro-batch to the
same idempotent merges the batch loaders use (:mod:`tierwise.plans.ingest`).
A micro-batch that is run again after a restart (Structured Streaming's
``foreachBatch`` is at-least-once) therefore changes nothing, so a stream
stopped anywhere and restarted from its checkpoint ends with the same tables
as one uninterrupted run.  No event-time watermark is used: a claim loaded
months after its service date still updates its item and its month.

The daily encounter counts use Structured Streaming's own state: a
deduplication by encounter_id and a running aggregate per service date, both
kept in the checkpoint's state store; every micro-batch's changed day rows
replace the earlier ones in the published day table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierwise.plans.ingest import MONTH_ITEMS, TableSet, add_claims, add_month_spend, read_month_spend
from tierwise.sources.buckets import BucketStore
from tierwise.sources.snapshots import read_latest, write_snapshot
from tierwise.sources.tables import SCHEMAS

DAY_SPEND = T.DecimalType(28, 2)
DAILY_SCHEMA = T.StructType([
    T.StructField("service_date", T.DateType()),
    T.StructField("encounters", T.LongType()),
    T.StructField("er", T.LongType()),
    T.StructField("paid", DAY_SPEND),
])


def load_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet load files under ``source`` with ``table``'s
    declared schema (partition folder values, if any, are not columns)."""
    schema = SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source).select(*schema.names)


def each_batch(merge: Callable[[DataFrame], object]) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch)
        finally:
            batch.unpersist()
    return run


def start_stream(stream: DataFrame, handler, checkpoint: str, name: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def claims_stream(spark: SparkSession, source: str, tables: TableSet, checkpoint: str,
                  max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Upsert claim loads into the claims table (latest loaded_at per item wins),
    quarantining rows without member or service date."""
    stream = load_stream(spark, source, "claim_items", max_files_per_trigger)
    handler = each_batch(lambda batch: BucketStore(batch.sparkSession, tables.root).take(batch, add_claims))
    return start_stream(stream, handler, checkpoint, "claims_stream_ingest", once)


def month_spend_stream(spark: SparkSession, source: str, tables: TableSet, checkpoint: str,
                       max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep the member-by-month spend table current as claim loads arrive."""
    stream = load_stream(spark, source, "claim_items", max_files_per_trigger)
    handler = each_batch(lambda batch: BucketStore(batch.sparkSession, tables.root).take(
        batch.select(*MONTH_ITEMS.names), add_month_spend))
    return start_stream(stream, handler, checkpoint, "monthly_spend_stream", once)


def daily_counts(encounters: DataFrame) -> DataFrame:
    """Running per-day counts over a stream of encounter rows, each encounter once."""
    once = encounters.dropDuplicates(["encounter_id"])
    return once.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count(F.when(F.col("flg_er") == "S", 1)).alias("er"),
        F.sum("paid_total").cast(DAY_SPEND).alias("paid"),
    )


def replace_days(spark: SparkSession, tables: TableSet, changed: DataFrame) -> DataFrame:
    """Replace the rows of the days in ``changed`` in the day table.

    ``changed`` holds the complete new totals of those days, so applying it
    again gives the same table."""
    current = read_latest(spark, tables["daily"], DAILY_SCHEMA)
    kept = current.join(changed.select("service_date"), "service_date", "left_anti")
    return write_snapshot(kept.unionByName(changed.select(*DAILY_SCHEMA.names)), tables["daily"])


def daily_encounter_stream(spark: SparkSession, source: str, tables: TableSet, checkpoint: str,
                           max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Daily encounter, emergency-room and paid totals, kept in streaming state."""
    counts = daily_counts(load_stream(spark, source, "encounters", max_files_per_trigger))
    handler = each_batch(lambda batch: replace_days(batch.sparkSession, tables, batch))
    writer = (counts.writeStream.queryName("daily_encounter_stream").outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily(spark: SparkSession, tables: TableSet) -> DataFrame:
    return read_latest(spark, tables["daily"], DAILY_SCHEMA)
