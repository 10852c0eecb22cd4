"""Loading raw files into the current tables.

Every loader works on one *load batch* (a DataFrame of raw rows read with the
declared schema) and merges it into bucketed tables (see
:mod:`tierwise.sources.buckets`).  The stored table holds every different row that was ever
loaded, each marked as current, superseded or quarantined.  A load reads the buckets that
its keys belong to, marks their rows anew and replaces those buckets; the rest of the
table is neither read nor written.

What a row is marked with follows from all rows of its key, so applying the
same batch twice, applying batches in any order, or re-running a batch after a
stop all give the same table.  Marking uses aggregates and joins on the key, which combine
before the shuffle and can be split, so a key with very many rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions.text import to_number
from tierwise.session import stage, table_root
from tierwise.sources.buckets import BUCKET, BucketStore
from tierwise.sources.sinks import read_csv, write_csv
from tierwise.sources.tables import SCHEMAS, load

CLASSES = ["alto_risco", "medio_risco", "baixo_risco"]
PROB_SUM_TOLERANCE = 1e-5
MONTH_SPEND = T.DecimalType(28, 2)

MONTH_SPEND_SCHEMA = T.StructType([
    T.StructField("member_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("spend", MONTH_SPEND),
    T.StructField("items", T.LongType()),
])
# As stored: spend counts a missing amount as 0, and ``priced`` the items that have one.
MONTH_SUMS = T.StructType([*MONTH_SPEND_SCHEMA.fields, T.StructField("priced", T.LongType())])

# What the sums need of an item.
MONTH_ITEMS = T.StructType([SCHEMAS["claim_items"][c] for c in ("item_id", "member_code", "service_date", "paid", "loaded_at")])


@dataclass(frozen=True)
class TableSet:
    """Folder of the tables one loader maintains."""

    root: str

    def __getitem__(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def new_table_set(spark: SparkSession, name: str) -> TableSet:
    """A fresh folder for the tables of one run of a loader job."""
    return TableSet(f"{table_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")


# ---------------------------------------------------------------------------
# Merging a load into a bucketed table

STATE = T.StructField("load_state", T.StringType())
CURRENT, SUPERSEDED, QUARANTINED = "current", "superseded", "quarantined"


def merge_load(spark: SparkSession, tables: TableSet, name: str, batch: DataFrame, key: str,
               mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add a load to the table ``name`` and return its current rows."""
    store = BucketStore(spark, tables.root)
    add_load(store, name, stage(batch, f"{name}-load"), key, mark)
    store.commit()
    return read_state(BucketStore(spark, tables.root), name, batch.schema)


def add_load(store: BucketStore, name: str, batch: DataFrame, key: str, mark: Callable[[DataFrame], DataFrame]) -> None:
    """Add a load to the table ``name`` of ``store``, without a commit.

    ``mark`` gets all rows of the touched buckets and returns each different one with its ``load_state``."""
    buckets = store.touched(name, batch, key)
    rows = store.read(name, batch.schema, buckets).unionByName(batch)
    store.replace(name, mark(rows).select(*batch.columns, STATE.name), key, buckets)


def read_state(store: BucketStore, name: str, schema: T.StructType, state: str = CURRENT) -> DataFrame:
    """The rows of a loaded table that are in one state."""
    rows = store.read(name, T.StructType([*schema.fields, STATE]))
    return rows.filter(F.col(STATE.name) == state).drop(STATE.name)


def mark_versions(rows: DataFrame, key: str, version: str, valid: Column) -> DataFrame:
    """Per key the latest version is current and the others are superseded.

    Invalid rows are quarantined, and with an invalid latest version so is the whole key.
    Rows equal in key and version are copies; one stays."""
    rows = rows.dropDuplicates([key, version])
    latest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(version).alias("_latest"), F.max_by(valid, version).alias("_shown"))
    state = (F.when(~valid | ~F.col("_shown"), QUARANTINED).when(F.col(version) == F.col("_latest"), CURRENT)
             .otherwise(SUPERSEDED))
    return rows.join(latest, F.col(key).eqNullSafe(F.col("_key"))).select(*rows.columns, state.alias(STATE.name))


# ---------------------------------------------------------------------------
# Claim items


def claim_is_valid() -> Column:
    return F.col("member_code").isNotNull() & F.col("service_date").isNotNull()


def upsert_claims(spark: SparkSession, tables: TableSet, batch: DataFrame) -> DataFrame:
    """Merge one load of claim items; returns the current valid claims.

    An item whose latest version lacks member or date is not shown at all: quarantine holds it whole, next to
    each invalid row of other items.
    """
    schema = SCHEMAS["claim_items"]
    return merge_load(spark, tables, "claim_items", batch.select(*schema.names), "item_id",
                      mark_claims)


def mark_claims(rows: DataFrame) -> DataFrame:
    return mark_versions(rows, "item_id", "loaded_at", claim_is_valid())


def add_claims(store: BucketStore, batch: DataFrame) -> None:
    add_load(store, "claim_items", batch, "item_id", mark_claims)


def read_claims(spark: SparkSession, tables: TableSet, state: str = CURRENT) -> DataFrame:
    schema = SCHEMAS["claim_items"]
    return read_state(BucketStore(spark, tables.root).merge_waiting(schema, add_claims), "claim_items", schema, state)


def claims_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claim item files as one batch into a fresh claims table."""
    return upsert_claims(spark, new_table_set(spark, "claims"), load(spark, data_dir, "claim_items"))


# ---------------------------------------------------------------------------
# Encounters


def upsert_encounters(spark: SparkSession, tables: TableSet, batch: DataFrame) -> DataFrame:
    """Merge one load of encounters; a row without member is quarantined and hides nothing."""
    valid = F.col("member_code").isNotNull()

    def mark(rows: DataFrame) -> DataFrame:
        bad = rows.filter(~valid).distinct().withColumn(STATE.name, F.lit(QUARANTINED))
        return mark_versions(rows.filter(valid), "encounter_id", "loaded_at", valid).unionByName(bad)

    return merge_load(spark, tables, "encounters", batch.select(*SCHEMAS["encounters"].names), "encounter_id", mark)


def encounters_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_encounters(spark, new_table_set(spark, "encounters"), load(spark, data_dir, "encounters"))


# ---------------------------------------------------------------------------
# Member register


def with_age_years(register: DataFrame) -> DataFrame:
    """Add the numeric age read from the free-text age column, right after it."""
    at = register.columns.index("age") + 1
    return register.select(*register.columns[:at], to_number("age").alias("age_years"), *register.columns[at:])


def upsert_register(spark: SparkSession, tables: TableSet, batch: DataFrame) -> DataFrame:
    """Add a load of register rows; exact repeats collapse, differing rows all stay."""
    return merge_load(spark, tables, "register", with_age_years(batch), "member_code",
                      lambda rows: rows.distinct().withColumn(STATE.name, F.lit(CURRENT)))


def enrollment_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_register(spark, new_table_set(spark, "register"), load(spark, data_dir, "enrollment"))


# ---------------------------------------------------------------------------
# Published score tables


def score_is_valid(classes: Sequence[str] = CLASSES) -> Column:
    """Probabilities in [0, 1], summing to 1, and the class naming a largest one."""
    probs = [F.col(f"pred_{c}") for c in classes]
    in_range = [p.between(0.0, 1.0) for p in probs]
    total = probs[0]
    for p in probs[1:]:
        total = total + p
    top = F.greatest(*probs)
    class_prob = F.coalesce(*[F.when(F.col("pred_class") == c, F.col(f"pred_{c}")) for c in classes])
    ok = F.abs(total - 1.0) <= PROB_SUM_TOLERANCE
    for r in in_range:
        ok = ok & r
    return F.coalesce(ok & (class_prob == top), F.lit(False))


def mark_scores(rows: DataFrame) -> DataFrame:
    """Per member the latest valid score is current; several that differ at that time are quarantined, like invalid ones."""
    rows = rows.distinct()
    valid = score_is_valid()
    times = rows.filter(valid).groupBy("member_code", "scored_at").agg(F.count(F.lit(1)).alias("n"))
    latest = times.groupBy(F.col("member_code").alias("_key")).agg(F.max("scored_at").alias("_latest"), F.max_by("n", "scored_at").alias("_n"))
    state = (F.when(~valid, QUARANTINED).when(F.col("scored_at") < F.col("_latest"), SUPERSEDED)
             .when(F.col("_n") > 1, QUARANTINED).otherwise(CURRENT))
    return rows.join(latest, F.col("member_code").eqNullSafe(F.col("_key")), "left").withColumn(STATE.name, state)


def upsert_scores(spark: SparkSession, tables: TableSet, batch: DataFrame) -> DataFrame:
    """Merge a published score table; invalid rows and conflicting members go
    to quarantine, the score table keeps one valid row per member."""
    return merge_load(spark, tables, "scores", batch.select(*SCHEMAS["member_scores"].names), "member_code", mark_scores)


def member_scores_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_scores(spark, new_table_set(spark, "scores"), load(spark, data_dir, "member_scores"))


# ---------------------------------------------------------------------------
# Member-by-month spend, merged per load


def with_service_month(items: DataFrame) -> DataFrame:
    return items.withColumns({"year": F.year("service_date"), "month": F.month("service_date")})


def merge_month_spend(spark: SparkSession, tables: TableSet, batch: DataFrame) -> DataFrame:
    """Merge one load into the item table and the member-by-month spend table, and return the latter."""
    store = BucketStore(spark, tables.root)
    add_month_spend(store, stage(batch.select(*MONTH_ITEMS.names), "items-load"))
    store.commit()
    return read_month_spend(spark, tables)


def add_month_spend(store: BucketStore, batch: DataFrame) -> None:
    """Merge one load into both tables of ``store``, without a commit.

    A month's sums change by what the load's items add and by what their earlier versions had added (a
    correction may also move an item to another month).  So only the buckets of those items and of the
    months they are in are read and written.  Both tables change in one commit: a load that is repeated after a
    stop is counted once.

    An item that the load brought is written with the version it replaced, so that items the load left alone are not
    summed again.
    """
    buckets = store.touched("items", batch, "item_id")
    old = store.read("items", MONTH_ITEMS, buckets)
    rows = old.withColumn("loaded", F.lit(False)).unionByName(batch.withColumn("loaded", F.lit(True)))
    versions = Window.partitionBy(BUCKET, "item_id").orderBy(F.desc("loaded_at"))
    every = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.first(F.when(~F.col("loaded"), F.struct("member_code", "service_date", "paid")), ignorenulls=True).over(every)
    latest = (store.together("items", rows, "item_id").withColumns({"rank": F.row_number().over(versions), "known": known})
              .filter("rank = 1").withColumn("replaced", F.when(F.col("loaded"), F.col("known"))).drop("rank", "known"))
    items = store.replace("items", latest, "item_id", buckets).filter("loaded")
    before = items.filter("replaced IS NOT NULL").select("replaced.*")

    def sums(rows: DataFrame, sign: int) -> DataFrame:
        paid = F.coalesce("paid", F.lit(0).cast("decimal(18,2)"))
        return with_service_month(rows.filter(claim_is_valid())).select(
            "member_code", "year", "month", (paid * sign).cast(MONTH_SPEND).alias("spend"), F.lit(sign).cast("long").alias("items"),
            (F.col("paid").isNotNull().cast("long") * sign).alias("priced"))

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("member_code", "year", "month").agg(
            F.sum("spend").cast(MONTH_SPEND).alias("spend"), F.sum("items").alias("items"), F.sum("priced").alias("priced"))

    change = stage(total(sums(items, 1).unionByName(sums(before, -1))).filter("spend != 0 OR items != 0 OR priced != 0"), "month-change")
    months = store.touched("month_spend", change, "member_code")
    updated = total(store.read("month_spend", MONTH_SUMS, months).unionByName(change)).filter("items > 0")
    store.replace("month_spend", updated, "member_code", months)


def read_month_spend(spark: SparkSession, tables: TableSet) -> DataFrame:
    """Spend and items per member and month; spend is NULL where no item has an amount."""
    rows = BucketStore(spark, tables.root).merge_waiting(MONTH_ITEMS, add_month_spend).read("month_spend", MONTH_SUMS)
    return rows.withColumn("spend", F.when(F.col("priced") > 0, F.col("spend"))).select(*MONTH_SPEND_SCHEMA.names)


def load_batches(claims: DataFrame, cuts: Sequence) -> list[DataFrame]:
    """Split raw rows into load batches at the given load-time cut points."""
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.lit(hi))
        out.append(claims.filter(cond))
    return out


def yearly_cuts(claims: DataFrame) -> list:
    """New-year load times between the first and last load (a two-value aggregate)."""
    first, last = claims.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return []
    return [dt.datetime(y, 1, 1) for y in range(first.year + 1, last.year + 1)]


def member_month_spend_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the claim loads year by year into a member-by-month spend table."""
    claims = load(spark, data_dir, "claim_items")
    tables = new_table_set(spark, "month-spend")
    result = None
    for batch in load_batches(claims, yearly_cuts(claims)):
        result = merge_month_spend(spark, tables, batch)
    return result if result is not None else spark.createDataFrame([], MONTH_SPEND_SCHEMA)


# ---------------------------------------------------------------------------
# CSV hand-off


def csv_roundtrip(df: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as a CSV folder with header and read it back with ``schema``."""
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, schema)


def csv_checkpoint_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_table_set(spark, "csv-handoff")["enrollment"]
    return csv_roundtrip(load(spark, data_dir, "enrollment"), folder, SCHEMAS["enrollment"])


# ---------------------------------------------------------------------------
# Reference SQL over the raw tables

CLAIMS_INGEST_SQL = """
SELECT item_id, member_code, service_date, paid, flg_er, flg_inpatient, procedure_code, note, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) AS rn FROM claim_items)
WHERE rn = 1 AND member_code IS NOT NULL AND service_date IS NOT NULL
"""

ENCOUNTERS_INGEST_SQL = """
SELECT DISTINCT * FROM encounters WHERE member_code IS NOT NULL
"""

ENROLLMENT_INGEST_SQL = r"""
SELECT DISTINCT *,
  CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'),
                           '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
       THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age_years
FROM enrollment
"""

MEMBER_SCORES_INGEST_SQL = """
WITH valid AS (
  SELECT DISTINCT * FROM member_scores
  WHERE pred_alto_risco BETWEEN 0 AND 1 AND pred_medio_risco BETWEEN 0 AND 1
    AND pred_baixo_risco BETWEEN 0 AND 1
    AND abs(pred_alto_risco + pred_medio_risco + pred_baixo_risco - 1) <= 1e-5
    AND CASE pred_class WHEN 'alto_risco' THEN pred_alto_risco
                        WHEN 'medio_risco' THEN pred_medio_risco
                        WHEN 'baixo_risco' THEN pred_baixo_risco END
        = greatest(pred_alto_risco, pred_medio_risco, pred_baixo_risco)
), top AS (
  SELECT *, count(*) OVER (PARTITION BY member_code) AS n FROM valid
  WHERE scored_at = (SELECT max(scored_at) FROM valid v WHERE v.member_code = valid.member_code)
)
SELECT member_code, pred_class, pred_alto_risco, pred_medio_risco, pred_baixo_risco, scored_at
FROM top WHERE n = 1
"""

MEMBER_MONTH_SPEND_UPSERT_SQL = """
SELECT member_code, year(service_date) AS year, month(service_date) AS month,
       CAST(sum(paid) AS DECIMAL(28,2)) AS spend, count(*) AS items
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) AS rn FROM claim_items)
WHERE rn = 1 AND member_code IS NOT NULL AND service_date IS NOT NULL
GROUP BY 1, 2, 3
"""

CSV_CHECKPOINT_ROUNDTRIP_SQL = "SELECT * FROM enrollment"
