"""Loaders: results against reference SQL, and the same table whatever the
batch boundaries, batch order or number of replays."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tierwise.plans import ingest
from tierwise.sources.tables import SCHEMAS, load
from tierwise.streaming import loads
from tests.conftest import check_against_sql, rows_of_spark, rows_of_sql, duck

CASES = [
    (ingest.claims_ingest_job, ingest.CLAIMS_INGEST_SQL),
    (ingest.encounters_ingest_job, ingest.ENCOUNTERS_INGEST_SQL),
    (ingest.enrollment_ingest_job, ingest.ENROLLMENT_INGEST_SQL),
    (ingest.member_scores_ingest_job, ingest.MEMBER_SCORES_INGEST_SQL),
    (ingest.member_month_spend_upsert_job, ingest.MEMBER_MONTH_SPEND_UPSERT_SQL),
    (ingest.csv_checkpoint_roundtrip_job, ingest.CSV_CHECKPOINT_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_against_sql(job(spark, path), sql, path)


def fresh_tables():
    return ingest.TableSet(tempfile.mkdtemp(prefix="tierwise-ingest-"))


def test_claims_replay_and_order_do_not_matter(spark, odd_dir):
    raw = load(spark, odd_dir, "claim_items")
    one = fresh_tables()
    once = rows_of_spark(ingest.upsert_claims(spark, one, raw))
    again = rows_of_spark(ingest.upsert_claims(spark, one, raw))
    assert once == again

    cut = dt.datetime(2021, 1, 1)
    early, late = ingest.load_batches(raw, [cut])
    two = fresh_tables()
    ingest.upsert_claims(spark, two, late)
    ingest.upsert_claims(spark, two, early)
    assert rows_of_spark(ingest.read_claims(spark, two)) == once

    q_one = rows_of_spark(ingest.read_claims(spark, one, ingest.QUARANTINED))
    q_two = rows_of_spark(ingest.read_claims(spark, two, ingest.QUARANTINED))
    assert q_one, "odd rows lacking member or date must be quarantined"
    assert len(q_one) == len(set(q_one))
    assert q_two == q_one
    three = fresh_tables()
    ingest.upsert_claims(spark, three, early)
    ingest.upsert_claims(spark, three, late)
    assert rows_of_spark(ingest.read_claims(spark, three, ingest.QUARANTINED)) == q_one


def test_claims_quarantine_holds_every_invalid_row_once(spark, odd_dir):
    tables = fresh_tables()
    ingest.upsert_claims(spark, tables, load(spark, odd_dir, "claim_items"))
    quarantined = ingest.read_claims(spark, tables, ingest.QUARANTINED)
    expected = rows_of_sql(duck(odd_dir), """
        SELECT DISTINCT * FROM claim_items WHERE member_code IS NULL OR service_date IS NULL
        UNION
        SELECT c.* FROM claim_items c JOIN (
          SELECT item_id FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) rn
                               FROM claim_items)
          WHERE rn = 1 AND (member_code IS NULL OR service_date IS NULL)) h USING (item_id)
    """, quarantined.columns)
    got = rows_of_spark(quarantined)
    assert len(got) == len(set(got))
    assert got == expected


@pytest.mark.parametrize("cuts", [[], [dt.datetime(2020, 7, 1)], [dt.datetime(2020, 3, 1), dt.datetime(2021, 2, 1)]])
def test_month_spend_equals_full_recomputation(spark, odd_dir, cuts):
    raw = load(spark, odd_dir, "claim_items")
    tables = fresh_tables()
    result = None
    for batch in ingest.load_batches(raw, cuts):
        result = ingest.merge_month_spend(spark, tables, batch)
    expected = rows_of_sql(duck(odd_dir), ingest.MEMBER_MONTH_SPEND_UPSERT_SQL, result.columns)
    assert rows_of_spark(result) == expected

    replay = ingest.merge_month_spend(spark, tables, ingest.load_batches(raw, cuts)[-1])
    assert rows_of_spark(replay) == expected


def test_stream_loads_wait_until_merging_pays_off(spark):
    root = tempfile.mkdtemp(prefix="tierwise-waiting-")
    schema = SCHEMAS["claim_items"]
    # Made-up items for the test: every load brings a new one and corrects item 0.
    for i in range(5):
        rows = [(item, "A", dt.date(2021, 1, 1), Decimal(i), "N", "N", "p", None, dt.datetime(2021, 1, 1 + i)) for item in (0, i + 1)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/feed")
    tables = ingest.TableSet(f"{root}/tables")
    loads.claims_stream(spark, f"{root}/feed", tables, f"{root}/checkpoint", max_files_per_trigger=1).awaitTermination()
    assert len(os.listdir(tables["claim_items"])) == 3  # merged after the first, second and fourth load
    assert {r.item_id: int(r.paid) for r in ingest.read_claims(spark, tables).collect()} == {0: 4, 1: 0, 2: 1, 3: 2, 4: 3, 5: 4}


def read_count(spark, folder):
    return len(rows_of_sql(duck(folder), ingest.CLAIMS_INGEST_SQL, ["item_id"]))


@pytest.mark.parametrize("table,upsert", [("encounters", ingest.upsert_encounters), ("enrollment", ingest.upsert_register),
                                          ("member_scores", ingest.upsert_scores)])
def test_loads_in_any_order_give_the_same_table(spark, odd_dir, table, upsert):
    raw = load(spark, odd_dir, table)
    once = rows_of_spark(upsert(spark, fresh_tables(), raw))
    parts = [raw.filter(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == i) for i in range(3)]
    tables = fresh_tables()
    for i in (2, 0, 1, 0):
        out = upsert(spark, tables, parts[i])
    assert rows_of_spark(out) == once


def test_register_keeps_text_exactly(spark, odd_dir):
    out = ingest.enrollment_ingest_job(spark, odd_dir)
    plans = {r.plan for r in out.select("plan").distinct().collect()}
    raw_plans = {r.plan for r in load(spark, odd_dir, "enrollment").select("plan").distinct().collect()}
    assert plans == raw_plans


def test_number_reading_is_plain_decimal(spark):
    from tierwise.functions.text import to_number
    texts = [" 52 ", "52.0", "NA", "", None, "52d", "0x1p3", "-3.5e1", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "age string")
    got = [r.n for r in df.select(to_number(F.col("age")).alias("n")).collect()]
    assert got == [52.0, 52.0, None, None, None, None, None, -35.0, 0.5]


def test_csv_roundtrip_keeps_null_apart_from_empty(spark):
    schema = SCHEMAS["enrollment"]
    # Made-up register rows for the test: NULL and '' ages, padded and accented text.
    rows = [
        ("m1", dt.date(2020, 1, 1), None, None, None, "SP", "Plano B ", "Saúde", dt.datetime(2020, 1, 1, 1, 2, 3, 456789)),
        ("m2", None, dt.date(2021, 1, 1), "", dt.date(1970, 5, 6), None, " x", "y", dt.datetime(2021, 6, 1)),
        (" m3", dt.date(2020, 2, 2), None, " 52 ", None, "RJ", "a,b\nc", 'q"uote', dt.datetime(2020, 2, 2)),
    ]
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(tempfile.mkdtemp(prefix="tierwise-csv-"), "out")
    back = ingest.csv_roundtrip(df, folder, schema)
    assert rows_of_spark(back) == rows_of_spark(df)
