"""Declared schemas of the input tables and the reader that applies them.

Reading with a declared schema (instead of trusting whatever the files say)
keeps every job's column types fixed: money is ``decimal(18,2)`` so sums do not
depend on the order rows are added in, service dates are ``date`` and load
times ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "claim_items": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("member_code", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("paid", MONEY),
        T.StructField("flg_er", T.StringType()),
        T.StructField("flg_inpatient", T.StringType()),
        T.StructField("procedure_code", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "encounters": T.StructType([
        T.StructField("encounter_id", T.LongType()),
        T.StructField("member_code", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("flg_onco", T.StringType()),
        T.StructField("flg_dialysis", T.StringType()),
        T.StructField("flg_hemodialysis", T.StringType()),
        T.StructField("flg_chemo", T.StringType()),
        T.StructField("flg_radio", T.StringType()),
        T.StructField("flg_home", T.StringType()),
        T.StructField("flg_er", T.StringType()),
        T.StructField("visits", T.IntegerType()),
        T.StructField("paid_total", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "enrollment": T.StructType([
        T.StructField("member_code", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("age", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("portfolio", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "member_scores": T.StructType([
        T.StructField("member_code", T.StringType()),
        T.StructField("pred_class", T.StringType()),
        T.StructField("pred_alto_risco", T.DoubleType()),
        T.StructField("pred_medio_risco", T.DoubleType()),
        T.StructField("pred_baixo_risco", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]),
    "score_runs": T.StructType([
        T.StructField("member_code", T.StringType()),
        T.StructField("anchor_month", T.DateType()),
        T.StructField("pred_class", T.StringType()),
        T.StructField("pred_alto_risco", T.DoubleType()),
        T.StructField("pred_medio_risco", T.DoubleType()),
        T.StructField("pred_baixo_risco", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]),
    "study_encounters": T.StructType([
        T.StructField("member_code", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("study_group", T.StringType()),
    ]),
    "gems": T.StructType([
        T.StructField("gem_id", T.LongType()),
        T.StructField("carat", T.DoubleType()),
        T.StructField("cut", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("clarity", T.StringType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("table_pct", T.DoubleType()),
        T.StructField("price", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
