"""Snapshot tables: every write is a new folder, readers take the newest
committed one.

A table is a folder holding one sub-folder per write, ``v<sequence>-<id>``.
Spark's file committer writes ``_SUCCESS`` into a folder only when the whole
write job has committed, so a write cut off by a lost driver or a stop leaves
a folder without the marker, which readers skip.  Nothing is ever overwritten
or deleted: a rerun after a stop simply writes the next snapshot.  This keeps
upserts restartable on any Hadoop file system (HDFS, object stores, local)
without a table format; a deployment with a MERGE-capable table format can
swap :func:`write_snapshot` / :func:`read_latest` for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _snapshots(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """(sequence, path, committed) of every snapshot folder of ``table``."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("v") or "-" not in name:
            continue
        seq = name[1:].split("-", 1)[0]
        if not seq.isdigit():
            continue
        committed = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER))
        out.append((int(seq), status.getPath().toString(), committed))
    return sorted(out)


def latest_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed snapshot, or None for a new table."""
    committed = [p for _, p, ok in _snapshots(spark, table) if ok]
    return committed[-1] if committed else None


def read_latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot of ``table``; an empty frame for a new table."""
    path = latest_path(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_all(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of every committed snapshot of ``table``, for tables whose writes add up."""
    paths = [p for _, p, ok in _snapshots(spark, table) if ok]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_snapshot(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next snapshot of ``table`` and return it read back."""
    spark = df.sparkSession
    existing = _snapshots(spark, table)
    seq = existing[-1][0] + 1 if existing else 1
    path = f"{table.rstrip('/')}/v{seq:08d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_part(df: DataFrame, table: str, part: str) -> DataFrame:
    """Write ``df`` as the new content of one part of ``table`` (a month, for example) and return it read back.

    Every part has snapshots of its own, so the other parts are neither read nor written, and a write
    that is cut off leaves the part as it was."""
    return write_snapshot(df, f"{table.rstrip('/')}/part={part}")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, root = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()) if fs.exists(root) else []


def read_parts(spark: SparkSession, table: str, schema: T.StructType) -> dict[str, DataFrame]:
    """The newest committed snapshot of every part of ``table``, by part."""
    parts = [name for name in subfolders(spark, table) if name.startswith("part=")]
    newest = {part.removeprefix("part="): latest_path(spark, f"{table.rstrip('/')}/{part}") for part in parts}
    return {part: spark.read.schema(schema).parquet(path) for part, path in newest.items() if path}
