"""The corpus pipeline: from raw documents to a mixed, sharded training set.

Each stage works on all documents that the one before it kept.  Its result is written as
Parquet under the session's checkpoint folder and read back, so a stage that fails is repeated
alone and no stage depends on the executors that ran an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.llm import decontaminate, mixing, neardup, quality, sharding
from tierwise.session import stage
from tierwise.sources.tables import load


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, load(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark text."""
    return decontaminate.remove_contaminated(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for."""
    return mixing.take_mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded training set made from ``documents`` in ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name)
    return docs
