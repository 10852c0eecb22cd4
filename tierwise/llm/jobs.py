"""Ready-made corpus jobs over a folder of tables.

Each takes (spark, data_dir), where ``data_dir`` holds the input tables as
``<name>.parquet``, applies one operator of this package to a whole table and
returns one row for each row (or query) of it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import (
    decontaminate,
    linededup,
    mixing,
    neardup,
    nearest,
    pagetext,
    quality,
    repeats,
    sharding,
    tokenfile,
)
from tierwise.session import stage, table_root
from tierwise.sources.tables import load

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand inside passages of the benchmark, with a digest of the items found."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_overlaps(docs, load(spark, data_dir, "benchmark"))
    hit = decontaminate.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, next to its source's size and target."""
    docs = load(spark, data_dir, "documents")
    small = stage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"),
                              mixing.plainness(F.col("text")).alias("plainness")), "mix-input")
    mixed = mixing.mix_sources(small, size=F.col("words"), quality=F.col("plainness"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def curve_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document along a Hilbert curve over source, language and length.

    Equal texts share a place on the curve, so only a cut between two shards can part them."""
    docs = load(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    small = stage(docs.select("doc_id", "source", "lang", size.alias("size"), F.octet_length("text").alias("n_bytes"),
                              F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                              F.xxhash64("text").alias("same_text")), "shard-input")
    ties = [F.col("same_text"), F.xxhash64("doc_id")]
    small = stage(sharding.with_shared_place(small, "same_text", ["source", "lang"]), "shard-places")
    sharded = sharding.shard_by_curve(small, ["source", "lang", "n_bytes"], 24, ties)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to files and returns what reading them back finds."""
    folder = f"{table_root(spark)}/token-files-{uuid.uuid4().hex}"
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = load(spark, data_dir, "documents")
    index = stage(tokenfile.write_token_files(docs, folder, path, END_OF_DOCUMENT), "token-index")
    return tokenfile.read_token_files(spark, tokenfile.file_starts(index))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return pagetext.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to, named by its smallest doc_id."""
    docs = load(spark, data_dir, "documents")
    return neardup.mark_near_duplicates(docs.select("doc_id", "text")).select("doc_id", "class_id", "class_size")


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document and which of them repeat an earlier line of the corpus, word for word or nearly."""
    docs = load(spark, data_dir, "documents")
    found = linededup.repeated_lines(docs)
    small = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("document"),
                        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    positions = F.coalesce("positions", F.array().cast("array<int>"))
    return small.join(found, "document", "left").select(
        "doc_id", "n_lines", F.size(positions).cast("long").alias("n_removed"), positions.alias("removed_lines"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every text stands in passages of 200 bytes or more that occur elsewhere, and what is left."""
    return repeats.digest_kept(repeats.find_repeats(load(spark, data_dir, "documents").select("doc_id", "text")))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_vectors(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels that are not held out."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))
