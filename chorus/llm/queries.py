"""Corpus jobs over a folder of Parquet tables, each ``(spark, data_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import (
    caps,
    decontaminate,
    minhash,
    online_packing,
    packing,
    passages,
    quality,
    search,
    secrets,
    toxicity,
    urlfilter,
    warc,
    whitening,
)
from chorus.sources.tables import read_table

# The crawl's rules: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
CAPTURE_DATE = "2026-01-01T00:00:00Z"

TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, whose labels no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of every document, with the forest's verdict."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def _scored(spark: SparkSession, data_dir: str, scores: Callable[..., DataFrame], threshold: float) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return scores(read_table(spark, data_dir, "documents"), labels).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return _scored(spark, data_dir, toxicity.toxicity_scores, TOXIC_FROM)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return _scored(spark, data_dir, quality.quality_scores, GOOD_FROM)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs are at least 80% the same."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2) \
        .withColumnRenamed("id", "doc_id")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file()).withColumnRenamed("id", "doc_id")


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by cosines of at least 0.95."""
    return caps.near_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides about each page's address, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlfilter.judge_urls(read_table(spark, data_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read every record back."""
    return warc.read_archives(warc.write_archives(read_table(spark, data_dir, "pages"), CAPTURE_DATE)) \
        .withColumnRenamed("id", "page_id")


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    return passages.remove_repeated(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that are most like each benchmark item."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")) \
        .withColumnRenamed("id", "doc_id")


def pack_short_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of up to 1024 tokens."""
    return online_packing.pack_stream(read_table(spark, data_dir, "documents"), tokenizer_file()).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every vector, a row for each.

    ``deviation`` is NULL where it exceeds a long.
    """
    made = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return made.select("*", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), "n",
        F.col("deviation").try_cast("bigint").alias("deviation"), F.col("value").alias("whitened"),
        F.get("explained", "place").alias("explained"), "identity_error")
