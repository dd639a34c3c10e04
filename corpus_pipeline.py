"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and writes its
result as Parquet to the cluster's shared folder, so a lost executor or a
failed stage never costs an earlier one. All stages but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import decontaminate, minhash, packing, queries, secrets, toxicity
from chorus.session import new_work_dir, stored
from chorus.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``id`` is not in ``rejected``.

    The ids are written first: Spark then knows their size, and where they
    fit in a broadcast, no text has to move. A document without an id can't
    be named by them and stays; rows that share an id go together.
    """
    ids = stored(rejected.select(F.col("id").alias("doc_id")), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = read_table(spark, data_dir, "labels").where(~queries.held_out())
    return _without(docs, toxicity.toxicity_scores(docs, labels).where(F.col("score") >= queries.TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return _without(docs, minhash.near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _without(docs, decontaminate.contamination(docs, benchmark).where("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    clean = secrets.redact(docs, secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack(docs, queries.tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
