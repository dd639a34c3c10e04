"""Reading the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables of a data folder, one Parquet dataset each.
TABLE_NAMES = (
    "status_messages",
    "posts",
    "gazetteer",
    "geocodes",
    "sentiment_lexicon",
    "pos_lexicon",
    "stop_words",
    "plain_texts",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))
