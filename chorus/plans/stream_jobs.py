"""Jobs over the raw message table ``status_messages``.

Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import audience, coordination, discussed, influence, normalize, stream_stats
from chorus.sources import messages as msgs
from chorus.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_messages")


def decode_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return msgs.decode_statuses(_messages(spark, data_dir))


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msgs.dedupe_messages(_messages(spark, data_dir))


def filter_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.filter_languages(_messages(spark, data_dir))


def classify_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.classify_statuses(_messages(spark, data_dir))


def condense_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.condense_statuses(_messages(spark, data_dir))


def reply_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.branch_posts(_messages(spark, data_dir), "reply")


def reply_quote_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.branch_posts(_messages(spark, data_dir), "reply_quote")


def retweeted_quote_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.branch_posts(_messages(spark, data_dir), "retweeted_quote")


def quote_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain quotes as intended; the stored table of the original drops them."""
    return normalize.branch_posts(_messages(spark, data_dir), "quote", mode="corrected")


def bare_retweet_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.branch_posts(_messages(spark, data_dir), "retweet")


def normalize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_statuses(_messages(spark, data_dir))


def normalize_statuses_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_statuses(_messages(spark, data_dir), mode="corrected")


def discussion_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.discussion_audience(_messages(spark, data_dir))


def route_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.route_by_location(_messages(spark, data_dir))


def conform_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.conform_posts(_messages(spark, data_dir))


def embedded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.embedded_links(_messages(spark, data_dir))


def flag_factchecks(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.flag_factchecks(_messages(spark, data_dir))


def flag_factchecks_all_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.flag_factchecks_all_links(_messages(spark, data_dir))


def rejected_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.rejected_statuses(_messages(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_stats.arrival_lag(_messages(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_stats.duplicate_deliveries(_messages(spark, data_dir))


def missing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_stats.missing_offsets(_messages(spark, data_dir))


def discussed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return discussed.discussed_posts(_messages(spark, data_dir))


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return influence.influential_accounts(_messages(spark, data_dir))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordination.coordinated_accounts(_messages(spark, data_dir))
