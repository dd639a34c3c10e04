"""Health of the raw message stream: repeated deliveries and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chorus.sources.messages import MESSAGE_KEY, decode

LATE_AFTER_SECONDS = 3600


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Per partition: deliveries, distinct offsets and the repeats between.

    Offsets are first made distinct per partition (a shuffle on both keys,
    so a busy partition is spread over tasks), then counted per partition.
    """
    per_offset = messages.groupBy("topic_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy("topic_partition").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("messages"),
    ).withColumn("repeated", F.col("deliveries") - F.col("messages"))


def arrival_lag(messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC hour of arrival: statuses, late ones and the largest lag."""
    decoded = decode(messages).where(F.col("is_status") & F.col("created_at").isNotNull()) \
        .select(*MESSAGE_KEY, "received_at", "created_at").dropDuplicates(MESSAGE_KEY)
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1e6)
    return decoded.withColumn("lag", lag).groupBy(
        F.date_trunc("hour", "received_at").alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > late_after_seconds).cast("bigint").alias("late"),
        F.max("lag").alias("max_lag_seconds"),
    )


# Offsets of one partition that are compared in one group.
OFFSET_BLOCK = 1 << 20


def missing_offsets(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of offsets that no message of a partition has, and the arrivals around them.

    Offsets are compared with the one before inside blocks of bounded size,
    so a busy partition is no single task. Between blocks only their first
    and last messages are compared. What lies before a partition's smallest
    or after its largest offset is not missing.
    """
    arrived = messages.groupBy("topic_partition", "msg_offset").agg(F.min("received_at").alias("received_at")) \
        .withColumn("block", F.floor(F.col("msg_offset") / block))
    inside = _gaps(arrived, Window.partitionBy("topic_partition", "block").orderBy("msg_offset"))
    ends = arrived.groupBy("topic_partition", "block").agg(
        F.min(F.struct("msg_offset", "received_at")).alias("first"), F.max(F.struct("msg_offset", "received_at")).alias("last"))
    # The end of a block and the start of the next; pairs within a block are not compared again.
    borders = ends.select("topic_partition", F.col("first.*"), F.lag("last").over(
        Window.partitionBy("topic_partition").orderBy("block")).alias("before"))
    return inside.unionByName(_runs(borders))


def _gaps(arrived: DataFrame, window: WindowSpec) -> DataFrame:
    return _runs(arrived.withColumn("before", F.lag(F.struct("msg_offset", "received_at")).over(window)))


def _runs(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("msg_offset") > F.col("before.msg_offset") + 1).select(
        "topic_partition", (F.col("before.msg_offset") + 1).alias("first_missing"), (F.col("msg_offset") - 1).alias("last_missing"),
        F.col("before.received_at").alias("received_before"), F.col("received_at").alias("received_after"))
