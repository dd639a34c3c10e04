"""Stream sources for the raw message log and the stored posts.

In production the messages come from Kafka; :func:`kafka_messages` maps a
subscription to the message columns. :func:`file_messages` and
:func:`file_posts` read the same columns from Parquet files landing in a
folder, which is also how a stored table is replayed as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.schemas import POSTS_DDL, STATUS_MESSAGES_DDL


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest",
                   max_offsets_per_trigger: int = 500_000, fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to a topic; needs the Spark Kafka connector on the classpath.

    A micro-batch takes at most ``max_offsets_per_trigger`` messages, also
    when the job catches up after a pause. Messages that expired before they
    were read stop the job, unless ``fail_on_data_loss`` is False.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("msg_value"),
    )


def file_messages(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Messages from Parquet files landing in ``folder``, a few files per batch."""
    return (spark.readStream.schema(STATUS_MESSAGES_DDL)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(folder))


def file_posts(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(POSTS_DDL)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(folder))


def land_files(df: DataFrame, folder: str, files: int, order_by: str) -> None:
    """Append ``df`` to ``folder`` as ``files`` Parquet files cut by ``order_by``.

    Used to replay a stored table as a stream: each file becomes one
    micro-batch under ``maxFilesPerTrigger=1``.
    """
    df.repartitionByRange(files, order_by).sortWithinPartitions(order_by) \
        .write.mode("append").parquet(folder)
