"""Exactly-once writes from at-least-once micro-batches.

Each micro-batch is written under its own ``batch_id`` partition with
dynamic overwrite, so a batch replayed after a failure replaces its first
attempt. A message delivered again in a *later* batch is recognised by its
``(topic_partition, msg_offset)``: the batch's keys are looked up among those
stored by earlier batches, and what is found is left out. The offsets that
the batch spans in each topic partition are pushed to the scan as constants,
so the statistics of the sorted files rule out all but the files that can
hold a copy. Only a batch's own keys are shipped, never those stored so far.
No streaming state grows with the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.operators.lookup import BROADCAST_MAX_ROWS
from chorus.sources.messages import MESSAGE_KEY
from chorus.sources.store import BATCH_COLUMN, read_batches, table_exists


KEY_SCHEMA = "topic_partition int, msg_offset bigint"


def earlier_keys(batch: DataFrame, paths: list[str], batch_id: int | str) -> DataFrame | None:
    """Keys of ``batch`` already stored under another batch id in ``paths``."""
    spark = batch.sparkSession
    stored_paths = [path for path in paths if table_exists(spark, path)]
    if not stored_paths:
        return None
    # One row per topic partition.
    bounds = batch.groupBy("topic_partition").agg(F.min("msg_offset"), F.max("msg_offset"), F.count(F.lit(1))).collect()
    spanned = reduce(Column.__or__, [
        (F.col("topic_partition") == p) & F.col("msg_offset").between(lo, hi) for p, lo, hi, _ in bounds], F.lit(False))
    keys = batch.select(*MESSAGE_KEY).distinct()
    if sum(rows for *_, rows in bounds) <= BROADCAST_MAX_ROWS:
        keys = F.broadcast(keys)
    found = None
    for path in stored_paths:
        hits = read_batches(spark, path, KEY_SCHEMA).where(F.col(BATCH_COLUMN) != F.lit(str(batch_id))) \
            .where(spanned).select(*MESSAGE_KEY)
        found = hits if found is None else found.unionByName(hits)
    return found.join(keys, MESSAGE_KEY, "left_semi")


def unseen(batch: DataFrame, paths: list[str], batch_id: int | str, keys: DataFrame | None = None) -> DataFrame:
    """``batch`` without copies inside it and without keys stored earlier.

    ``keys`` may give the batch's keys where ``batch`` itself is costly to read.
    """
    seen = earlier_keys(batch if keys is None else keys, paths, batch_id)
    batch = batch.dropDuplicates(MESSAGE_KEY)
    return batch if seen is None else batch.join(seen, MESSAGE_KEY, "left_anti")
