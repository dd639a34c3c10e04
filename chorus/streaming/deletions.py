"""Honouring delete notices: what an author deletes is removed and stays out.

A notice can arrive before its status or long after. Notices are kept, so
that a status that comes later is not stored; and each batch's notices are
looked up among the stored rows, of which only the batches that hold one are
written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.lookup import maybe_broadcast
from chorus.operators.normalize import classified_messages
from chorus.session import stored
from chorus.sources.messages import MESSAGE_KEY, is_one_object
from chorus.sources.store import BATCH_COLUMN, read_batches, write_batches
from chorus.streaming.exactly_once import unseen

KEPT = "topic_partition int, msg_offset bigint, status_id bigint, id bigint, text string"


def delete_notices(messages: DataFrame) -> DataFrame:
    """``(deleted)``: the distinct ids of statuses that were deleted."""
    notice = F.from_json("msg_value", "delete struct<status: struct<id: bigint>>")
    return messages.where(F.col("msg_value").contains('"delete"') & is_one_object(F.col("msg_value"))) \
        .select(notice["delete"]["status"]["id"].alias("deleted")).where("deleted IS NOT NULL").distinct()


class DeletionAwareStore:
    """Stored reactions without those whose status was deleted.

    A row goes when a notice names its message's own status, or the id that
    it is stored under, which is another for the repost of a quote. Rows that
    only refer to a deleted post stay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path, self.notices_path = f"{root}/rows", f"{root}/notices"

    def rows(self) -> DataFrame:
        """The stored rows that remain."""
        # Rows without a key only keep the place of a batch that lost all of its own.
        return read_batches(self.spark, self.rows_path, KEPT).where("msg_offset IS NOT NULL")

    def notices(self) -> DataFrame:
        return read_batches(self.spark, self.notices_path, "deleted bigint").select("deleted").distinct()

    def apply(self, messages: DataFrame, batch_id: int | str) -> None:
        """Take in a batch; one that is repeated changes nothing.

        Messages that an earlier batch stored are not stored again.
        """
        write_batches(delete_notices(messages), self.notices_path, batch_id)
        new = classified_messages(messages, extra=["status_id"]).where("reject_reason IS NULL") \
            .select(*MESSAGE_KEY, "status_id", "id", "text")
        new = unseen(new, [self.rows_path], batch_id, keys=messages)
        # All notices so far are shuffled, as shipping them with each batch would grow with the log.
        write_batches(_without(new, self.notices().hint("merge")), self.rows_path, batch_id)
        self.purge(read_batches(self.spark, self.notices_path, "deleted bigint")
                   .where(F.col(BATCH_COLUMN) == str(batch_id)).select("deleted"))

    def purge(self, notices: DataFrame) -> None:
        """Remove the rows that ``notices`` name; other batches keep their files."""
        named = maybe_broadcast(notices.distinct())
        hit = self.rows().select(BATCH_COLUMN, F.explode(F.array("status_id", "id")).alias("deleted")).join(named, "deleted", "left_semi")
        # Batch names only, of those that change.
        touched = [r[0] for r in hit.select(BATCH_COLUMN).distinct().collect()]
        if not touched:
            return
        left = _without(self.rows().where(F.col(BATCH_COLUMN).isin(touched)), named)
        places = self.spark.createDataFrame([(None,) * 5 + (name,) for name in touched], f"{KEPT}, {BATCH_COLUMN} string")
        # The rows are read from the files that they replace, so they are kept elsewhere first.
        write_batches(stored(left.unionByName(places), "purged"), self.rows_path, F.col(BATCH_COLUMN))


def _without(rows: DataFrame, notices: DataFrame) -> DataFrame:
    for column in ("status_id", "id"):
        rows = rows.join(notices.withColumnRenamed("deleted", column), column, "left_anti")
    return rows
