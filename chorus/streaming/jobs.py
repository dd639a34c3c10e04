"""Continuous jobs: land the raw log, ingest it, and keep metrics current.

Every job is a ``foreachBatch`` over a stream with a checkpoint location, so
a stopped or failed query restarts where it left off; the batch functions
write idempotently (see :mod:`chorus.streaming.exactly_once`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.geo import distinct_locations, unplaced_locations
from chorus.operators.lookup import maybe_broadcast
from chorus.operators.metrics import NEWS_COLUMNS, SUMMARY_DDL, merge_summaries, news, news_summaries, summary_metrics
from chorus.operators.reactions import REACTION_COLUMNS, original, participation_entries
from chorus.plans.ingest import STORED_COLUMNS, Lookups, classify_unique, enrich, rejects
from chorus.schemas import POSTS_DDL
from chorus.session import stored_meanwhile
from chorus.sources.leveled import SLOTS, WRITTEN, LeveledTable
from chorus.sources.messages import MESSAGE_KEY
from chorus.sources.store import read_batches, write_batches
from chorus.streaming.addresses import AddressBook
from chorus.streaming.exactly_once import KEY_SCHEMA, earlier_keys, unseen

WINDOW_COUNTS = "window_start timestamp, window_end timestamp, original bigint, rows bigint"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- raw log ---------------------------------------------------------------

def archive_batch(batch: DataFrame, batch_id: int, raw_path: str) -> None:
    """Land one micro-batch of messages, each message once overall."""
    fresh = unseen(batch.select("topic_partition", "msg_offset", "received_at", "msg_value"),
                   [raw_path], batch_id)
    write_batches(fresh, raw_path, batch_id, sort_by=MESSAGE_KEY)


def archive_stream(messages: DataFrame, raw_path: str, checkpoint: str,
                   available_now: bool = True):
    return _run(messages, lambda df, bid: archive_batch(df, bid, raw_path), checkpoint,
                available_now)


# -- ingest ----------------------------------------------------------------

def ingest_batch(batch: DataFrame, batch_id: int, lookups: Lookups, posts_path: str,
                 rejects_path: str, mode: str = "original", model_factory=None, classifier_factory=None,
                 addresses: AddressBook | None = None) -> None:
    """Ingest one micro-batch: stored rows and rejects, each message once.

    With ``addresses``, places that no gazetteer token names are asked for
    there, instead of being looked up in the table of resolver answers.
    """
    # Copies inside the batch are dropped once they are flat; until then rows only move to where that happens.
    fresh = batch.repartition(*MESSAGE_KEY)
    seen = earlier_keys(batch, [posts_path, rejects_path], batch_id)
    if seen is not None:
        fresh = fresh.join(seen, MESSAGE_KEY, "left_anti")
    with stored_meanwhile(classify_unique(fresh, mode), "classified") as classified:
        kept = classified.where(F.col("reject_reason").isNull())
        if addresses is not None:
            addresses.ask(unplaced_locations(distinct_locations(kept), lookups.gazetteer), batch_id)
            lookups = replace(lookups, geocodes=addresses.answers())
        stored = enrich(kept, lookups, model_factory, classifier_factory)
        write_batches(stored, posts_path, batch_id, sort_by=MESSAGE_KEY)
        write_batches(rejects(classified), rejects_path, batch_id, sort_by=MESSAGE_KEY)


def ingest_stream(messages: DataFrame, lookups: Lookups, posts_path: str, rejects_path: str,
                  checkpoint: str, mode: str = "original", available_now: bool = True,
                  model_factory=None):
    """``model_factory`` makes the classifier that scores texts, once per task."""
    def handle(df: DataFrame, bid: int) -> None:
        ingest_batch(df, bid, lookups, posts_path, rejects_path, mode, model_factory)

    return _run(messages, handle, checkpoint, available_now)


def read_stored(spark: SparkSession, posts_path: str) -> DataFrame:
    return read_batches(spark, posts_path, f"{KEY_SCHEMA}, {POSTS_DDL}").select(*STORED_COLUMNS)


# -- live metrics ------------------------------------------------------------

def created_day() -> F.Column:
    """The calendar day a post was created, or ``undated``."""
    return F.coalesce(F.date_format("created_at", "yyyy-MM-dd"), F.lit("undated"))


class MetricsStore:
    """A metrics table that each batch of posts brings up to date.

    The metrics count distinct rows, so the store remembers the entries counted
    so far, by the day they were created. A batch is compared with the entries
    of its own days only. What is new is added to the stored metrics of the
    discussed posts it touches; all others stay as they are. Batches are
    numbered without gaps; one that was applied before is recognised, so a job
    may stop between any two writes and repeat a batch.
    """

    def __init__(self, spark: SparkSession, root: str, slots: int = SLOTS):
        self.spark = spark
        root = root.rstrip("/")
        types = dict(part.split(" ", 1) for part in POSTS_DDL.split(", ")) | {"original": "bigint"}
        schema = ", ".join([*(f"{c} {types[c]}" for c in REACTION_COLUMNS), *(f"{c} int" for c in NEWS_COLUMNS), "day string"])
        self.entries = LeveledTable(spark, f"{root}/entries", schema, key=[*REACTION_COLUMNS, "day"], within="day", slots=slots)
        self.table = LeveledTable(spark, f"{root}/metrics", SUMMARY_DDL, key=["original"], slots=slots)

    def apply(self, batch: DataFrame, number: int) -> None:
        """Bring the metrics of the posts that ``batch`` discusses up to date.

        ``batch`` is read twice, once for its days only.
        """
        if not self.table.rows().where(F.col(WRITTEN) > number).isEmpty():
            return
        # The calendar days of one batch: a short list.
        days = [r[0] for r in batch.select(created_day()).distinct().collect()]
        known = self.entries.rows().where(F.col("day").isin(days) & (F.col(WRITTEN) < number))
        self.entries.write(news(participation_entries(batch), known).withColumn("day", created_day()), number)
        added = self.entries.batch(number)
        before = self.table.newest(self.table.rows().where(F.col(WRITTEN) < number).join(
            maybe_broadcast(added.select("original").distinct()), "original", "left_semi")).drop(WRITTEN)
        self.table.write(merge_summaries(before.unionByName(news_summaries(added))), number)

    def metrics(self) -> DataFrame:
        """The metrics of all batches together."""
        return summary_metrics(self.table.read())


def live_metrics_stream(posts: DataFrame, store: MetricsStore, checkpoint: str,
                        available_now: bool = True):
    return _run(posts, lambda df, bid: store.apply(df, bid), checkpoint, available_now)


# -- trending ------------------------------------------------------------------

def trending_counts_stream(posts: DataFrame, counts_path: str, checkpoint: str,
                           window: str = "1 hour", slide: str = "15 minutes",
                           available_now: bool = True):
    """Rows per discussed post in sliding event-time windows, counted per batch.

    Each batch stores the counts of its own rows, and :func:`trending_top`
    adds them up. So late rows count however late they are, and no streaming
    state is kept.
    """
    def handle(df: DataFrame, bid: int) -> None:
        counts = df.where(original().isNotNull() & F.col("created_at").isNotNull()) \
            .groupBy(F.window("created_at", window, slide).alias("w"), original().alias("original")) \
            .agg(F.count(F.lit(1)).alias("rows"))
        write_batches(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                    "original", "rows"), counts_path, bid)

    return _run(posts, handle, checkpoint, available_now)


def trending_top(spark: SparkSession, counts_path: str, k: int = 10) -> DataFrame:
    """The ``k`` most discussed posts of each window, over all batches."""
    from chorus.operators.activity import rank_within

    counts = read_batches(spark, counts_path, WINDOW_COUNTS).groupBy("window_start", "window_end", "original") \
        .agg(F.sum("rows").alias("rows"))
    return rank_within(counts, "window_start", "original", "rows", k) \
        .select("window_start", "window_end", "original", "rows", "rank")
