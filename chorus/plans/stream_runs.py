"""Jobs that run the continuous pipelines over the stored tables.

Each replays a table as a stream (its rows landed as a few files, one file
per micro-batch, in arrival order), runs the streaming job to completion
with a checkpoint, and returns the table the job maintains. Work folders
are created under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.geo import status_locations, unplaced_locations
from chorus.operators.reactions import POST_COLUMNS
from chorus.operators.sentiment import lexicon_classifier
from chorus.plans.ingest import Lookups
from chorus.schemas import POSTS_DDL, STATUS_MESSAGES_DDL
from chorus.session import new_work_dir, stored
from chorus.sources.store import read_batches, write_batches
from chorus.sources.tables import read_table
from chorus.streaming import jobs
from chorus.streaming.addresses import AddressBook, table_resolver
from chorus.streaming.deletions import DeletionAwareStore
from chorus.streaming.monitor import DiscussionMonitor
from chorus.streaming.reach import ReachSummaries
from chorus.streaming.sources import file_messages, file_posts, land_files

# Rows of one replayed file, and the most files of a micro-batch: 500,000 rows, as from Kafka.
FILE_ROWS = 20_000
BATCH_FILES = 25


def _files(table: DataFrame) -> int:
    return max(2, -(-table.count() // FILE_ROWS))


def _batch_files(files: int) -> int:
    """Files per micro-batch. Each batch has fixed costs, so a longer log has
    larger batches, about ten, before it has more of them."""
    return min(BATCH_FILES, -(-files // 10))


def _land_messages(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The message log as a stream of files that land in ``folder``."""
    messages = read_table(spark, data_dir, "status_messages")
    files = _files(messages)
    land_files(messages, folder, files, "received_at")
    return file_messages(spark, folder, _batch_files(files))


def _land_posts(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The stored posts as a stream of files that land in ``folder``."""
    posts = read_table(spark, data_dir, "posts").select(*POST_COLUMNS) \
        .withColumn("_stored", F.monotonically_increasing_id())
    files = _files(posts)
    posts.repartitionByRange(files, "_stored").sortWithinPartitions("_stored").drop("_stored") \
        .write.mode("append").parquet(folder)
    return file_posts(spark, folder, _batch_files(files))


def archive_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "archive")
    messages = _land_messages(spark, data_dir, f"{work}/source")
    q = jobs.archive_stream(messages, f"{work}/raw", f"{work}/checkpoint")
    q.awaitTermination()
    q.stop()
    return read_batches(spark, f"{work}/raw", STATUS_MESSAGES_DDL).select(
        "topic_partition", "msg_offset", "received_at", "msg_value")


def ingest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingest")
    messages = _land_messages(spark, data_dir, f"{work}/source")
    q = jobs.ingest_stream(messages, Lookups.from_folder(spark, data_dir),
                           f"{work}/posts", f"{work}/rejects", f"{work}/checkpoint")
    q.awaitTermination()
    q.stop()
    return jobs.read_stored(spark, f"{work}/posts")


def live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "live-metrics")
    posts = _land_posts(spark, data_dir, f"{work}/source")
    store = jobs.MetricsStore(spark, f"{work}/store")
    q = jobs.live_metrics_stream(posts, store, f"{work}/checkpoint")
    q.awaitTermination()
    q.stop()
    return store.metrics()


def monitor_discussions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the raw message stream, kept current from batch to batch.

    A classifier made from the sentiment lexicon scores the texts, and the
    table of known addresses stands in for a remote resolver.
    """
    work = new_work_dir(spark, "monitor")
    messages = _land_messages(spark, data_dir, f"{work}/source")
    lookups = Lookups.from_folder(spark, data_dir)
    monitor = DiscussionMonitor(spark, f"{work}/stores", lookups, lexicon_classifier(lookups.sentiment_lexicon),
                                table_resolver(lookups.geocodes))
    q = monitor.start(messages, f"{work}/checkpoint", available_now=True)
    q.awaitTermination()
    q.stop()
    return monitor.metrics()


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolver's answers after a run over all messages, day by day.

    An address is asked for on the first day that it appears, and never again.
    """
    work = new_work_dir(spark, "addresses")
    messages = read_table(spark, data_dir, "status_messages")
    located = stored(status_locations(messages, "received_at").select(
        "location", F.to_date("received_at").alias("day")).where("location IS NOT NULL").distinct(), "locations")
    unplaced = unplaced_locations(located.select("location").distinct(), read_table(spark, data_dir, "gazetteer"))
    wanted = stored(located.join(unplaced, "location"), "unplaced")
    book = AddressBook(spark, f"{work}/answers", table_resolver(read_table(spark, data_dir, "geocodes")))
    # The calendar days of the log: a short list.
    for day in sorted(r[0] for r in wanted.select("day").distinct().collect()):
        book.ask(wanted.where(F.col("day") == day), str(day), F.lit(day))
    return book.answers()


def _arrivals(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The message log as batches in order of arrival.

    They are written once, to a folder each, so that a batch reads its own
    messages only and not the whole log.
    """
    messages = read_table(spark, data_dir, "status_messages")
    files = _files(messages)
    parts = -(-files // _batch_files(files))
    at = F.unix_micros("received_at")
    ends = messages.select(at.alias("t")).agg(
        F.percentile_approx("t", [i / parts for i in range(1, parts)])).first()[0] or []
    folder = new_work_dir(spark, "arrivals")
    # Several files make a batch, so that it is decoded by as many tasks.
    messages.repartitionByRange(files, "received_at") \
        .withColumn("arrival", sum(((at > end).cast("int") for end in ends), F.lit(0))) \
        .write.partitionBy("arrival").parquet(folder)
    landed = spark.read.schema(f"{STATUS_MESSAGES_DDL}, arrival int").parquet(folder)
    return [landed.where(F.col("arrival") == number).drop("arrival") for number in range(len(ends) + 1)]


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reactions that remain after all delete notices of the log."""
    store = DeletionAwareStore(spark, new_work_dir(spark, "deletions"))
    for number, batch in enumerate(_arrivals(spark, data_dir)):
        store.apply(batch, number)
    return store.rows().select("topic_partition", "msg_offset", "id", "text")


def reach_between_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many accounts reacted to each post in the seven days up to each of its days."""
    summaries = ReachSummaries(spark, f"{new_work_dir(spark, 'reach')}/days")
    for number, batch in enumerate(_arrivals(spark, data_dir)):
        summaries.add(batch, number)
    return summaries.trailing(7)


def trending_discussions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "trending")
    posts = _land_posts(spark, data_dir, f"{work}/source")
    q = jobs.trending_counts_stream(posts, f"{work}/counts",
                                    f"{work}/checkpoint")
    q.awaitTermination()
    q.stop()
    return jobs.trending_top(spark, f"{work}/counts")


def _days(posts: DataFrame) -> list[str]:
    """The calendar days of a table in order, undated posts last: a short
    list however large the table."""
    days = [r[0] for r in posts.select(jobs.created_day().alias("day")).distinct().collect()]
    return sorted(days, key=lambda day: (day == "undated", day))


def append_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append day batches, then replay every batch; each is stored once."""
    work = new_work_dir(spark, "append")
    posts = read_table(spark, data_dir, "posts").select(*POST_COLUMNS)
    # Without posts, this still makes the table.
    write_batches(posts.limit(0), f"{work}/posts", "none")
    for day in 2 * _days(posts):
        write_batches(posts.where(jobs.created_day() == day), f"{work}/posts", day)
    return read_batches(spark, f"{work}/posts", POSTS_DDL).select(*POST_COLUMNS)


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply day batches in order, each updating the metrics of the posts it touches."""
    work = new_work_dir(spark, "upsert")
    posts = read_table(spark, data_dir, "posts").select(*POST_COLUMNS)
    store = jobs.MetricsStore(spark, f"{work}/store")
    for number, day in enumerate(_days(posts)):
        store.apply(posts.where(jobs.created_day() == day), number)
    return store.metrics()
