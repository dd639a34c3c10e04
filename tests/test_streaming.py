"""Streaming jobs: results equal the batch definitions, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chorus.operators import sql as reference_sql
from chorus.plans import stream_runs
from chorus.plans.ingest import Lookups
from chorus.sources.tables import read_table
from chorus.streaming import jobs
from chorus.streaming.sources import file_messages
from tests.helpers import assert_same_bag, data_dir

CASES = [
    ("append_posts", "append_posts"),
    ("archive_status_stream", "dedupe_messages"),
    ("ingest_status_stream", "ingest_statuses"),
    ("live_metrics", "discussion_metrics"),
    ("metrics_upsert", "discussion_metrics"),
    ("trending_discussions_stream", "trending_discussions_stream"),
]


@pytest.mark.parametrize("name,oracle", CASES)
def test_stream_job_matches_batch_definition(spark, name, oracle):
    folder = data_dir("odd")
    df = getattr(stream_runs, name)(spark, folder)
    assert assert_same_bag(df, reference_sql.load(oracle), folder) > 0


def _commits(checkpoint):
    path = os.path.join(checkpoint, "commits")
    return sorted((f for f in os.listdir(path) if f.isdigit()), key=int)


def test_ingest_restart_replays_without_loss_or_repeats(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, ck = f"{work}/source", f"{work}/checkpoint"
    messages = read_table(spark, folder, "status_messages")
    lookups = Lookups.from_folder(spark, folder)
    # First half of the log, as three batches; then a crash after the last
    # batch wrote its output but before its commit was recorded.
    first = messages.where(F.col("msg_offset") % 2 == 0)
    first.repartitionByRange(3, "received_at").write.parquet(source)
    first_run = jobs.ingest_stream(file_messages(spark, source), lookups, f"{work}/posts",
                                   f"{work}/rejects", ck)
    first_run.awaitTermination()
    first_run.stop()
    last = _commits(ck)[-1]
    for name in (last, f".{last}.crc"):
        path = os.path.join(ck, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    # The rest arrives, including repeat deliveries of messages already stored.
    rest = messages.where(F.col("msg_offset") % 2 == 1).unionByName(first.limit(50))
    rest.repartitionByRange(3, "received_at").write.mode("append").parquet(source)
    second_run = jobs.ingest_stream(file_messages(spark, source), lookups, f"{work}/posts",
                                    f"{work}/rejects", ck)
    second_run.awaitTermination()
    second_run.stop()
    stored = jobs.read_stored(spark, f"{work}/posts")
    assert assert_same_bag(stored, reference_sql.load("ingest_statuses"), folder) > 0
    rejected = spark.read.parquet(f"{work}/rejects").select(
        "topic_partition", "msg_offset", "msg_value", "reject_reason")
    assert assert_same_bag(rejected, reference_sql.load("rejected_statuses"), folder) > 0


def test_archive_drops_repeats_in_later_batches(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = read_table(spark, folder, "status_messages")
    messages.repartitionByRange(2, "received_at").write.parquet(f"{work}/source")
    # A replay of the whole log lands later as more files.
    messages.repartitionByRange(2, "received_at").write.mode("append").parquet(f"{work}/source")
    jobs.archive_stream(file_messages(spark, f"{work}/source"), f"{work}/raw",
                        f"{work}/checkpoint").awaitTermination()
    raw = spark.read.parquet(f"{work}/raw").select(
        "topic_partition", "msg_offset", "received_at", "msg_value")
    assert assert_same_bag(raw, reference_sql.load("dedupe_messages"), folder) > 0


def test_ingest_goes_on_after_a_batch_that_rejected_or_stored_nothing(spark):
    from chorus.streaming.jobs import ingest_batch

    folder = data_dir("odd")
    lookups = Lookups.from_folder(spark, folder)
    messages = read_table(spark, folder, "status_messages")
    rejected = spark.createDataFrame([(0, i, None, "no status") for i in range(3)], messages.select(
        "topic_partition", "msg_offset", "received_at", "msg_value").schema)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch in range(2):
        ingest_batch(rejected, batch, lookups, f"{work}/posts", f"{work}/rejects")
    assert jobs.read_stored(spark, f"{work}/posts").count() == 0
    assert spark.read.parquet(f"{work}/rejects").count() == 3


def test_metrics_stay_readable_after_bare_retweets_only(spark):
    from chorus.schemas import POSTS_DDL

    store = jobs.MetricsStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    bare = spark.createDataFrame([(1, "RT", "en", None, False, 1, None, 9, False, None, None, None, [])], POSTS_DDL)
    reply = spark.createDataFrame([(2, "no", "en", None, False, 1, 9, None, False, 0.1, None, None, [])], POSTS_DDL)
    store.apply(bare, 0)
    assert store.metrics().count() == 0
    store.apply(reply, 1)
    assert [(r.tweet_id, r.bare_rts, r.all_re) for r in store.metrics().collect()] == [(9, 1, 1.0)]


def test_metrics_count_rows_once_across_batches_and_replays(spark):
    from chorus.operators.metrics import discussion_metrics
    from chorus.operators.reactions import POST_COLUMNS

    posts = read_table(spark, data_dir("odd"), "posts").select(*POST_COLUMNS)
    # The last two batches share rows, as when posts are delivered again.
    parts = [posts.where(F.pmod("id", F.lit(3)) == 0), posts.where("reply_to IS NOT NULL AND pmod(id, 3) > 0"),
             posts.where("reply_to IS NULL AND pmod(id, 3) > 0 OR id IS NULL")]
    repeated = parts[1].where(F.coalesce(F.col("text") != "RT", F.lit(True)))
    store = jobs.MetricsStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for number, batch in [*enumerate(parts), (3, repeated), (1, parts[1]), (0, parts[0])]:
        store.apply(batch, number)
    columns = ["tweet_id", "earliest", "resonance", "pos_re", "neg_re", "bare_rts", "all_re", "countries"]
    got, want = (sorted(map(tuple, df.select(*columns).collect()), key=str)
                 for df in (store.metrics(), discussion_metrics(posts)))
    assert got == want and got


def test_a_batch_reads_only_the_offsets_it_spans(spark):
    from chorus.streaming.exactly_once import earlier_keys

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.range(100).selectExpr("0 AS topic_partition", "id AS msg_offset")
    log.selectExpr("*", "'0' AS batch_id").write.mode("append").partitionBy("batch_id").parquet(path)
    known = earlier_keys(log.where("msg_offset BETWEEN 40 AND 49"), [path], 1)
    # Long lists of filters are cut short in plans otherwise.
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = known._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(msg_offset,40)" in plan and "LessThanOrEqual(msg_offset,49)" in plan
    assert known.count() == 10


def test_a_batch_of_metrics_adds_one_file_per_folder(spark):
    from chorus.operators.reactions import POST_COLUMNS

    posts = read_table(spark, data_dir("odd"), "posts").select(*POST_COLUMNS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = jobs.MetricsStore(spark, root)
    for number in range(3):
        store.apply(posts.where(F.pmod("id", F.lit(3)) == number), number)
    folders = [[f for f in files if f.endswith(".parquet")] for _, _, files in os.walk(root)]
    assert max(map(len, folders)) == 1


def test_a_batch_is_compared_with_what_is_known_in_one_write(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    posts = read_table(spark, data_dir("odd"), "posts")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write, written = DataFrameWriter.parquet, []

    def counting(self, path, *args, **kwargs):
        written.append(path)
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", counting)
    jobs.MetricsStore(spark, root).apply(posts, 0)
    # Reactions and participations share a table; the other one holds the metrics.
    assert len(written) == len(set(written)) == 2


def test_news_are_what_no_known_entry_tells(spark):
    from chorus.operators.metrics import NEWS_COLUMNS, news
    from chorus.operators.reactions import participation_entries
    from chorus.schemas import POSTS_DDL

    def entries(*rows):
        return participation_entries(spark.createDataFrame(
            [(i, text, "en", None, False, 1, None, 9, False, score, None, None, ["a"]) for i, text, score in rows], POSTS_DDL))

    first = news(entries((1, "no", 0.1), (1, "no", 0.1), (1, "no", 0.9), (2, "RT", None)), news(entries(), _no_news(spark)))
    second = news(entries((1, "no", 0.1), (1, "no", 0.5), (2, "RT", None), (2, "RT", None), (2, "no", None)), first)
    got = [sorted(((r.id, r.positive_score, *(r[c] for c in NEWS_COLUMNS)) for r in df.collect()), key=str) for df in (first, second)]
    assert [row[:3] + row[3:4] + row[5:] for row in got[0]] == [(1, 0.1, 1, 1, 0), (1, 0.9, 1, 1, 0), (2, None, 0, 0, 1)]
    # One of the two rows of post 1 stands for its participation.
    assert sorted(row[4] for row in got[0]) == [0, 1, 1]
    assert got[1] == [(1, 0.5, 1, 1, 0, 0), (2, None, 1, 1, 0, 2)]


def _no_news(spark):
    from chorus.operators.reactions import REACTION_COLUMNS
    from chorus.schemas import POSTS_DDL

    types = dict(part.split(" ", 1) for part in POSTS_DDL.split(", ")) | {"original": "bigint"}
    return spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in REACTION_COLUMNS) + ", reacted int")


def test_each_message_is_decoded_once(spark):
    from chorus.plans.ingest import Lookups

    folder, work = data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = os.path.join(work, "reads")

    @F.udf("string")
    def noted(value):
        with open(log, "a") as file:
            file.write("read\n")
        return value

    messages = read_table(spark, folder, "status_messages").where("topic_partition = 0")
    for number in range(2):
        batch = messages.where(F.col("msg_offset") % 2 == number).withColumn("msg_value", noted("msg_value"))
        jobs.ingest_batch(batch, number, Lookups.from_folder(spark, folder), f"{work}/posts", f"{work}/rejects")
    with open(log) as file:
        assert len(file.readlines()) == messages.count() > 0
