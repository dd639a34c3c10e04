"""Deletions, daily reach, lost offsets, discussed posts and influence."""

import json
import os
import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chorus.operators import sql as reference_sql
from chorus.operators.discussed import discussed_posts
from chorus.operators.influence import influence, repost_links
from chorus.operators.normalize import normalized
from chorus.operators.stream_stats import missing_offsets
from chorus.plans import stream_runs
from chorus.schemas import STATUS_MESSAGES_DDL
from chorus.sources.tables import read_table
from chorus.streaming.deletions import DeletionAwareStore
from chorus.streaming.reach import ReachSummaries
from tests.helpers import assert_same_bag, data_dir

TIME = "Sun Feb 01 00:00:58 +0000 2026"


def _work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _status(number, **fields):
    """A status made up for these tests."""
    user = {"id": 7, "screen_name": "made_up", "verified": False, "followers_count": 1, "location": None}
    return {"id": number, "lang": "en", "text": f"text {number}", "created_at": TIME, "user": user} | fields


def _messages(spark, values, minutes=None):
    rows = [(0, i, datetime(2026, 2, 1, 0, minutes[i] if minutes else i), v if isinstance(v, str) else json.dumps(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, STATUS_MESSAGES_DDL)


def test_deleted_posts_of_the_log(spark):
    folder = data_dir("odd")
    found = stream_runs.purge_deleted_posts(spark, folder)
    assert assert_same_bag(found, reference_sql.load("purge_deleted_posts"), folder) > 0


def test_notices_work_before_and_after_their_status_and_leave_other_files(spark):
    work = _work()
    store = DeletionAwareStore(spark, work)
    quote = _status(50, is_quote_status=True, retweeted_status=_status(60, quoted_status_id=9))
    log = _messages(spark, [
        _status(1, in_reply_to_status_id=9), _status(2, in_reply_to_status_id=1), quote,
        {"delete": {"status": {"id": 4}}}, {"delete": {"status": {"id": 1}}}, _status(4, in_reply_to_status_id=9),
        _status(5, in_reply_to_status_id=9), {"delete": {"status": {"id": 60}}}, {"delete": {"status": {"id": 99}}},
        {"delete": {"status": {"id": None}}}, '{"delete":{"status":{"id":5}}} x', _status(6, in_reply_to_status_id=9)])

    def part(*offsets):
        return log.where(F.col("msg_offset").isin(*offsets))

    def files():
        return {name: sorted(os.listdir(f"{work}/rows/{name}")) for name in os.listdir(f"{work}/rows") if name.startswith("batch")}

    store.apply(part(0, 1), 0)
    store.apply(part(11, 3), 1)
    before = files()
    store.apply(part(4, 5, 6, 2, 10), 2)
    assert files()["batch_id=1"] == before["batch_id=1"] and files()["batch_id=0"] != before["batch_id=0"]
    assert sorted(r.id for r in store.rows().collect()) == [2, 5, 6, 60]
    # Of batch 3 nothing is stored; batch 0 comes again and changes nothing.
    store.apply(part(7, 8, 9, 2), 3)
    store.apply(part(0, 1), 0)
    assert sorted(r.id for r in store.rows().collect()) == [2, 5, 6]
    store.purge(spark.createDataFrame([(2,)], "deleted bigint"))
    assert sorted(r.id for r in store.rows().collect()) == [5, 6]


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_lost_offsets(spark, block):
    folder = data_dir("odd")
    found = missing_offsets(read_table(spark, folder, "status_messages"), block)
    assert assert_same_bag(found, reference_sql.load("missing_offsets"), folder) > 0


def test_reach_stays_within_its_bounds(spark):
    folder = data_dir("sf0.01")
    rows = normalized(read_table(spark, folder, "status_messages"), extra=[F.col("s.user.id").alias("user_id")]).select(
        F.coalesce("retweet_of", "reply_to").alias("original"), F.to_date("created_at").alias("day"), "user_id").distinct().collect()
    users = defaultdict(set)
    for r in rows:
        if r.user_id is not None:
            users[r.original, r.day].add(r.user_id)
    days = defaultdict(list)
    for original, day in users:
        days[original].append(day)
    exact = {(o, last): len(set().union(*(users[o, d] for d in days[o] if last - timedelta(6) <= d <= last))) for o, last in users}
    found = {(r.original, r.last_day): r.accounts for r in stream_runs.reach_between_days(spark, folder).collect()}
    assert set(found) == set(exact)
    off = [abs(found[k] - n) / n for k, n in exact.items()]
    assert np.mean(np.array(off) <= 0.05) >= 0.95
    assert all(abs(found[k] - n) <= max(1, 0.2 * n) for k, n in exact.items())


def test_reach_of_a_span_counts_accounts_once_and_late_messages(spark):
    summaries = ReachSummaries(spark, f"{_work()}/days")

    def reply(number, user, day):
        return _status(number, in_reply_to_status_id=9, created_at=f"Sun Feb {day:02d} 10:00:00 +0000 2026",
                       user=_status(0)["user"] | {"id": user})

    summaries.add(_messages(spark, [reply(1, 1, 5), reply(2, 2, 5), reply(3, 1, 6), reply(4, None, 6)]), 0)
    late = _messages(spark, [reply(5, 3, 5), reply(6, 1, 9)])
    summaries.add(late, 1)
    summaries.add(late, 1)
    reach = {span: summaries.between(date(2026, 2, span[0]), date(2026, 2, span[1])).collect() for span in [(5, 6), (6, 9), (7, 8)]}
    assert [[tuple(r) for r in rows] for rows in reach.values()] == [[(9, 3)], [(9, 1)], []]


def test_the_latest_copy_of_a_discussed_post_counts(spark):
    def copy(number, text, **fields):
        return _status(number, text=text, **fields)

    values = [
        _status(1, retweeted_status=copy(100, "old")),
        _status(2, retweeted_status=copy(100, "new", user={"id": 8, "screen_name": "late"}), lang="ja"),
        # Received at the same time: the higher offset counts.
        _status(3, is_quote_status=True, quoted_status_id=200, quoted_status=copy(200, "first"), in_reply_to_status_id=1),
        _status(4, is_quote_status=True, quoted_status=copy(200, "second")),
        # In one message the outermost copy counts; one without a full text doesn't.
        _status(5, is_quote_status=True, quoted_status=copy(300, "quoted"),
                retweeted_status=copy(400, "repost", quoted_status_id=300, quoted_status=copy(300, "inner"))),
        _status(6, in_reply_to_status_id=500),
        _status(7, retweeted_status=copy(600, "short", truncated=True)),
        _status(8, retweeted_status=copy(600, "whole", created_at="yesterday", lang=None)),
        _status(9, in_reply_to_status_id=8),
        "{", _status(10, retweeted_status=copy(600, "cut", truncated=True)),
    ]
    minutes = [0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    found = {r.original: r for r in discussed_posts(_messages(spark, values, minutes)).collect()}
    texts = {number: r.text for number, r in found.items()}
    assert texts == {100: "new", 200: "second", 300: "quoted", 500: None, 600: "whole", 8: "text 8"}
    assert (found[100].user_id, found[100].screen_name, found[100].lang) == (8, "late", "en")
    assert found[600].created_at is None and found[600].lang is None and found[500].user_id is None


def _dense(links):
    """Scores from repeated multiplication with the full matrix."""
    names = sorted({end for a, b, _ in links for end in (a, b)})
    at = {name: i for i, name in enumerate(names)}
    weight = np.zeros((len(names),) * 2)
    for a, b, n in links:
        weight[at[a], at[b]] = n
    given = weight.sum(axis=1, keepdims=True)
    moves = np.where(given > 0, weight / np.where(given > 0, given, 1), 1 / len(names))
    score = np.full(len(names), 1 / len(names))
    for _ in range(500):
        score = 0.15 / len(names) + 0.85 * score @ moves
    return dict(zip(names, score))


def test_influence_equals_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, 40, (90, 2)) if a != b} | {(50, 51), (51, 50), (52, 50)}
    links = [(a, b, int(rng.integers(1, 5))) for a, b in sorted(pairs)]
    found = influence(spark.createDataFrame(links, "source bigint, target bigint, weight bigint")).collect()
    want = _dense(links)
    assert {r.user_id: r.score for r in found} == pytest.approx(want, rel=1e-3)
    assert sum(r.score for r in found) == pytest.approx(1)
    got = defaultdict(int)
    for _, b, n in links:
        got[b] += n
    assert all(r.retweets == got[r.user_id] for r in found)


def test_links_leave_out_unknown_accounts_and_own_posts(spark):
    def by(user):
        return {"user": _status(0)["user"] | {"id": user}}

    values = [_status(1, retweeted_status=_status(10, **by(3))), _status(2, retweeted_status=_status(11, **by(3))),
              _status(3, retweeted_status=_status(12)), _status(4, retweeted_status=_status(13, **by(None))),
              _status(5, in_reply_to_status_id=9)]
    log = _messages(spark, values)
    assert [tuple(r) for r in repost_links(log.unionByName(log)).collect()] == [(7, 3, 2)]
    assert influence(spark.createDataFrame([], "source bigint, target bigint, weight bigint")).collect() == []
