"""Onset of controversy, related discussions, coordinated accounts and the daily report."""

import json
import tempfile
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from chorus.operators import coordination, onset, related
from chorus.operators import sql as reference_sql
from chorus.operators.components import connected_components
from chorus.operators.discussed import discussed_posts
from chorus.plans import posts_jobs, stream_jobs
from chorus.plans.digest import DigestTable
from chorus.schemas import POSTS_DDL, STATUS_MESSAGES_DDL
from chorus.sources.tables import read_table
from tests.helpers import assert_same_bag, data_dir, duckdb_rows, most_rows

JOBS = {"controversy_onset": posts_jobs, "related_discussions": posts_jobs, "coordinated_accounts": stream_jobs}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert assert_same_bag(getattr(JOBS[name], name)(spark, folder), reference_sql.load(name), folder) > 0


def _post(number, at, score, reply_to=1):
    return (number, "made up for this test", "en", at, False, 1, reply_to, None, False, score, None, None, None)


def test_onset_counts_equal_times_together_and_stays_after_calming_down(spark):
    start = datetime(2026, 2, 1, 0, 59)
    # Nine against each other, then two at once: the tenth alone is no state of its own.
    rows = [_post(i, start + timedelta(minutes=i), 0.9 if i % 2 else 0.1) for i in range(9)]
    rows += [_post(9, start + timedelta(hours=3), 0.9), _post(10, start + timedelta(hours=3), None)]
    rows += [_post(20 + i, start + timedelta(hours=4), 0.9) for i in range(50)]
    rows += [_post(100 + i, start, 0.9, reply_to=2) for i in range(30)] + [_post(200, None, 0.1, reply_to=2)]
    found = onset.controversy_onset(spark.createDataFrame(rows + rows[:3], POSTS_DDL)).collect()
    assert [tuple(r) for r in found] == [(1, start, start + timedelta(hours=3), 11, 1.0)]


@pytest.mark.parametrize("min_posts", [1, 2, 3])
def test_linked_accounts_equal_brute_force(spark, min_posts):
    rng = np.random.default_rng(min_posts)
    # Post 0 is shared by everybody; within 100 seconds counts as close.
    rows = [(a, 0, int(rng.integers(300))) for a in range(40)]
    rows += [(int(a), int(p), int(t)) for a, p, t in zip(rng.integers(40, size=150), rng.zipf(1.6, 150) % 25, rng.integers(900, size=150))]
    times = {}
    for account, post, at in rows:
        times.setdefault(account, {}).setdefault(post, set()).add(at)
    want = {(a, b) for a, b in combinations(sorted(times), 2) if min_posts <= sum(
        any(abs(s - t) <= 100 for s in times[a][p] for t in times[b][p]) for p in times[a].keys() & times[b].keys())}
    shared = spark.createDataFrame(rows + rows[:9], "account bigint, post bigint, at bigint").distinct()
    found = [tuple(r) for r in coordination.linked_accounts(shared, min_posts, 100).collect()]
    assert want and len(found) == len(want) and set(found) == want
    assert connected_components(coordination.linked_accounts(shared.limit(0), min_posts, 100)).count() == 0


def test_a_busy_account_is_not_listed_with_everyone_it_meets(spark):
    # Account 0 shares 500 posts, and 200 others share two of them with it, each pair of posts another time.
    rows = [(0, post, 0) for post in range(500)]
    rows += [(account, post, 0) for account in range(1, 201) for post in (2 * account, 2 * account + 1)]
    shared = spark.createDataFrame(rows, "account bigint, post bigint, at bigint")
    links = coordination.linked_accounts(shared, 2, 100)
    assert most_rows(links) <= 2 * len(rows)
    assert {tuple(r) for r in links.collect()} == {(0, account) for account in range(1, 201)}


def test_related_discussions_equal_brute_force_without_forming_pairs(spark, monkeypatch):
    monkeypatch.setattr(related, "GROUP_KEYWORDS", 150)
    monkeypatch.setattr(related, "CHUNK", 400)
    rng = np.random.default_rng(3)
    # Made-up words: all posts but a few share the first ones.
    words = {post: [[f"w{w}" for w in {int(rng.integers(4)), *map(int, rng.zipf(1.3, 4) % 60)}] for _ in range(3)] for post in range(300)}
    rows = [(1000 * post + i, "made up for this test", "en", None, False, 1, post, None, False, 0.5, None, None, found)
            for post, lists in words.items() for i, found in enumerate(lists)]
    counts = np.zeros((300, 60))
    for post, lists in words.items():
        for found in lists:
            counts[post, [int(w[1:]) for w in found]] += 1
    weights = counts * np.log(300 / np.maximum((counts > 0).sum(0), 1))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    cosines, both = weights @ weights.T, (counts > 0).astype(int) @ (counts > 0).astype(int).T
    want = {(a, b): (both[a, b], round(cosines[a, b], 9)) for a, b in combinations(range(300), 2) if cosines[a, b] >= 0.3}
    pairs = related.related_discussions(spark.createDataFrame(rows, POSTS_DDL))
    found = pairs.collect()
    assert len(found) == len(want) > 1000
    assert {(r.post_a, r.post_b): (r.shared_keywords, round(r.similarity, 9)) for r in found} == want
    assert "Join" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_digest_equals_each_days_own_metrics(spark):
    folder = data_dir("odd")
    posts, messages = read_table(spark, folder, "posts"), read_table(spark, folder, "status_messages")
    table = DigestTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/digest")
    table.write(posts, messages, top=3)
    found = {}
    for r in table.read().collect():
        found.setdefault(r.day, {})[r.original] = (r["rank"], r.resonance, round(r.controversiality_adjusted, 6), r.countries)
    metrics = reference_sql.load("discussion_metrics")
    days = [d for d, in duckdb_rows("SELECT DISTINCT CAST(created_at AS DATE) FROM posts WHERE created_at IS NOT NULL", folder)[1]]
    want = {}
    for day in days:
        own = metrics.replace("FROM posts", f"FROM (SELECT * FROM posts WHERE CAST(created_at AS DATE) = '{day}')")
        _, rows = duckdb_rows(f"""
            SELECT tweet_id, rank() OVER (ORDER BY CAST(printf('%.8e', controversiality_adjusted) AS DOUBLE) DESC) AS place,
                   resonance, round(controversiality_adjusted, 6), countries
            FROM ({own}) WHERE controversiality_adjusted > 0 QUALIFY place <= 3""", folder)
        if rows:
            want[day] = {r[0]: tuple(r[1:]) for r in rows}
    assert len(want) > 5 and found == want


def test_a_second_digest_replaces_days_and_late_messages_count(spark):
    quoted = {"id": 1, "lang": "en", "text": "a made-up post", "user": {"id": 5, "screen_name": "made_up"},
              "created_at": "Sun Feb 01 00:00:58 +0000 2026"}
    status = quoted | {"id": 2, "quoted_status": quoted}
    messages = spark.createDataFrame([(0, 0, datetime(2026, 2, 1), json.dumps(status))], STATUS_MESSAGES_DDL)
    at = datetime(2026, 2, 1, 23, 59, 59)
    split = [_post(10, at, 0.9), _post(11, at, 0.1), _post(12, at + timedelta(seconds=1), 0.9, 9),
             _post(13, at + timedelta(seconds=1), 0.1, 9)]
    table = DigestTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/digest")

    def report(rows):
        table.write(spark.createDataFrame(rows, POSTS_DDL), messages)
        return sorted((r.day, r.original, r.resonance, r.text, r.screen_name) for r in table.read().collect())

    first, second = (date(2026, 2, 1), 1, 2, "a made-up post", "made_up"), (date(2026, 2, 2), 9, 2, None, None)
    assert report(split) == [first, second]
    # Undecided reactions arrive late: the first day has no controversy any more. The other day isn't written again.
    late = [_post(20 + i, at, 0.5) for i in range(2)] + [_post(30, at, 0.9)] * 2
    assert report(split[:2] + late) == [(date(2026, 2, 1), 1, 5, "a made-up post", "made_up"), second]
    assert report([_post(10, at, 0.9)]) == [second]
    assert report([]) == [second]
    assert discussed_posts(messages).count() == 0
