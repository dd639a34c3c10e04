"""Hand-derived metrics for a small posts table covering every counting rule."""

from datetime import datetime, timedelta

import pytest

from chorus.operators import metrics

T0 = datetime(2024, 1, 1, 10, 0, 0)
SCHEMA = (
    "id bigint, text string, lang string, created_at timestamp, user_verified boolean, "
    "user_followers int, reply_to bigint, retweet_of bigint, factchecked boolean, "
    "positive_score double, negative_score double, country string, keywords array<string>"
)

# (id, text, minute, verified, followers, reply_to, retweet_of, score, country)
CASE_ROWS = [
    (1, "a", 0, True, 1000, 100, None, 0.9, "us"),      # positive reply
    (2, "b", 1, False, 100, 100, None, 0.1, "de"),      # negative reply
    (2, "b", 1, False, 100, 100, None, 0.1, "de"),      # exact repeat, counted once
    (3, "c", 2, False, 10, None, 100, 0.6, "us"),       # 0.6 is neutral
    (4, "d", 3, False, 0, 999, 100, 0.2, None),         # credited to 100; zero followers
    (5, "RT", 4, True, 10, None, 100, None, "fr"),      # bare repost
    (5, "RT", 4, True, 10, None, 100, None, "fr"),      # twice in bare_rts, once in R
    (6, "e", 5, False, 1, 200, None, 0.4, None),        # 0.4 is neutral; no country
    (7, "RT", 6, False, 10, None, 300, None, "it"),     # only reposted: no output row
    (8, "f", 7, False, None, 400, None, None, "gb"),    # NULL score and followers
    (9, "RT", 8, False, 100, 400, None, 0.8, "gb"),     # a reply that reads RT
    (10, "g", 9, False, 10, 500, None, 0.9, "es"),      # scored twice: first
    (10, "g", 9, False, 10, 500, None, 0.3, "es"),      # scored twice: second
    (11, "RT", 10, False, 10, 998, 500, 0.5, "es"),     # both a reaction and bare
    (12, None, 11, False, 10, None, 100, 0.9, "us"),    # NULL-text quote, ignored
]


def case_posts(spark):
    rows = [
        (i, text, "en", T0 + timedelta(minutes=m), ver, fol, rep, rt, False, sc, None, c, [])
        for i, text, m, ver, fol, rep, rt, sc, c in CASE_ROWS
    ]
    return spark.createDataFrame(rows, SCHEMA)


def minute(ts):
    return int((ts - T0).total_seconds() // 60)


def test_original_metrics(spark):
    got = {r.tweet_id: r for r in metrics.discussion_metrics(case_posts(spark)).collect()}
    assert sorted(got) == [100, 200, 400, 500]
    r = got[100]
    assert (minute(r.earliest), minute(r.latest)) == (0, 0)
    assert (r.resonance, r.all_re, r.pos_re, r.neu_re, r.neg_re, r.bare_rts) == (5, 4, 1, 1, 2, 2)
    assert r.resonance_adjusted == pytest.approx(7.0)
    assert r.positivity == pytest.approx(0.25) and r.negativity == pytest.approx(0.5)
    assert r.neutrality_abs == pytest.approx(4 / 6)
    assert r.controversiality == pytest.approx(0.5)
    assert r.controversiality_adjusted == pytest.approx(0.349485, abs=1e-6)
    assert (r.countries, r.countries_count) == ("de, fr, us", 3)
    r = got[500]
    assert (r.resonance, r.all_re, r.pos_re, r.neu_re, r.neg_re, r.bare_rts) == (2, 3, 1, 1, 1, 1)
    assert r.controversiality == pytest.approx(2 / 3)
    assert r.controversiality_adjusted == pytest.approx(0.200687, abs=1e-6)
    assert (r.countries, r.countries_count, minute(r.latest)) == ("es", 1, 9)
    r = got[400]
    assert (r.resonance, r.all_re, r.pos_re, r.neu_re, r.neg_re, r.bare_rts) == (2, 2, 1, 0, 0, None)
    assert r.neutrality_abs is None and r.controversiality == pytest.approx(0.5)
    assert r.controversiality_adjusted == pytest.approx(0.150515, abs=1e-6)
    r = got[200]
    assert (r.resonance, r.all_re, r.neu_re, r.countries, r.countries_count) == (1, 1, 1, None, 0)
    assert r.resonance_adjusted == 0 and r.controversiality_adjusted == 0


def test_corrected_metrics(spark):
    got = {r.tweet_id: r for r in
           metrics.discussion_metrics(case_posts(spark), corrected=True).collect()}
    assert {k: minute(v.latest) for k, v in got.items()} == {100: 4, 500: 10, 400: 8, 200: 5}
    assert got[100].neutrality_abs == pytest.approx(0.5)
    assert got[500].neutrality_abs == pytest.approx(0.5)
    assert got[400].neutrality_abs == 0 and got[200].neutrality_abs == 1
    assert {k: v.verified_users for k, v in got.items()} == {100: 2, 500: 0, 400: 0, 200: 0}


def test_rank_order_and_ties(spark):
    ranked = metrics.rank_discussions(case_posts(spark)).collect()
    assert [r.tweet_id for r in ranked] == [100, 500, 400, 200]
    assert [r.rank for r in ranked] == [1, 2, 3, 4]
    top = metrics.top_controversial(case_posts(spark), k=2).collect()
    assert [r.tweet_id for r in top] == [100, 500]


def test_results_do_not_depend_on_partitioning(spark):
    posts = case_posts(spark)
    one = sorted(metrics.discussion_metrics(posts.coalesce(1)).collect())
    many = sorted(metrics.discussion_metrics(posts.repartition(7)).collect())
    assert one == many
