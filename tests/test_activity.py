"""Activity reports against reference SQL; sketches against exact answers."""

import math

import pytest

from chorus.operators import sql as reference_sql
from chorus.plans import posts_jobs
from tests.helpers import data_dir, duckdb_rows

EXACT = ["keyword_counts", "keyword_stance", "country_stance", "rescored_posts", "daily_stance",
         "sentiment_by_language", "hourly_reactions", "discussion_bursts"]

_R = """
WITH r AS (
    SELECT id, retweet_of AS original, created_at, user_verified, user_followers, country, keywords
    FROM posts WHERE text <> 'RT' AND retweet_of IS NOT NULL AND reply_to IS NULL
    UNION SELECT id, retweet_of, created_at, user_verified, user_followers, country, keywords
    FROM posts WHERE retweet_of IS NOT NULL AND reply_to IS NOT NULL
    UNION SELECT id, reply_to, created_at, user_verified, user_followers, country, keywords
    FROM posts WHERE retweet_of IS NULL AND reply_to IS NOT NULL
    UNION SELECT id, retweet_of, created_at, user_verified, user_followers, country, keywords
    FROM posts WHERE text = 'RT'
)"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_reach_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r.original: r for r in posts_jobs.approx_discussion_reach(spark, folder).collect()}
    _, exact = duckdb_rows(_R + """
        SELECT original, count(*), count(DISTINCT country) FROM r
        WHERE original IS NOT NULL GROUP BY original""", folder)
    assert set(got) == {e[0] for e in exact}
    within, total = 0, 0
    for original, rows, countries in exact:
        g = got[original]
        for est, true in ((g.approx_resonance, rows), (g.approx_countries, countries)):
            total += 1
            if true == 0:
                assert est == 0
                within += 1
                continue
            err = abs(est - true) / true
            assert err <= 0.20
            within += err <= 0.05
    assert within >= 0.95 * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r.original: r for r in posts_jobs.approx_follower_quantiles(spark, folder).collect()}
    _, exact = duckdb_rows(_R + """
        SELECT original, list_sort(list(user_followers)) FROM r
        WHERE original IS NOT NULL AND user_followers IS NOT NULL GROUP BY original""", folder)
    assert set(got) == {e[0] for e in exact}
    for original, values in exact:
        g = got[original]
        n = len(values)
        assert g.n == n
        slack = max(1, n // 100)
        for q, est in ((0.5, g.p50), (0.9, g.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (original, est)
            assert min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_keywords_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r.keyword: r.approx_count for r in posts_jobs.approx_top_keywords(spark, folder).collect()}
    _, exact = duckdb_rows(reference_sql.load("keyword_counts").split("), counts AS")[0]
                           + ") SELECT keyword, count(*) FROM occ GROUP BY keyword", folder)
    true = dict(exact)
    t = sum(true.values())
    assert len(got) <= 100
    for kw, est in got.items():
        assert abs(est - true[kw]) <= 0.001 * t
    hundredth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    for kw, c in true.items():
        if c > hundredth + 0.002 * t:
            assert kw in got
