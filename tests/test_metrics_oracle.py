"""Posts queries against their reference SQL on the scaled and the odd tables."""

import pytest

from chorus.operators import sql as reference_sql
from chorus.plans import posts_jobs
from tests.helpers import assert_same_bag, data_dir

POSTS_QUERIES = [
    "reaction_edges", "bare_retweet_counts", "distinct_reactions", "polar_reactions",
    "participation", "stance_counts", "discussion_reach", "discussion_countries",
    "controversiality", "discussion_metrics", "discussion_metrics_corrected",
    "discussion_quality", "rank_discussions", "top_controversial", "metrics_page",
    "verified_reach_share", "language_mix",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_factcheck_effect_matches_sql(spark, scale):
    # Means of short scores often end in a 5 at the seventh digit, where
    # rounding to six would turn on the order of summing.
    folder = data_dir(scale)
    df = posts_jobs.factcheck_effect(spark, folder)
    assert assert_same_bag(df, reference_sql.load("factcheck_effect"), folder, digits=12) > 0
