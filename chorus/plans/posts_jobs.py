"""Jobs over the stored reactions table ``posts``.

Each function takes a session and the folder holding the tables and returns
the lazily planned result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import activity, approx, graph, metrics, onset, reactions, related
from chorus.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def discussion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics view, most controversial first."""
    m = metrics.discussion_metrics(_posts(spark, data_dir))
    return metrics.with_rank_key(m).orderBy("_rank_key", ascending=False) \
        .select(*metrics.METRICS_COLUMNS)


def discussion_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.discussion_metrics(_posts(spark, data_dir), corrected=True)


def reaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return reactions.reaction_edges(_posts(spark, data_dir))


def bare_retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reactions.bare_retweet_counts(_posts(spark, data_dir))


def distinct_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reactions.distinct_reactions(_posts(spark, data_dir))


def polar_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reactions.polar_reactions(_posts(spark, data_dir))


def participation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reactions.participation(_posts(spark, data_dir))


def stance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.stance_counts(_posts(spark, data_dir))


def discussion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.discussion_reach(_posts(spark, data_dir))


def verified_reach_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.verified_reach_share(_posts(spark, data_dir))


def factcheck_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.factcheck_effect(_posts(spark, data_dir))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reactions.language_mix(_posts(spark, data_dir))


def discussion_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.discussion_countries(_posts(spark, data_dir))


def controversiality(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.controversiality(_posts(spark, data_dir))


def discussion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.discussion_quality(_posts(spark, data_dir))


def rank_discussions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rank_discussions(_posts(spark, data_dir))


def top_controversial(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return metrics.top_controversial(_posts(spark, data_dir), k)


def metrics_page(spark: SparkSession, data_dir: str, min_resonance: int = 10,
                 offset: int = 20, limit: int = 50) -> DataFrame:
    return metrics.metrics_page(_posts(spark, data_dir), min_resonance, offset, limit)


def keyword_counts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return activity.keyword_counts(_posts(spark, data_dir), k)


def country_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.country_stance(_posts(spark, data_dir))


def rescored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rescored_posts(_posts(spark, data_dir))


def daily_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_stance(_posts(spark, data_dir))


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.sentiment_by_language(_posts(spark, data_dir))


def hourly_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_reactions(_posts(spark, data_dir))


def discussion_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.discussion_bursts(_posts(spark, data_dir))


def approx_discussion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_discussion_reach(_posts(spark, data_dir))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_follower_quantiles(_posts(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return approx.approx_top_keywords(_posts(spark, data_dir), k)


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reply_thread_roots(_posts(spark, data_dir))


def discussion_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.discussion_components(_posts(spark, data_dir))


def keyword_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.keyword_stance(_posts(spark, data_dir))


def controversy_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    return onset.controversy_onset(_posts(spark, data_dir))


def related_discussions(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_discussions(_posts(spark, data_dir))
