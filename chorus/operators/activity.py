"""Activity reports over the stored reactions: keywords, stance slices, time.

All are aggregations with map-side partial aggregation, so a discussion
holding a large share of the rows is reduced in every task before the
shuffle. Per-discussion rankings are computed in two steps: first inside
``(original, salt)`` buckets, then over the few candidates each bucket keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.metrics import NEGATIVE_BELOW, POSITIVE_ABOVE, _stance
from chorus.operators.reactions import distinct_reactions, is_bare, is_reaction, original

SESSION_GAP = "30 minutes"
RANK_SALT_BUCKETS = 32


def rank_within(df: DataFrame, group_col: str, item_col: str, value_col: str, k: int,
                salt_buckets: int = RANK_SALT_BUCKETS) -> DataFrame:
    """Rows whose rank in their group (1 + items with a larger value) is <= k.

    An item ranked at most k in its group is ranked at most k inside its
    salt bucket too, so the first pass loses nothing; it caps the work any
    single task does for a very large group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(item_col), F.lit(salt_buckets)))
    local = Window.partitionBy(group_col, "_salt").orderBy(F.desc(value_col))
    candidates = salted.withColumn("_r", F.rank().over(local)).where(F.col("_r") <= k)
    overall = Window.partitionBy(group_col).orderBy(F.desc(value_col))
    return candidates.withColumn("rank", F.rank().over(overall).cast("bigint")) \
        .where(F.col("rank") <= k).drop("_salt", "_r")


def keyword_occurrences(posts: DataFrame) -> DataFrame:
    """``(original, keyword)`` for each distinct keyword of each row of A."""
    return distinct_reactions(posts).select(
        "original", F.explode(F.array_distinct("keywords")).alias("keyword"))


def keyword_counts(posts: DataFrame, k: int = 5) -> DataFrame:
    """The most frequent keywords per discussed post, ties at rank k kept."""
    counts = keyword_occurrences(posts).groupBy("original", "keyword").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return rank_within(counts, "original", "keyword", "occurrences", k) \
        .select("original", "keyword", "occurrences", "rank")


def country_stance(posts: DataFrame) -> DataFrame:
    """Per discussed post and reacting country: distinct reactions by stance."""
    pos, neu, neg = _stance(F.col("positive_score"), POSITIVE_ABOVE, NEGATIVE_BELOW)
    return distinct_reactions(posts).where(F.col("country").isNotNull()) \
        .groupBy("original", "country").agg(
            F.count(F.lit(1)).alias("all_re"),
            F.count_if(pos).cast("bigint").alias("pos_re"),
            F.count_if(neu).cast("bigint").alias("neu_re"),
            F.count_if(neg).cast("bigint").alias("neg_re"),
        )


def rescored_posts(posts: DataFrame) -> DataFrame:
    """Reactions stored with at least two different non-NULL scores."""
    scores = posts.where(is_reaction() & F.col("positive_score").isNotNull()) \
        .select("id", "positive_score")
    return scores.groupBy("id").agg(
        F.count_distinct("positive_score").alias("n_scores"),
        F.min("positive_score").alias("min_score"),
        F.max("positive_score").alias("max_score"),
    ).where(F.col("n_scores") >= 2)


def daily_stance(posts: DataFrame) -> DataFrame:
    """Per UTC day: distinct reactions by stance and their mean score."""
    pos, neu, neg = _stance(F.col("positive_score"), POSITIVE_ABOVE, NEGATIVE_BELOW)
    return distinct_reactions(posts).where(F.col("created_at").isNotNull()) \
        .groupBy(F.to_date("created_at").alias("day")).agg(
            F.count(F.lit(1)).alias("all_re"),
            F.count_if(pos).cast("bigint").alias("pos_re"),
            F.count_if(neu).cast("bigint").alias("neu_re"),
            F.count_if(neg).cast("bigint").alias("neg_re"),
            F.avg("positive_score").alias("mean_score"),
        )


def sentiment_by_language(posts: DataFrame) -> DataFrame:
    """Per language of scored distinct reactions: rows, mean and polar shares."""
    score = F.col("positive_score")
    scored = posts.where(is_reaction() & score.isNotNull()).distinct()
    return scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        (F.count_if(score > POSITIVE_ABOVE) / F.count(F.lit(1))).alias("positive_share"),
        (F.count_if(score < NEGATIVE_BELOW) / F.count(F.lit(1))).alias("negative_share"),
    )


def _timed_rows(posts: DataFrame) -> DataFrame:
    return posts.select(original().alias("original"), "created_at", "text", "positive_score") \
        .where(F.col("original").isNotNull() & F.col("created_at").isNotNull())


def hourly_reactions(posts: DataFrame) -> DataFrame:
    """Rows per discussed post in hourly tumbling windows (repeats counted)."""
    return _timed_rows(posts).groupBy(
        "original", F.date_trunc("hour", "created_at").alias("window_start"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_bare()).cast("bigint").alias("bare"),
        F.count_if(F.col("positive_score").isNotNull()).cast("bigint").alias("scored"),
    )


def discussion_bursts(posts: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of activity per discussed post, closed by a quiet ``gap``.

    Rows are first reduced to one per ``(original, created_at)`` with a
    count, which bounds a hot discussion by its distinct instants; sessions
    are then Spark session windows, where a gap of exactly ``gap`` still
    continues the session.
    """
    instants = _timed_rows(posts).groupBy("original", "created_at").agg(
        F.count(F.lit(1)).alias("n"))
    return instants.groupBy("original", F.session_window("created_at", gap).alias("w")).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.sum("n").alias("rows"),
    ).drop("w")


def keyword_stance(posts: DataFrame) -> DataFrame:
    """Per discussed post and keyword: distinct reactions carrying it, by stance.

    Shows which words go with approving and which with hostile replies. The
    keyword dimension spreads a viral discussion over many groups, and the
    counts are partially aggregated before the shuffle.
    """
    pos, neu, neg = _stance(F.col("positive_score"), POSITIVE_ABOVE, NEGATIVE_BELOW)
    occ = distinct_reactions(posts).select(
        "original", "positive_score", F.explode(F.array_distinct("keywords")).alias("keyword"))
    return occ.groupBy("original", "keyword").agg(
        F.count(F.lit(1)).alias("reactions"),
        F.count_if(pos).cast("bigint").alias("positive"),
        F.count_if(neu).cast("bigint").alias("neutral"),
        F.count_if(neg).cast("bigint").alias("negative"),
    )
