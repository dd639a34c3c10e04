"""Reaction rows of the stored posts table.

A stored post is a *reaction* when it replies to a post, or when it quotes or
reposts one with text of its own (text other than the literal ``RT``). Its
*discussed post* (``original``) is ``coalesce(retweet_of, reply_to)``. A post
whose text is exactly ``RT`` is a *bare repost* of ``retweet_of``. A row can
be both; a quote with NULL text is neither.

Two distinct sets feed the metrics:

* A, the distinct reactions over nine columns (:data:`REACTION_COLUMNS`);
* R, the distinct participations (reactions and bare reposts) over seven
  columns (:data:`PARTICIPATION_COLUMNS`).

NULLs compare equal in both and keyword arrays compare element by element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BARE_TEXT = "RT"

# The nine columns that make a reaction distinct.
REACTION_COLUMNS = [
    "id", "original", "created_at", "user_verified", "user_followers",
    "factchecked", "positive_score", "country", "keywords",
]
# The seven columns that make a participation distinct.
PARTICIPATION_COLUMNS = [
    "id", "original", "created_at", "user_verified", "user_followers",
    "country", "keywords",
]
POST_COLUMNS = [
    "id", "text", "lang", "created_at", "user_verified", "user_followers",
    "reply_to", "retweet_of", "factchecked", "positive_score",
    "negative_score", "country", "keywords",
]


def is_bare() -> Column:
    """Text exactly ``RT``; NULL text is not bare."""
    return F.coalesce(F.col("text") == F.lit(BARE_TEXT), F.lit(False))


def is_reaction() -> Column:
    """Replies with any text, or quotes and reposts with text other than ``RT``."""
    has_text = F.coalesce(F.col("text") != F.lit(BARE_TEXT), F.lit(False))
    return F.col("reply_to").isNotNull() | (F.col("retweet_of").isNotNull() & has_text)


def original() -> Column:
    return F.coalesce(F.col("retweet_of"), F.col("reply_to"))


def reaction_edges(posts: DataFrame) -> DataFrame:
    """Every reaction row with its discussed post and edge kind; repeats kept."""
    edge = (
        F.when(F.col("reply_to").isNotNull() & F.col("retweet_of").isNotNull(), "rt_quote")
        .when(F.col("reply_to").isNotNull(), "reply")
        .otherwise("quote")
    )
    return posts.where(is_reaction()).select(
        "id", original().alias("original"), "created_at", "user_verified",
        "user_followers", "factchecked", "positive_score", "country",
        "keywords", edge.alias("edge"),
    )


def reaction_rows(posts: DataFrame) -> DataFrame:
    """Reaction rows with ``original``, all nine comparison columns, repeats kept."""
    return posts.where(is_reaction()).select(
        "id", original().alias("original"), *REACTION_COLUMNS[2:],
    )


def bare_rows(posts: DataFrame) -> DataFrame:
    """Bare reposts credited to ``retweet_of`` (possibly NULL), repeats kept."""
    return posts.where(is_bare()).select(
        "id", F.col("retweet_of").alias("original"), *PARTICIPATION_COLUMNS[2:],
    )


def distinct_reactions(posts: DataFrame) -> DataFrame:
    """The set A: distinct reactions over the nine metric columns."""
    return reaction_rows(posts).distinct()


def participation(posts: DataFrame) -> DataFrame:
    """The set R: distinct reactions and bare reposts over seven columns."""
    reactions = reaction_rows(posts).select(*PARTICIPATION_COLUMNS)
    return reactions.unionByName(bare_rows(posts)).distinct()


def bare_retweet_counts(posts: DataFrame) -> DataFrame:
    """Bare reposts per reposted post, repeats counted; NULL is its own group."""
    return (
        posts.where(is_bare())
        .groupBy(F.col("retweet_of").alias("original"))
        .agg(F.count(F.lit(1)).alias("bare_rts"))
    )


def polar_reactions(posts: DataFrame, positive_above: float = 0.6,
                    negative_below: float = 0.4) -> DataFrame:
    """Distinct reactions scoring clearly positive or clearly negative."""
    score = F.col("positive_score")
    polarity = (
        F.when(score > F.lit(positive_above), "positive")
        .when(score < F.lit(negative_below), "negative")
    )
    return (
        distinct_reactions(posts)
        .withColumn("polarity", polarity)
        .where(F.col("polarity").isNotNull())
    )


def language_mix(posts: DataFrame) -> DataFrame:
    """Distinct reactions per discussed post and language, and its number of known languages.

    An unknown language is a row of its own and doesn't count as a language.
    """
    distinct = posts.where(is_reaction()).select(
        "id", original().alias("original"), *REACTION_COLUMNS[2:], "lang").distinct()
    mix = distinct.groupBy("original", "lang").agg(F.count(F.lit(1)).alias("reactions"))
    # The window holds one row per language of a post.
    return mix.withColumn("languages", F.count("lang").over(Window.partitionBy("original")))


def participation_entries(posts: DataFrame, include_null_original: bool = False) -> DataFrame:
    """One entry per post and the discussed post it counts towards.

    Each entry carries the nine comparison columns plus two flags: ``reacted``
    (the row is in A's source) and ``bare`` (the row is a bare repost). A post
    maps to at most one non-NULL original; a reply whose text is ``RT`` also
    yields a bare entry under the NULL original, which is emitted only when
    ``include_null_original`` is set. One scan of ``posts`` feeds everything.
    """
    reacted = is_reaction()
    bare_with_target = is_bare() & F.col("retweet_of").isNotNull()
    cols = [F.col(c) for c in REACTION_COLUMNS if c not in ("original",)]
    main = F.when(
        reacted | bare_with_target,
        F.struct(
            original().alias("original"),
            reacted.cast("int").alias("reacted"),
            bare_with_target.cast("int").alias("bare"),
        ),
    )
    entries = [main]
    if include_null_original:
        entries.append(F.when(
            is_bare() & F.col("retweet_of").isNull(),
            F.struct(
                F.lit(None).cast("bigint").alias("original"),
                F.lit(0).alias("reacted"),
                F.lit(1).alias("bare"),
            ),
        ))
        entry = F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull()))
        exploded = posts.select(*cols, entry.alias("e"))
    else:
        exploded = posts.select(*cols, main.alias("e")).where(F.col("e").isNotNull())
    return exploded.select(
        "id", F.col("e.original").alias("original"), *REACTION_COLUMNS[2:],
        F.col("e.reacted").alias("reacted"), F.col("e.bare").alias("bare"),
    )
