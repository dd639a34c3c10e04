"""Per discussed post metrics: reach, stance mix, spread and controversiality.

The metrics compare reactions over nine columns (set A) and participations
over seven (set R); see :mod:`chorus.operators.reactions`. Rather than
scanning the posts four times and joining three aggregates, the plan here is:

1. one scan maps each post to the discussed post it counts towards;
2. rows are hash-partitioned by ``(original, id)``, which spreads a viral
   discussion over all tasks by post id, and the two distinct sets are formed
   by two aggregations that reuse that partitioning (no extra exchange);
3. one aggregation by ``original``, with map-side partial aggregation, gives
   every metric at once.

Stance buckets: positive above 0.6, negative below 0.4, neutral from 0.4 to
0.6 with both ends included; a NULL score counts only in the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.ranking import rank_descending, round_significant, top_k_with_ties
from chorus.operators.reactions import (
    PARTICIPATION_COLUMNS,
    REACTION_COLUMNS,
    distinct_reactions,
    participation,
    participation_entries,
)

POSITIVE_ABOVE = 0.6
NEGATIVE_BELOW = 0.4

METRICS_COLUMNS = [
    "tweet_id", "earliest", "latest", "resonance", "resonance_adjusted",
    "pos_re", "neu_re", "neg_re", "bare_rts", "all_re", "positivity",
    "negativity", "neutrality_abs", "controversiality",
    "controversiality_adjusted", "countries", "countries_count",
]


def _stance(score: Column, positive_above: float, negative_below: float):
    pos = score > F.lit(positive_above)
    neg = score < F.lit(negative_below)
    neu = (score >= F.lit(negative_below)) & (score <= F.lit(positive_above))
    return pos, neu, neg


def follower_weight(followers: Column) -> Column:
    """log10 of followers, 0 for NULL, zero or negative counts."""
    return F.when(followers > 0, F.log10(followers.cast("double"))).otherwise(F.lit(0.0))


def countries_list(countries_set: Column) -> Column:
    """Distinct codes in code point order joined by ', '; NULL when none."""
    return F.nullif(F.array_join(F.array_sort(countries_set), ", "), F.lit(""))


def participation_groups(posts: DataFrame, include_null_original: bool = False,
                         positive_above: float = POSITIVE_ABOVE,
                         negative_below: float = NEGATIVE_BELOW) -> DataFrame:
    """One row per member of R with the A rows and bare reposts it holds.

    Columns: the seven participation columns, ``all_re`` / ``pos_re`` /
    ``neu_re`` / ``neg_re`` (distinct reactions sharing those seven columns),
    ``factchecked_re``, ``scored_re`` and ``bare`` (bare reposts, repeats
    counted).
    """
    entries = participation_entries(posts, include_null_original)
    # Reposts of one quote share its id, so users' columns spread them too.
    # Both aggregations below group by supersets of these keys and so run
    # without another shuffle.
    spread = entries.repartition("original", "id", "user_followers", "country")
    a_rows = spread.groupBy(*REACTION_COLUMNS).agg(
        F.max("reacted").alias("reacted"),
        F.sum("bare").alias("bare"),
    )
    reacted = F.col("reacted") == 1
    pos, neu, neg = _stance(F.col("positive_score"), positive_above, negative_below)

    def count_where(cond: Column) -> Column:
        return F.sum(F.when(reacted & cond, 1).otherwise(0))

    return a_rows.groupBy(*PARTICIPATION_COLUMNS).agg(
        F.sum("reacted").alias("all_re"),
        count_where(pos).alias("pos_re"),
        count_where(neu).alias("neu_re"),
        count_where(neg).alias("neg_re"),
        count_where(F.col("factchecked")).alias("factchecked_re"),
        count_where(F.col("positive_score").isNotNull()).alias("scored_re"),
        F.sum("bare").alias("bare"),
    )


def discussion_summary(posts: DataFrame, include_null_original: bool = False, by: list[Column] | None = None) -> DataFrame:
    """Everything the metrics need, one row per original of R.

    ``by`` splits an original's row further, by columns made from those of R.
    """
    groups = participation_groups(posts, include_null_original)
    return groups.groupBy("original", *(by or [])).agg(
        F.min("created_at").alias("earliest"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("resonance"),
        F.sum(follower_weight(F.col("user_followers"))).alias("resonance_adjusted"),
        F.count_if(F.col("user_verified")).alias("verified_users"),
        F.collect_set("country").alias("countries_set"),
        F.sum("all_re").alias("all_re"),
        F.sum("pos_re").alias("pos_re"),
        F.sum("neu_re").alias("neu_re"),
        F.sum("neg_re").alias("neg_re"),
        F.sum("factchecked_re").alias("factchecked_re"),
        F.sum("scored_re").alias("scored_re"),
        F.sum("bare").alias("bare_total"),
    )


SUMMARY_DDL = (
    "original bigint, earliest timestamp, last_seen timestamp, resonance bigint, resonance_adjusted double, "
    "verified_users bigint, countries_set array<string>, all_re bigint, pos_re bigint, neu_re bigint, neg_re bigint, "
    "factchecked_re bigint, scored_re bigint, bare_total bigint")


# What a batch of entries adds to the sets A and R, and its bare reposts.
NEWS_COLUMNS = ["reacted", "new_reaction", "new_participation", "bare"]


def news(entries: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct ``entries`` that tell more than the ``known`` ones.

    ``entries`` are those of :func:`participation_entries`; ``known`` are
    earlier results. ``new_reaction`` marks a row that no known reaction
    equals, ``new_participation`` one row of each participation that is not
    known, and ``bare`` counts bare reposts, repeats included. Both comparisons
    and both distinct sets need a single shuffle.
    """
    rows = entries.withColumn("known", F.lit(0)).unionByName(
        known.select(*REACTION_COLUMNS, "reacted", F.lit(0).alias("bare"), F.lit(1).alias("known")))
    distinct = rows.repartition("original", "id", "user_followers", "country").groupBy(*REACTION_COLUMNS).agg(
        F.max("reacted").alias("reacted"), F.max(F.col("reacted") * F.col("known")).alias("known_reaction"),
        F.max("known").alias("known"), F.sum("bare").cast("int").alias("bare"))
    # The rows of one participation differ in score and fact-check only.
    first = F.row_number().over(Window.partitionBy(*PARTICIPATION_COLUMNS).orderBy(F.desc("known"))) == 1
    return distinct.withColumn("new_participation", (first & (F.col("known") == 0)).cast("int")) \
        .withColumn("new_reaction", F.col("reacted") - F.col("known_reaction")) \
        .where("new_reaction + new_participation + bare > 0").select(*REACTION_COLUMNS, *NEWS_COLUMNS)


def news_summaries(rows: DataFrame) -> DataFrame:
    """What the rows of :func:`news` add to the summaries, as parts for :func:`merge_summaries`.

    There is a part for each country of a discussed post, so that only numbers are summed here.
    """
    score = F.col("positive_score")
    reaction, joined = F.col("new_reaction") == 1, F.col("new_participation") == 1
    pos, neu, neg = (F.count_if(reaction & stance) for stance in _stance(score, POSITIVE_ABOVE, NEGATIVE_BELOW))
    joined_at = F.when(joined, F.col("created_at"))
    return rows.groupBy("original", "country").agg(
        F.min(joined_at).alias("earliest"), F.max(joined_at).alias("last_seen"),
        F.count_if(joined).alias("resonance"),
        F.sum(F.when(joined, follower_weight(F.col("user_followers"))).otherwise(0.0)).alias("resonance_adjusted"),
        F.count_if(joined & F.col("user_verified")).alias("verified_users"),
        F.count_if(reaction).alias("all_re"), pos.alias("pos_re"), neu.alias("neu_re"), neg.alias("neg_re"),
        F.count_if(reaction & F.col("factchecked")).alias("factchecked_re"),
        F.count_if(reaction & score.isNotNull()).alias("scored_re"),
        F.sum("bare").alias("bare_total"),
    ).withColumn("countries_set", F.array_compact(F.array("country"))).drop("country")


def merge_summaries(parts: DataFrame) -> DataFrame:
    """One summary row per discussed post from the parts of several batches."""
    counts = ["resonance", "resonance_adjusted", "verified_users", "all_re", "pos_re", "neu_re", "neg_re",
              "factchecked_re", "scored_re", "bare_total"]
    return parts.groupBy("original").agg(
        F.min("earliest").alias("earliest"), F.max("last_seen").alias("last_seen"),
        # Countries are few, so the lists of all batches stay short.
        F.array_distinct(F.flatten(F.collect_set("countries_set"))).alias("countries_set"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))


def controversiality_score(pos: Column, neu: Column, neg: Column, total: Column) -> Column:
    """1 - (|pos - neg| + neu) / total."""
    return F.lit(1.0) - (F.abs(pos - neg) + neu) / total


def discussion_metrics(posts: DataFrame, corrected: bool = False) -> DataFrame:
    """The metrics view: 17 columns per discussed post with distinct reactions.

    With ``corrected`` the evident intent is restored: ``latest`` is the last
    participation time, neutrality counts neutral reactions and treats absent
    bare reposts as 0, and ``verified_users`` is added.
    """
    return summary_metrics(discussion_summary(posts), corrected)


def summary_metrics(summary: DataFrame, corrected: bool = False, by: list[str] | None = None) -> DataFrame:
    """The metrics of :func:`discussion_metrics` from a :func:`discussion_summary`, with its columns ``by``."""
    s = summary.where(F.col("all_re") > 0)
    all_re = F.col("all_re").cast("double")
    pos = F.col("pos_re").cast("double")
    neu = F.col("neu_re").cast("double")
    neg = F.col("neg_re").cast("double")
    bare = F.nullif(F.col("bare_total"), F.lit(0)).cast("bigint")
    if corrected:
        b = F.coalesce(bare, F.lit(0)).cast("double")
        neutrality = (neu + b) / (all_re + b)
        latest = F.col("last_seen")
    else:
        neutrality = (neg + bare.cast("double")) / (all_re + bare.cast("double"))
        latest = F.col("earliest")
    contro = controversiality_score(pos, neu, neg, all_re)
    cols = [
        F.col("original").alias("tweet_id"),
        F.col("earliest"),
        latest.alias("latest"),
        F.col("resonance").cast("bigint").alias("resonance"),
        F.col("resonance_adjusted").cast("double").alias("resonance_adjusted"),
        pos.alias("pos_re"),
        neu.alias("neu_re"),
        neg.alias("neg_re"),
        bare.alias("bare_rts"),
        all_re.alias("all_re"),
        (pos / all_re).alias("positivity"),
        (neg / all_re).alias("negativity"),
        neutrality.alias("neutrality_abs"),
        contro.alias("controversiality"),
        (contro * F.log10(F.col("resonance").cast("double"))).alias("controversiality_adjusted"),
        countries_list(F.col("countries_set")).alias("countries"),
        F.size("countries_set").cast("bigint").alias("countries_count"),
    ]
    if corrected:
        cols.append(F.col("verified_users").cast("bigint").alias("verified_users"))
    return s.select(*(by or []), *cols)


def stance_counts(posts: DataFrame) -> DataFrame:
    """Per original with reactions: distinct reactions by stance, as doubles."""
    pos, neu, neg = _stance(F.col("positive_score"), POSITIVE_ABOVE, NEGATIVE_BELOW)
    return distinct_reactions(posts).groupBy("original").agg(
        F.count(F.lit(1)).cast("double").alias("all_re"),
        F.count_if(pos).cast("double").alias("pos_re"),
        F.count_if(neu).cast("double").alias("neu_re"),
        F.count_if(neg).cast("double").alias("neg_re"),
    )


def discussion_reach(posts: DataFrame) -> DataFrame:
    """Per original of R (NULL included): first time, size, weighted reach."""
    return participation(posts).groupBy("original").agg(
        F.min("created_at").alias("earliest"),
        F.min("created_at").alias("latest"),
        F.count(F.lit(1)).alias("resonance"),
        F.sum(follower_weight(F.col("user_followers"))).alias("resonance_adjusted"),
        F.count_if(F.col("user_verified")).cast("bigint").alias("verified_users"),
    )


def discussion_countries(posts: DataFrame) -> DataFrame:
    """Per original of R (NULL included): distinct countries as list and count."""
    return participation(posts).groupBy("original").agg(
        F.collect_set("country").alias("s")
    ).select(
        "original",
        countries_list(F.col("s")).alias("countries"),
        F.size("s").cast("bigint").alias("countries_count"),
    )


def verified_reach_share(posts: DataFrame) -> DataFrame:
    """Per discussed post: weighted reach, the part of it from verified users, and its share.

    Posts with bare reposts only are included; the share is NULL where nobody has a follower.
    """
    weight = follower_weight(F.col("user_followers"))
    reach = participation(posts).where("original IS NOT NULL").groupBy("original").agg(
        F.sum(weight).alias("resonance_adjusted"),
        F.sum(F.when(F.col("user_verified"), weight).otherwise(0.0)).alias("verified_reach"),
    )
    return reach.withColumn(
        "verified_share", F.col("verified_reach") / F.nullif(F.col("resonance_adjusted"), F.lit(0.0)))


def factcheck_effect(posts: DataFrame) -> DataFrame:
    """Stance of reactions before and after the first one that links a fact-check.

    One row per discussed post with such a reaction. Reactions of exactly that
    time are on neither side, and undated ones are left out.
    """
    dated = distinct_reactions(posts).where("original IS NOT NULL AND created_at IS NOT NULL")
    first = dated.where("factchecked").groupBy("original").agg(F.min("created_at").alias("first_factcheck"))
    score = F.col("positive_score")
    stances = _stance(score, POSITIVE_ABOVE, NEGATIVE_BELOW)
    sides = {"before": F.col("created_at") < F.col("first_factcheck"),
             "after": F.col("created_at") > F.col("first_factcheck")}
    counts = [column for side, inside in sides.items() for column in (
        F.count_if(inside).alias(f"{side}_re"), F.avg(F.when(inside, score)).alias(f"{side}_score"),
        *(F.count_if(inside & stance).alias(f"{side}_{name}") for name, stance in zip(("pos", "neu", "neg"), stances)))]
    summed = dated.join(first, "original").groupBy("original", "first_factcheck").agg(*counts)
    contro = [controversiality_score(
        *(F.col(f"{side}_{name}") for name in ("pos", "neu", "neg")), F.nullif(F.col(f"{side}_re"), F.lit(0)),
    ).alias(f"{side}_controversiality") for side in sides]
    return summed.select("original", "first_factcheck", "before_re", "after_re", "before_score", "after_score", *contro)


def controversiality(posts: DataFrame) -> DataFrame:
    """Per non-NULL original with reactions: stance counts, reach and score."""
    s = discussion_summary(posts).where(F.col("all_re") > 0)
    all_re = F.col("all_re").cast("double")
    pos = F.col("pos_re").cast("double")
    neu = F.col("neu_re").cast("double")
    neg = F.col("neg_re").cast("double")
    return s.select(
        "original",
        F.col("resonance").cast("bigint").alias("resonance"),
        all_re.alias("all_re"), pos.alias("pos_re"), neu.alias("neu_re"), neg.alias("neg_re"),
        controversiality_score(pos, neu, neg, all_re).alias("controversiality"),
    )


def discussion_quality(posts: DataFrame) -> DataFrame:
    """Shares of fact-checked and scored reactions and of verified participants."""
    s = discussion_summary(posts).where(F.col("all_re") > 0)
    return s.select(
        "original",
        (F.col("factchecked_re") / F.col("all_re")).alias("factchecked_share"),
        (F.col("scored_re") / F.col("all_re")).alias("scored_share"),
        (F.col("verified_users") / F.col("resonance")).alias("verified_share"),
    )


def with_rank_key(metrics: DataFrame) -> DataFrame:
    """Adjusted controversiality rounded to 9 significant digits, for ordering."""
    return metrics.withColumn("_rank_key", round_significant("controversiality_adjusted"))


def rank_discussions(posts: DataFrame) -> DataFrame:
    """Every discussed post with its rank by adjusted controversiality, ties shared."""
    m = with_rank_key(discussion_metrics(posts)).select(
        "tweet_id", "controversiality_adjusted", "_rank_key")
    ranked = rank_descending(m, "_rank_key")
    return ranked.select("tweet_id", "controversiality_adjusted", "rank") \
        .orderBy(F.desc("controversiality_adjusted"), "tweet_id")


def top_controversial(posts: DataFrame, k: int = 100) -> DataFrame:
    """The discussed posts ranked at most ``k``; boundary ties all included."""
    m = with_rank_key(discussion_metrics(posts))
    top = top_k_with_ties(m, "_rank_key", k)
    return top.select(
        "tweet_id", "rank", "controversiality_adjusted", "controversiality",
        "resonance", "all_re",
    ).orderBy("rank", "tweet_id")


def metrics_page(posts: DataFrame, min_resonance: int = 10, offset: int = 20,
                 limit: int = 50) -> DataFrame:
    """One page of the metrics as a client requests it: filter, order, skip, take.

    Order: adjusted controversiality descending (rounded to 9 significant
    digits), then ``tweet_id``. Each task keeps only ``offset + limit`` rows.
    """
    m = with_rank_key(discussion_metrics(posts)).where(F.col("resonance") >= min_resonance)
    page = (
        m.orderBy(F.desc("_rank_key"), F.asc("tweet_id"))
        .limit(offset + limit)
        .select("tweet_id", "resonance", "controversiality_adjusted", "countries", "_rank_key")
    )
    # At most offset + limit rows reach this window.
    order = Window.orderBy(F.desc("_rank_key"), F.asc("tweet_id"))
    return (
        page.withColumn("position", F.row_number().over(order).cast("bigint"))
        .where(F.col("position") > offset)
        .select("position", "tweet_id", "resonance", "controversiality_adjusted", "countries")
        .orderBy("position")
    )
