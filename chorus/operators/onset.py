"""When discussions turned controversial."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.metrics import NEGATIVE_BELOW, POSITIVE_ABOVE, _stance, controversiality_score
from chorus.operators.reactions import distinct_reactions


def controversy_onset(posts: DataFrame, min_reactions: int = 10, threshold: float = 0.5) -> DataFrame:
    """``(original, first_reaction, onset, re, controversiality)`` per discussion that ever turned controversial.

    ``onset`` is the first time at which the reactions so far are at least
    ``min_reactions`` and their controversiality at least ``threshold``.
    Reactions of one time count together; undated ones don't count.

    Running totals are taken over the hours of a post and then inside each
    hour, so no task holds more of a busy post than the distinct times of one
    hour.
    """
    pos, neu, neg = _stance(F.col("positive_score"), POSITIVE_ABOVE, NEGATIVE_BELOW)
    times = distinct_reactions(posts).where("original IS NOT NULL AND created_at IS NOT NULL") \
        .groupBy("original", "created_at").agg(
            F.count(F.lit(1)).alias("re"), F.count_if(pos).alias("pos"), F.count_if(neu).alias("neu"),
            F.count_if(neg).alias("neg")).withColumn("hour", F.date_trunc("hour", "created_at"))
    counts = ["re", "pos", "neu", "neg"]
    hours = times.groupBy("original", "hour").agg(F.min("created_at").alias("first"), *(F.sum(c).alias(c) for c in counts))
    earlier = Window.partitionBy("original").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select(
        "original", "hour", F.min("first").over(Window.partitionBy("original")).alias("first_reaction"),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts))
    so_far = Window.partitionBy("original", "hour").orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    running = times.join(before, ["original", "hour"]).select(
        "original", "first_reaction", "created_at", *((F.col(f"{c}_before") + F.sum(c).over(so_far)).alias(c) for c in counts))
    score = controversiality_score(F.col("pos"), F.col("neu"), F.col("neg"), F.col("re"))
    reached = running.withColumn("controversiality", score).where(
        (F.col("re") >= min_reactions) & (F.col("controversiality") >= threshold))
    first = F.min_by(F.struct(F.col("created_at").alias("onset"), "re", "controversiality"), "created_at")
    return reached.groupBy("original", "first_reaction").agg(first.alias("at")).select("original", "first_reaction", "at.*")
