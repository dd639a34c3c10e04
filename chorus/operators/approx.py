"""Approximate per-discussion statistics with mergeable sketches.

Reach uses a HyperLogLog sketch over a 64-bit hash of the participation
columns, so no exact distinct (and no shuffle of whole rows) is needed;
follower quantiles use Spark's mergeable quantile summaries over the exact
participation set; the top keywords are counted exactly with partial
aggregation and cut with a distributed top-k, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.activity import keyword_occurrences
from chorus.operators.reactions import PARTICIPATION_COLUMNS, participation, participation_entries

# Logarithm of the sketches' registers: nearly all estimates fall within 4%,
# and small sets are counted almost exactly.
SKETCH_LG_K = 12
QUANTILE_ACCURACY = 10000


def approx_discussion_reach(posts: DataFrame) -> DataFrame:
    """Estimated participations and exact distinct countries per discussed post."""
    entries = participation_entries(posts)
    # Hashing skips NULLs, so which columns are NULL is hashed as well.
    row_hash = F.xxhash64(*PARTICIPATION_COLUMNS, *[F.col(c).isNull() for c in PARTICIPATION_COLUMNS])
    return entries.groupBy("original").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(row_hash, F.lit(SKETCH_LG_K))).alias("approx_resonance"),
        F.size(F.collect_set("country")).cast("bigint").alias("approx_countries"),
    )


def approx_follower_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of participants' follower counts."""
    r = participation(posts).where(
        F.col("original").isNotNull() & F.col("user_followers").isNotNull())
    q = r.groupBy("original").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("user_followers", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("original", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"))


def approx_top_keywords(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent keywords over distinct reactions, with counts."""
    counts = keyword_occurrences(posts).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "keyword").limit(k)
