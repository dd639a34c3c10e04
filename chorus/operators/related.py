"""Discussions about the same matter, by the keywords of their reactions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.reactions import distinct_reactions
from chorus.session import stored

# Posts are dealt into this many groups at least, and each group is compared with each: 78 tasks.
MIN_GROUPS = 12
# Keywords of one group's posts together; two groups of this size take some 100 MB.
GROUP_KEYWORDS = 3_000_000
# Scores, and products to be added up, that are held at a time.
CHUNK = 4_000_000


def keyword_weights(posts: DataFrame, min_reactions: int = 3) -> DataFrame:
    """``(post, keyword, weight)``: how much a keyword, given by a number, tells about a discussed post.

    The weight is the number of reactions with the keyword times
    ``ln(posts / posts with it)``, scaled so that the squares of a post's
    weights sum to 1. Posts with fewer reactions are left out, and posts whose
    keywords all posts share.
    """
    reactions = distinct_reactions(posts).where("original IS NOT NULL").select(F.col("original").alias("post"), "keywords")
    sizes = stored(reactions.groupBy("post").agg(F.count(F.lit(1)).alias("re")).where(F.col("re") >= min_reactions), "discussed")
    counts = stored(reactions.select("post", F.explode(F.array_distinct("keywords")).alias("word"))
                    .where("word IS NOT NULL").groupBy("post", "word").agg(F.count(F.lit(1)).alias("n"))
                    .join(sizes, "post", "left_semi"), "keyword-counts")
    # Stored, so that a keyword keeps its number.
    spread = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
                    .withColumn("keyword", F.monotonically_increasing_id()), "keywords")
    weight = F.col("n") * F.log(F.lit(float(sizes.count())) / F.col("d"))
    weighted = counts.join(spread, "word").select("post", "keyword", weight.alias("weight"))
    norms = weighted.groupBy("post").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")).where("norm > 0")
    return weighted.join(norms, "post").select("post", "keyword", (F.col("weight") / F.col("norm")).alias("weight"))


def related_discussions(posts: DataFrame, threshold: float = 0.3, min_reactions: int = 3) -> DataFrame:
    """``(post_a, post_b, shared_keywords, similarity)`` of pairs with a cosine of at least ``threshold``, which is above 0.

    Posts are dealt into groups, and a task compares all posts of two groups.
    So only keywords are shuffled, once per group, and never pairs: posts that
    share some common keyword are far more than those that are similar.
    """
    weights = stored(keyword_weights(posts, min_reactions), "keyword-weights")
    groups = max(MIN_GROUPS, -(-weights.count() // GROUP_KEYWORDS))
    words = weights.groupBy("post").agg(F.collect_list(F.struct("keyword", "weight")).alias("words")) \
        .withColumn("group", F.pmod(F.xxhash64("post"), F.lit(groups)).cast("int"))
    meetings = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda other: F.struct(
        F.least("group", other).alias("left"), F.greatest("group", other).alias("right")))
    dealt = words.select("post", "group", F.col("words.keyword").alias("keywords"), F.col("words.weight").alias("weights"),
                         F.explode(meetings).alias("meeting")).select("meeting.*", "post", "group", "keywords", "weights")
    return dealt.groupBy("left", "right").applyInPandas(
        _comparer(threshold), "post_a bigint, post_b bigint, shared_keywords bigint, similarity double")


def _comparer(threshold: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def compare(meeting: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows["group"] == group].reset_index(drop=True) for group in meeting)
        found = []
        if len(left) and len(right):
            ids, others = left["post"].to_numpy(), right["post"].to_numpy()
            for a, b, similarity in _similar(left, right, threshold):
                # A group that meets itself has each pair twice, and each post with itself.
                once = ids[a] < others[b] if meeting[0] == meeting[1] else np.full(len(a), True)
                for i, j, value in zip(a[once], b[once], similarity[once]):
                    shared = len(np.intersect1d(left["keywords"][i], right["keywords"][j], assume_unique=True))
                    found.append((min(ids[i], others[j]), max(ids[i], others[j]), shared, value))
        return pd.DataFrame(found, columns=["post_a", "post_b", "shared_keywords", "similarity"])

    return compare


def _similar(left: pd.DataFrame, right: pd.DataFrame, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in ``left`` and ``right`` of the posts with a cosine of at least ``threshold``, and the cosines."""
    rows, keywords, weights = _entries(left)
    posts, other_keywords, other_weights = _entries(right)
    order = np.argsort(other_keywords, kind="stable")
    posts, other_keywords, other_weights = posts[order], other_keywords[order], other_weights[order]
    # Where the posts with the keyword of each entry begin, and how many they are.
    begin = np.searchsorted(other_keywords, keywords)
    meets = np.searchsorted(other_keywords, keywords, side="right") - begin
    ends = np.append(0, np.cumsum(np.bincount(rows, minlength=len(left))))
    products = np.append(0, np.cumsum(meets))[ends]
    first = 0
    while first < len(left):
        most = np.searchsorted(products, products[first] + CHUNK, side="right") - 1
        last = max(first + 1, min(most, first + CHUNK // len(right), len(left)))
        part = slice(ends[first], ends[last])
        times = meets[part]
        at = np.arange(times.sum()) + np.repeat(begin[part] - np.cumsum(times) + times, times)
        cell = np.repeat((rows[part] - first) * len(right), times) + posts[at]
        scores = np.bincount(cell, np.repeat(weights[part], times) * other_weights[at], (last - first) * len(right))
        hits = np.flatnonzero(scores >= threshold)
        yield first + hits // len(right), hits % len(right), scores[hits]
        first = last


def _entries(posts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The posts' places, keywords and weights, one entry per post and keyword."""
    return (np.repeat(np.arange(len(posts)), posts["keywords"].map(len)),
            np.concatenate(posts["keywords"].to_numpy()), np.concatenate(posts["weights"].to_numpy()))
