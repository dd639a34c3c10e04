"""Fuzzy joins: pairs of strings from two tables with Jaro score >= t.

Every pair is never formed. A score of at least ``t`` needs
``shorter/longer >= 3t - 2`` and at least ``m >= (3t - 1) / (1/|a| + 1/|b|)``
shared characters (each match pairs equal characters). Strings become sets
of ``character#occurrence`` tokens sorted rarest first; by the prefix
principle two strings sharing ``m`` tokens share two of the first
``n - m + 2`` of each, with ``m`` taken at its smallest over the lengths the
first bound allows. Only strings sharing such a pair of tokens are compared,
so the join is exact and its work grows with the candidates, not the product.
Pairs are far more selective keys than single characters, of which there are
only as many as letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.jaro import code_points, with_jaro
from chorus.operators.lookup import maybe_broadcast

DEFAULT_THRESHOLD = 0.85
# Keeps rounding from shutting out pairs that just reach the threshold.
TOLERANCE = 1e-9


def _tokenised(strings: DataFrame, side: str) -> DataFrame:
    """``(side, s, n, tokens)`` with occurrence-numbered character tokens."""
    with_chars = strings.select("s", code_points(F.col("s")).alias("chars"))
    chars = F.col("chars")
    tokens = F.transform(
        chars,
        lambda c, i: F.concat(c, F.lit("#"), F.size(F.filter(F.slice(chars, 1, i + 1),
                                                             lambda x: x == c)).cast("string")),
    )
    return with_chars.select(F.lit(side).alias("side"), "s", F.size(chars).alias("n"),
                             tokens.alias("tokens"))


def _least_overlap(n: Column, t: float) -> Column:
    """Tokens that a string of ``n`` code points shares with any partner at least."""
    ratio = 3 * t - 2 - TOLERANCE
    partner = F.greatest(F.lit(1), F.ceil(n * F.lit(max(ratio, 0.0))))
    need = F.lit(3 * t - 1 - TOLERANCE) * n * partner / (n + partner)
    return F.greatest(F.lit(1), F.ceil(need - F.lit(1e-9))).cast("int")


def _keys(ordered: Column, n: Column, t: float) -> Column:
    """Join keys of a string: the pairs of tokens in its prefix, hashed.

    Where one shared token can be enough, each token is a key as well.
    """
    overlap = _least_overlap(n, t)
    prefix = F.slice(ordered, 1, n - F.greatest(overlap, F.lit(2)) + 2)
    pairs = F.flatten(F.transform(prefix, lambda a, i: F.transform(
        F.slice(prefix, i + 2, F.size(prefix)), lambda b: F.xxhash64(a["tok"], b["tok"]))))
    single = F.transform(F.filter(ordered, lambda _: overlap == 1), lambda a: F.xxhash64(a["tok"]))
    return F.concat(pairs, single)


def similarity_join(left: DataFrame, right: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    variant: str = "standard") -> DataFrame:
    """``(left_token, right_token, score)`` for pairs scoring at least ``threshold``.

    ``left`` and ``right`` each have one string column ``s``. Empty strings
    only match empty strings (score 1).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    sides = _tokenised(left.select("s").distinct(), "l").unionByName(
        _tokenised(right.select("s").distinct(), "r"))
    freq = sides.select(F.explode("tokens").alias("tok")).groupBy("tok").agg(
        F.count(F.lit(1)).alias("f"))
    exploded = sides.select("side", "s", "n", F.explode("tokens").alias("tok"))
    ranked = exploded.join(maybe_broadcast(freq), "tok")
    ordered = ranked.groupBy("side", "s", "n").agg(
        F.array_sort(F.collect_list(F.struct("f", "tok"))).alias("ordered"))
    keyed = ordered.select(
        "side", "s", "n", F.explode(_keys(F.col("ordered"), F.col("n"), threshold)).alias("key"))
    lp = keyed.where("side = 'l'").select(F.col("s").alias("left_token"), F.col("n").alias("ln"), "key")
    rp = keyed.where("side = 'r'").select(F.col("s").alias("right_token"), F.col("n").alias("rn"), "key")
    ratio = max(3 * threshold - 2 - TOLERANCE, 0.0)
    pairs = lp.join(rp, "key").where(
        F.least("ln", "rn") >= F.lit(ratio) * F.greatest("ln", "rn")
    ).select("left_token", "right_token").distinct()
    scored = with_jaro(pairs, "left_token", "right_token", "score", variant)
    out = scored.where(F.col("score") >= F.lit(threshold) - F.lit(1e-12))
    left_empty = left.where(F.col("s") == "").select(F.col("s").alias("left_token")).distinct()
    right_empty = right.where(F.col("s") == "").select(F.col("s").alias("right_token")).distinct()
    empties = left_empty.join(right_empty, F.col("left_token") == F.col("right_token"))
    return out.unionByName(empties.withColumn("score", F.lit(1.0)))
