"""How far accounts' posts travel, judged by who passes them on.

An account is worth more when its posts are passed on by accounts that are
themselves much passed on: the scores of a random walk that follows reposts
with a probability of 0.85, and else starts anew at any account. A walk that
reaches an account without reposts of its own starts anew as well.

Where that walk ends up is proportional to ``y = 1 + 0.85 * (what y passes
on)``, so neither the number of accounts nor the mass of accounts without
reposts has to travel between rounds. A round only passes on what the one
before added, and accounts that nothing reaches drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.normalize import normalized
from chorus.session import stored
from chorus.sources.messages import MESSAGE_KEY

FOLLOW = 0.85
# Rounds end when none adds more than this share to any score.
TOLERANCE = 3e-5


def repost_links(messages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: how often one account reposts another."""
    accounts = [F.col("s.user.id").alias("source"), F.col("s.retweeted_status.user.id").alias("target")]
    reposts = normalized(messages, kinds=["retweet", "retweeted_quote"], extra=accounts)
    return reposts.select(*MESSAGE_KEY, "source", "target").dropDuplicates(MESSAGE_KEY) \
        .where("source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def influence(links: DataFrame) -> DataFrame:
    """``(user_id, retweets, score)`` for every account on a link; scores sum to 1.

    ``links`` are ``(source, target, weight)`` rows, each pair once. Without
    links there are no accounts.
    """
    links = stored(links, "links")
    given = links.groupBy("source").agg(F.sum("weight").alias("given"))
    shares = stored(links.join(given, "source").select(
        "source", "target", (FOLLOW * F.col("weight") / F.col("given")).alias("share")), "shares")
    state = stored(links.select(F.explode(F.array(
        F.struct(F.col("source").alias("user_id"), F.lit(0).cast("bigint").alias("weight")),
        F.struct(F.col("target").alias("user_id"), "weight"))).alias("end")).groupBy("end.user_id").agg(
        F.sum("end.weight").alias("retweets")).withColumns({"total": F.lit(1.0), "added": F.lit(1.0)}), "scores")
    while True:
        passed = state.where("added > 0").select(F.col("user_id").alias("source"), "added").join(shares, "source") \
            .groupBy(F.col("target").alias("user_id")).agg(F.sum(F.col("added") * F.col("share")).alias("new"))
        state = stored(state.drop("added").join(passed, "user_id", "left").select(
            "user_id", "retweets", (F.col("total") + F.coalesce("new", F.lit(0.0))).alias("total"),
            F.coalesce("new", F.lit(0.0)).alias("added")), "scores")
        most, everything = state.agg(F.max(F.col("added") / F.col("total")), F.sum("total")).first()
        if (most or 0) < TOLERANCE:
            return state.select("user_id", "retweets", (F.col("total") / F.lit(everything or 1.0)).alias("score"))


def influential_accounts(messages: DataFrame) -> DataFrame:
    """Influence of all accounts of a message log that repost or are reposted."""
    return influence(repost_links(messages))
