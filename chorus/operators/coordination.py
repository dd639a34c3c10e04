"""Groups of accounts that keep sharing the same posts at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.times import parse_status_time
from chorus.operators.components import connected_components
from chorus.operators.normalize import normalized
from chorus.session import stored


def shares(messages: DataFrame) -> DataFrame:
    """``(account, post, at)``: who shared which post when, in seconds; each once."""
    fields = [F.col("s.user.id").alias("account"), F.col("s.retweeted_status.id").alias("post"),
              F.unix_timestamp(parse_status_time(F.col("s.created_at"))).alias("at")]
    rows = normalized(messages, kinds=["retweet", "retweeted_quote"], extra=fields)
    return rows.select("account", "post", "at").dropna().distinct()


def linked_accounts(shared: DataFrame, min_posts: int = 2, within: int = 24 * 3600) -> DataFrame:
    """``(a, b)`` with ``a < b``: accounts that shared ``min_posts`` posts at most ``within`` seconds apart.

    ``shared`` has ``account``, ``post`` and ``at``. Accounts that share
    ``min_posts`` posts still share one when each leaves out the
    ``min_posts - 1`` most popular of its own. So a post that everybody shares
    is no reason to compare everybody, and accounts with fewer posts drop out.
    """
    shared = stored(shared, "shares")
    fans = shared.groupBy("post").agg(F.count_distinct("account").alias("fans"))
    popular = Window.partitionBy("account").orderBy(F.desc("fans"), "post")
    left_out = shared.select("account", "post").distinct().join(fans, "post") \
        .withColumn("place", F.row_number().over(popular)).where(F.col("place") < min_posts)
    keys = stored(shared.join(left_out, ["account", "post"], "left_anti")
                  .withColumn("slot", F.floor(F.col("at") / within)), "share-keys")
    first = keys.select(F.col("account").alias("x"), "post", F.col("at").alias("x_at"),
                        F.explode(F.array(F.col("slot"), F.col("slot") + 1)).alias("slot"))
    second = keys.select(F.col("account").alias("y"), "post", F.col("at").alias("y_at"), "slot")
    pairs = first.join(second, ["post", "slot"]).where(
        (F.col("x") != F.col("y")) & F.col("y_at").between(F.col("x_at"), F.col("x_at") + within)) \
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    # Only the shares of the less active account of a pair are listed: one busy account meets thousands of others.
    shared_times = shared.groupBy("account").agg(F.count(F.lit(1)).alias("times"))
    a_times, b_times = (shared_times.toDF(account, f"{account}_times") for account in ("a", "b"))
    b_busier = F.col("a_times") <= F.col("b_times")
    ordered = pairs.join(a_times, "a").join(b_times, "b").select(
        F.when(b_busier, F.col("a")).otherwise(F.col("b")).alias("quiet"),
        F.when(b_busier, F.col("b")).otherwise(F.col("a")).alias("busy"))
    of_quiet, of_busy = (shared.select(F.col("account").alias(name), "post", F.col("at").alias(f"{name}_at")) for name in ("quiet", "busy"))
    return ordered.join(of_quiet, "quiet").join(of_busy, ["busy", "post"]).where(F.abs(F.col("quiet_at") - F.col("busy_at")) <= within) \
        .groupBy("quiet", "busy").agg(F.count_distinct("post").alias("posts")).where(F.col("posts") >= min_posts) \
        .select(F.least("quiet", "busy").alias("a"), F.greatest("quiet", "busy").alias("b"))


def coordinated_accounts(messages: DataFrame, min_posts: int = 2, within: int = 24 * 3600) -> DataFrame:
    """``(user_id, group_id, partners, members)`` of every account linked to another.

    ``group_id`` is the smallest account of the connected group, ``partners``
    counts direct links and ``members`` the group's accounts.
    """
    links = stored(linked_accounts(shares(messages), min_posts, within), "account-links")
    partners = links.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("partners"))
    groups = connected_components(links).select(F.col("vertex").alias("user_id"), F.col("component").alias("group_id"))
    members = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(members, "group_id").join(partners, "user_id").select("user_id", "group_id", "partners", "members")
