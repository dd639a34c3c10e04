"""What discussed posts say, recovered from the copies that reactions carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.times import parse_status_time
from chorus.operators.lookup import never_shipped
from chorus.operators.normalize import full_text, normalized
from chorus.operators.reactions import original
from chorus.sources.messages import decode


def _copy(status: Column, lang: Column, place: int) -> Column:
    """A status object as a copy of its post; NULL without an id or a full text."""
    text = full_text(status)
    return F.when(status["id"].isNotNull() & text.isNotNull(), F.struct(
        status["id"].alias("id"), F.lit(-place).alias("place"), text.alias("text"), lang.alias("lang"),
        status["created_at"].alias("created_at"), status["user"]["id"].alias("user_id"),
        status["user"]["screen_name"].alias("screen_name")))


def post_copies(messages: DataFrame) -> DataFrame:
    """Every status object in a message: itself, the reposted, the quoted, and the one that the reposted quotes."""
    s = F.col("s")
    repost, quoted = s["retweeted_status"], s["quoted_status"]
    inner = repost["quoted_status"]
    copies = F.array(_copy(s, F.col("lang"), 0), _copy(repost, repost["lang"], 1),
                     _copy(quoted, quoted["lang"], 2), _copy(inner, inner["lang"], 3))
    return decode(messages).where("is_status").select(
        "received_at", "topic_partition", "msg_offset", F.explode(copies).alias("copy")).where("copy IS NOT NULL")


def latest_copies(messages: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (unique by ``original``) with what the latest copy of each post says.

    The copy from the message received last counts; then that of the higher
    partition, the higher offset, and the outermost one of a message. Posts
    that no message has a copy of stay, with NULLs. Copies are compared
    before they are shuffled, so a post that everybody quotes is no hot key.
    """
    order = F.struct("received_at", "topic_partition", "msg_offset", "copy.place")
    latest = post_copies(messages).groupBy(F.col("copy.id").alias("original")).agg(F.max_by("copy", order).alias("copy"))
    return wanted.join(never_shipped(latest), "original", "left").select(
        "original", "copy.text", "copy.lang", parse_status_time(F.col("copy.created_at")).alias("created_at"),
        "copy.user_id", "copy.screen_name")


def discussed_posts(messages: DataFrame) -> DataFrame:
    """``(original, text, lang, created_at, user_id, screen_name)`` per discussed post."""
    return latest_copies(messages, normalized(messages).select(original().alias("original")).where("original IS NOT NULL").distinct())
