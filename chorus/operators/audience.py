"""Who a discussion reaches, counted by account.

Stored reactions don't say which account reacted, so the same person counts
as often as they react. The raw messages name the account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.normalize import normalized
from chorus.operators.reactions import original
from chorus.sources.messages import MESSAGE_KEY


def discussion_audience(messages: DataFrame) -> DataFrame:
    """Per discussed post: reactions, distinct accounts, verified ones, and followers together.

    An account counts once, with its highest number of followers and as
    verified if it ever was so here; NULL and negative numbers are 0.
    Reactions without an account id are left out. Rows are first reduced per
    post and account, which spreads a viral post over all tasks.
    """
    accounts_named = normalized(messages, extra=[F.col("s.user.id").alias("user_id")]).where("user_id IS NOT NULL")
    reactions = accounts_named.select(
        *MESSAGE_KEY, original().alias("original"), "user_id", "user_verified", "user_followers",
    ).dropDuplicates(MESSAGE_KEY)
    accounts = reactions.groupBy("original", "user_id").agg(
        F.count(F.lit(1)).alias("reactions"),
        F.max(F.coalesce("user_verified", F.lit(False))).alias("verified"),
        F.max(F.greatest("user_followers", F.lit(0))).cast("bigint").alias("followers"),
    )
    return accounts.groupBy("original").agg(
        F.sum("reactions").alias("reactions"),
        F.count(F.lit(1)).alias("users"),
        F.count_if("verified").alias("verified_users"),
        F.sum("followers").alias("audience"),
    )
