"""The daily report: each day's most controversial discussions, and what the posts say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.operators.discussed import latest_copies
from chorus.operators.metrics import discussion_summary, summary_metrics, with_rank_key
from chorus.session import stored
from chorus.sources.store import BATCH_COLUMN, read_batches, write_batches

DIGEST_DDL = ("day date, original bigint, rank bigint, resonance bigint, controversiality_adjusted double, "
              "countries string, text string, lang string, screen_name string")


def daily_digest(posts: DataFrame, messages: DataFrame, top: int = 10) -> DataFrame:
    """The discussions ranked at most ``top`` on each UTC day, ties included.

    A day's metrics come from its own posts alone; posts without controversy
    or without a time are left out. ``messages`` tell what a discussed post says.
    """
    day = F.to_date("created_at").alias("day")
    metrics = summary_metrics(discussion_summary(posts.where("created_at IS NOT NULL"), by=[day]), by=["day"])
    # Spark keeps a day's best rows per task before it brings the day together.
    best = with_rank_key(metrics).where("controversiality_adjusted > 0") \
        .withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("_rank_key"))).cast("bigint")) \
        .where(F.col("rank") <= top)
    best = stored(best.select("day", F.col("tweet_id").alias("original"), "rank", "resonance", "controversiality_adjusted",
                              "countries"), "best-of-days")
    said = latest_copies(messages, best.select("original").distinct()).select("original", "text", "lang", "screen_name")
    return best.join(said, "original").select("day", *[c for c in best.columns if c != "day"], "text", "lang", "screen_name")


class DigestTable:
    """The stored reports, one folder per day. A day's report replaces its earlier one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, posts: DataFrame, messages: DataFrame, top: int = 10) -> None:
        """Report on all days of ``posts``, which must hold these days in full."""
        # An entry without a post stands for each day, so that a report that has become empty is replaced too.
        days = posts.select(F.to_date("created_at").alias("day")).where("day IS NOT NULL").distinct()
        report = daily_digest(posts, messages, top).unionByName(days, allowMissingColumns=True)
        write_batches(report.repartition("day"), self.path, F.col("day"))

    def read(self) -> DataFrame:
        return read_batches(self.spark, self.path, DIGEST_DDL).where("original IS NOT NULL").drop(BATCH_COLUMN)
