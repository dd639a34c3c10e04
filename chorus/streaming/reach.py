"""Distinct accounts per discussed post, for any span of days.

Accounts can't be added up over days, as many react on several. So each
batch stores a small sketch of the accounts per discussed post and day.
Sketches can be merged: a span is answered from those of its days, without
reading messages again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.normalize import normalized
from chorus.operators.reactions import original
from chorus.sources.store import read_batches, write_batches

# Logarithm of a sketch's registers: nearly all estimates fall within 4%.
SKETCH_LG_K = 12
SUMMARIES = "original bigint, accounts binary, day date"


class ReachSummaries:
    """Stored sketches of who reacted to which post on which day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, messages: DataFrame, batch_id: int | str) -> None:
        """Summarise a batch; a repeated batch replaces its earlier summaries.

        A late message counts on the day it was created. Messages delivered
        twice, in one batch or in several, don't change a sketch.
        """
        rows = normalized(messages, extra=[F.col("s.user.id").alias("user_id")]).where("user_id IS NOT NULL")
        sketches = rows.groupBy(original().alias("original"), F.to_date("created_at").alias("day")).agg(
            F.hll_sketch_agg("user_id", F.lit(SKETCH_LG_K)).alias("accounts"))
        # A day's sketches are brought together, or else each task writes a file for every day.
        write_batches(sketches.hint("rebalance", "day"), self.path, batch_id, within=["day"])

    def summaries(self) -> DataFrame:
        return read_batches(self.spark, self.path, SUMMARIES)

    def between(self, first: date, last: date) -> DataFrame:
        """``(original, accounts)``: about how many accounts reacted from ``first`` to ``last``."""
        return self.summaries().where(F.col("day").between(first, last)).groupBy("original").agg(
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"))

    def trailing(self, days: int = 7) -> DataFrame:
        """``(original, last_day, accounts)``: spans of ``days`` that end on a day with reactions."""
        stored_days = self.summaries()
        # A day's sketch is part of the spans that end on it and on the days after it.
        spread = stored_days.select("original", "accounts", F.explode(F.sequence(
            "day", F.date_add("day", days - 1))).alias("last_day"), "day")
        return spread.groupBy("original", "last_day").agg(
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"),
            F.bool_or(F.col("day") == F.col("last_day")).alias("reacted")).where("reacted").drop("reacted")
