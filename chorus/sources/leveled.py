"""Tables that numbered batches write to, in a bounded number of folders.

A batch has one of ``slots`` folders. When they are all used, their newest
rows are merged into one folder of the next level, before the first slot is
written again; levels that fill up are merged in the same way. So the number
of folders grows with the logarithm of the batches, and a row is rewritten
once per level.

Nothing is deleted, only overwritten after it was merged, so a job may stop
between any two writes and repeat its last batch. What was merged can also
stand in its old slot for a while. Readers don't mind, as they take the
newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.sources.store import table_exists

SLOTS = 32
WRITTEN, PART = "written_in", "part"


class LeveledTable:
    """Rows with a key, of which the newest counts.

    Without ``key`` the table is a set of distinct rows. ``within`` names a
    column whose folders hold those of the batches, so that readers can skip
    them. Batches are numbered from any start on, without gaps.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str] | None = None,
                 within: str | None = None, slots: int = SLOTS):
        self.spark, self.path, self.key, self.slots = spark, path, key, slots
        self.schema, self.within = schema, [within] if within else []

    def rows(self) -> DataFrame:
        """All rows as they are stored, with ``written_in``, the batch they are from."""
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], f"{self.schema}, {WRITTEN} bigint, {PART} string")
        return self.spark.read.schema(f"{self.schema}, {WRITTEN} bigint, {PART} string").parquet(self.path)

    def newest(self, rows: DataFrame) -> DataFrame:
        """The newest of ``rows`` for each key, with ``written_in``."""
        columns = [c for c in rows.columns if c not in (WRITTEN, PART)]
        if self.key is None:
            return rows.groupBy(*columns).agg(F.max(WRITTEN).alias(WRITTEN))
        values = F.struct(*(c for c in columns if c not in self.key), WRITTEN)
        return rows.groupBy(*self.key).agg(F.max_by(values, WRITTEN).alias("_v")).select(*self.key, "_v.*") \
            .select(*columns, WRITTEN)

    def read(self) -> DataFrame:
        """The newest row of each key."""
        return self.newest(self.rows()).drop(WRITTEN)

    def batch(self, number: int) -> DataFrame:
        """What one of the last batches wrote."""
        return self.rows().where((F.col(PART) == self._part(0, number)) & (F.col(WRITTEN) == number)).drop(WRITTEN, PART)

    def write(self, rows: DataFrame, number: int) -> None:
        """Store the rows of a batch; repeating the last batch replaces it."""
        self._put(rows.withColumn(WRITTEN, F.lit(number).cast("bigint")), 0, number, number)

    def _part(self, level: int, number: int) -> str:
        return f"{level}-{number % self.slots:04d}"

    def _put(self, rows: DataFrame, level: int, number: int, first: int) -> None:
        """Write the ``number``-th folder of a level, whose batches start at ``first``."""
        part = self._part(level, number)
        if number % self.slots == 0 and number and table_exists(self.spark, self.path):
            stored = self.rows()
            # Once the slot has new rows, what it held was merged before.
            if stored.where((F.col(PART) == part) & (F.col(WRITTEN) >= first)).isEmpty():
                begin = first - self.slots ** (level + 1)
                full = stored.where(F.col(PART).startswith(f"{level}-") & (F.col(WRITTEN) >= begin) & (F.col(WRITTEN) < first))
                self._put(self.newest(full), level + 1, number // self.slots - 1, begin)
        # A small batch makes one file per folder, so that later batches don't open thousands.
        rows.withColumn(PART, F.lit(part)).hint("rebalance", *map(F.col, self.within)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*self.within, PART).parquet(self.path)
