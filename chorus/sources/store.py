"""Stored tables written batch by batch.

Each table is Parquet partitioned by ``batch_id``. A batch is written with
dynamic partition overwrite, so writing a batch again (a replay after a
failure, or an at-least-once stream) replaces its earlier copy instead of
adding to it. Readers see the union of all batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batches(df: DataFrame, path: str, batch_id: Column | str | int,
                  sort_by: list[str] | None = None, within: list[str] | None = None) -> None:
    """Write rows under their batch id, replacing those batches if present.

    ``batch_id`` may be a constant (one batch) or a column (many batches in
    one job). ``sort_by`` orders rows inside each file, which keeps Parquet
    min/max statistics tight for later range filters. ``within`` names columns
    whose folders hold those of the batches, so that readers can skip them.
    """
    bid = batch_id if isinstance(batch_id, Column) else F.lit(str(batch_id))
    out = df.withColumn(BATCH_COLUMN, bid.cast("string"))
    if sort_by:
        out = out.sortWithinPartitions(BATCH_COLUMN, *sort_by)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(within or []), BATCH_COLUMN)
        .parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a table. The schema is given, as a table whose batches
    were all empty has a folder but no file to take it from."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} string").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)
