"""Ranking helpers that never pull a whole table into one task.

``rank`` here always means 1 + the number of rows with a strictly greater
value, so ties share a rank (SQL ``RANK``). A window without ``partitionBy``
would move every row into one partition; instead the distinct values are cut
into balanced value ranges, ranked inside each range, and offset by the row
counts of the ranges above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_significant(col: Column | str, digits: int = 9) -> Column:
    """Round a double to ``digits`` significant digits (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"%.{digits - 1}e", c).cast("double"))


def rank_descending(df: DataFrame, value_col: str, rank_col: str = "rank",
                    buckets: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + rows of ``df`` whose ``value_col`` is greater.

    NULL values get a NULL rank. Work: one aggregation to distinct values, a
    quantile sketch for range bounds, a windowed running sum inside each
    range, and a join back on the value.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    value = F.col(value_col)
    counts = df.where(value.isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))

    bounds: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        row = counts.agg(F.percentile_approx(value_col, probs, 10000).alias("q")).first()
        if row is not None and row["q"] is not None:
            bounds = sorted(set(row["q"]))
    # Bucket 0 holds the largest values: count the bounds at or above a value.
    if bounds:
        bound_array = F.array(*[F.lit(b) for b in bounds])
        bucket = F.size(F.filter(bound_array, lambda b: b >= value))
    else:
        bucket = F.lit(0)
    counts = counts.withColumn("_bucket", bucket)

    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_total"))
    above = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: a bounded table, ordered in a single small task.
    offsets = totals.select(
        "_bucket", F.coalesce(F.sum("_total").over(above), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy("_bucket").orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked_values = (
        counts.join(F.broadcast(offsets), "_bucket")
        .select(
            value_col,
            (F.lit(1) + F.col("_offset")
             + F.coalesce(F.sum("_n").over(inside), F.lit(0))).cast("bigint").alias(rank_col),
        )
    )
    return df.join(ranked_values, on=value_col, how="left")


def top_k_with_ties(df: DataFrame, value_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose descending rank is at most ``k``, with ``rank_col``.

    Ties at the boundary are all kept, so more than ``k`` rows can return.
    Each partition keeps only its best ``k`` values before one small merge;
    every value greater than the k-th lies among those ``k`` rows, so the
    ranks come from them alone.
    """
    top_values = df.where(F.col(value_col).isNotNull()).select(value_col) \
        .orderBy(F.desc(value_col)).limit(k)
    per_value = top_values.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    greater = Window.orderBy(F.desc(value_col)).rowsBetween(Window.unboundedPreceding, -1)
    # At most k rows, so a single ordered task is bounded by the parameter.
    ranks = per_value.select(
        value_col,
        (F.lit(1) + F.coalesce(F.sum("_n").over(greater), F.lit(0))).cast("bigint").alias(rank_col),
    )
    return df.join(F.broadcast(ranks), on=value_col, how="inner")
