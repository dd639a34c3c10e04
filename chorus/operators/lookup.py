"""Joining against lookup tables (gazetteers, lexicons, resolver answers)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is shipped to every task when the optimizer's size
# estimate is at most this many bytes, or else when it has at most
# BROADCAST_MAX_ROWS rows (counted with a limit, so the count stops early).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
BROADCAST_MAX_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
                   max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    if estimated_bytes(df) <= max_bytes:
        return True
    # The estimate can be far too high after a join; then rows and the bytes
    # they take as text are counted, over at most max_rows + 1 rows.
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, taken = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and (taken or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast when its checked size allows.

    A larger table is left to the planner, which shuffles both sides (and,
    with adaptive execution, splits skewed keys).
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes, max_rows) else df


def never_shipped(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the messages: joins shuffle it, however small it seems.

    A broadcast table passes through the driver. The planner decides on it by
    sizes that are far too low for texts and lists.
    """
    return df.hint("merge")
