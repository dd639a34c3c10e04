"""Parsing the status time format ``Sun Feb 01 00:00:58 +0000 2026``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday abbreviation, then month, day, time, numeric offset, year.
STATUS_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"
_WEEKDAY_PREFIX = r"(?i)^(mon|tue|wed|thu|fri|sat|sun) "


def parse_status_time(text: Column) -> Column:
    """The UTC instant of a status time string; NULL when it does not parse.

    The weekday is checked for shape only (the date decides the instant);
    Spark cannot parse a day-of-week field, so it is cut off before parsing.
    """
    return F.when(
        text.rlike(_WEEKDAY_PREFIX),
        F.try_to_timestamp(F.substring(text, 5, 1 << 16), F.lit(STATUS_TIME_PATTERN)),
    )
