"""Decoding raw stream messages into typed statuses.

A message is ``(topic_partition, msg_offset, received_at, msg_value)``; the
value is the UTF-8 JSON of one status. Parsing uses an explicit schema and
keeps corrupt records visible as flags instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.times import parse_status_time
from chorus.schemas import STATUS_DDL

MESSAGE_KEY = ["topic_partition", "msg_offset"]


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic_partition, msg_offset)``; copies carry equal values."""
    return messages.select("topic_partition", "msg_offset", "received_at", "msg_value") \
        .dropDuplicates(MESSAGE_KEY)


def parse_status(value: Column) -> Column:
    return F.from_json(value, STATUS_DDL, {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt_record",
    })


def computed_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select(*columns)`` that later filters stop at.

    The planner moves a filter below a plain projection and copies what its
    columns are made of into every condition, parsers included. Filters don't
    pass an explode, here of one row each.
    """
    return df.select(F.explode(F.array(F.struct(*columns))).alias("_row")).select("_row.*")


def is_one_object(value: Column) -> Column:
    """The text is one JSON object, with nothing but white space around it.

    Spark's parsers stop after the first value, so the text is tried as a
    member of an object that ends with a member named by the text's own hash:
    whatever follows the first value breaks that object or adds a member.
    """
    last = F.xxhash64(value).cast("string")
    members = F.json_object_keys(F.concat(F.lit('{"value":'), value, F.lit(',"'), last, F.lit('":0}')))
    return F.coalesce(value.rlike(r'^\s*\{\s*["}]') & (members == F.array(F.lit("value"), last)), F.lit(False))


def decode(messages: DataFrame) -> DataFrame:
    """Add the parsed status ``s`` and the flags every later step reads.

    * ``valid_json``: the value is one JSON object. A value that parses but
      does not fit the schema's types is still valid.
    * ``is_status``: valid, with a non-NULL ``id`` and a ``lang`` key
      (whose value may be null).
    * ``lang``: the language string, NULL when absent or null.
    * ``created_at``: the parsed creation instant, NULL when unparsable.
    """
    s = F.col("s")
    value = F.col("msg_value")
    return (
        computed_once(messages, *messages.columns, parse_status(value).alias("s"), is_one_object(value).alias("valid_json"))
        .withColumn("valid_json", F.col("valid_json") & s.isNotNull())
        .withColumn("is_status", F.col("valid_json") & s["id"].isNotNull() & s["lang"].isNotNull())
        .withColumn("status_id", F.when(F.col("is_status"), s["id"]))
        .withColumn("lang", F.when(F.col("is_status"),
                                   F.try_variant_get(s["lang"], "$", "string")))
        .withColumn("created_at", F.when(F.col("is_status"),
                                         parse_status_time(s["created_at"])))
    )


def decode_statuses(messages: DataFrame) -> DataFrame:
    """Typed statuses with corrupt and non-status flags, one row per message."""
    return decode(messages).select(
        "topic_partition", "msg_offset", "received_at", "valid_json", "is_status",
        "status_id", "lang", "created_at",
    ).dropDuplicates(MESSAGE_KEY)
