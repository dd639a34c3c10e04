"""Loading the place-token gazetteer.

The gazetteer maps lower-case place tokens (countries, regions, cities,
flags, native-script names) to two-letter country codes, in two tiers:
0 for the country list, 1 for the city list. It is stored as a table
``(token, code, tier)`` or delivered as JSON objects ``{token: code}``, one
file per tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import has_white_space


def load_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """The gazetteer as a lookup table with its tier and a single-token flag.

    Only tokens without white space can equal one token of a location.
    """
    return gazetteer.select(
        "token", "tier", "code",
        (~has_white_space(F.col("token"))).alias("single_token"),
    )


def read_gazetteer_json(spark: SparkSession, path: str, tier: int) -> DataFrame:
    """Read one ``{token: code}`` JSON object file as ``(token, code, tier)``."""
    raw = spark.read.text(path, wholetext=True)
    mapping = F.from_json("value", "map<string,string>")
    return raw.select(F.explode(mapping).alias("token", "code")) \
        .select("token", "code", F.lit(tier).alias("tier"))
