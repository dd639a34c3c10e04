"""chorus: reaction analytics on Spark.

Turns a stream of social-media status JSON into one table of reactions
(replies, quotes and reposts), enriches each row with a fact-check flag,
sentiment, country and keywords, and measures every discussed post by reach,
stance mix, geographic spread and controversiality.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and whole-stage codegen runs it. Jobs that
read whole tables live in :mod:`chorus.plans`; streaming jobs live in
:mod:`chorus.streaming`.
"""

__version__ = "0.1.0"
