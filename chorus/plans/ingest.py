"""The ingest job: raw status messages to stored reaction rows and rejects.

Plan, per batch of messages:

1. decode every message with the explicit status schema and flatten it
   (one projection, no shuffle), giving each a ``reject_reason`` or none;
2. remove repeated deliveries by ``(topic_partition, msg_offset)`` after
   projecting to the narrow row, so the only full shuffle moves flat rows;
   the raw value is carried only for rejected messages;
3. enrich the stored rows: keywords and lexicon hits from token explodes
   joined to broadcast lexicons and reduced per message key (reusing the
   partitioning of step 2), and a country per distinct location.

The default sentiment score is the lexicon stand-in of
:mod:`chorus.operators.sentiment`; pass ``model_factory`` to score with a
real classifier through Arrow batches instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import geo, keywords, sentiment
from chorus.operators.lookup import never_shipped
from chorus.operators.normalize import classified_messages
from chorus.session import ensure_checkpoint_dir
from chorus.sources.messages import MESSAGE_KEY
from chorus.sources.tables import read_table

STORED_COLUMNS = [
    "topic_partition", "msg_offset", "id", "text", "lang", "created_at",
    "user_verified", "user_followers", "reply_to", "retweet_of", "factchecked",
    "positive_score", "negative_score", "country", "keywords",
]
REJECT_COLUMNS = ["topic_partition", "msg_offset", "msg_value", "reject_reason"]

_FLAT = [
    "kind", "id", "text", "lang", "created_at", "user_verified", "user_followers",
    "location", "reply_to", "retweet_of", "factchecked", "keyword_text",
]


@dataclass
class Lookups:
    """The lookup tables enrichment reads."""

    gazetteer: DataFrame
    geocodes: DataFrame
    stop_words: DataFrame
    pos_lexicon: DataFrame
    sentiment_lexicon: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        return cls(*(read_table(spark, data_dir, n) for n in (
            "gazetteer", "geocodes", "stop_words", "pos_lexicon", "sentiment_lexicon")))


def classify_unique(messages: DataFrame, mode: str = "original") -> DataFrame:
    """Each message once, flattened, with its reject reason (NULL if stored)."""
    c = classified_messages(messages, mode)
    rejected = F.col("reject_reason").isNotNull()
    return c.select(
        *MESSAGE_KEY, "reject_reason",
        F.when(rejected, F.col("msg_value")).alias("msg_value"),
        *[F.when(~rejected, F.col(n)).alias(n) for n in _FLAT],
    ).dropDuplicates(MESSAGE_KEY)


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


def enrich(stored: DataFrame, lookups: Lookups, model_factory=None, classifier_factory=None) -> DataFrame:
    """Stored rows (unique by message key) with score, country and keywords.

    Texts are scored by the lexicon, or by what one of the factories makes.
    """
    kw = keywords.keyword_sets(stored, MESSAGE_KEY, lookups.stop_words, lookups.pos_lexicon)
    scored_kind = F.col("kind") != "retweet"
    masked = stored.withColumn("_score_text", F.when(scored_kind, F.col("text")))
    if classifier_factory is not None:
        with_score = sentiment.classifier_scores(masked, "_score_text", "lang", classifier_factory)
    elif model_factory is not None:
        with_score = sentiment.model_scores(masked, "_score_text", model_factory)
    else:
        hits = sentiment.lexicon_hits(
            stored.where(scored_kind), MESSAGE_KEY, "text", "lang", lookups.sentiment_lexicon)
        with_score = stored.join(never_shipped(hits), MESSAGE_KEY, "left").withColumn(
            "positive_score",
            F.when(scored_kind, sentiment.smoothed_share(
                F.coalesce("pos_hits", F.lit(0)), F.coalesce("neg_hits", F.lit(0)))),
        )
    places = geo.geolocate(geo.distinct_locations(stored), lookups.gazetteer, lookups.geocodes)
    out = with_score.join(never_shipped(kw), MESSAGE_KEY, "left") \
        .join(places.select("location", "country"), "location", "left")
    return out.select(
        *MESSAGE_KEY, "id", "text", "lang", "created_at", "user_verified", "user_followers",
        "reply_to", "retweet_of", "factchecked",
        F.col("positive_score").cast("double").alias("positive_score"),
        F.lit(None).cast("double").alias("negative_score"),
        "country", "keywords",
    )


def ingest(messages: DataFrame, lookups: Lookups, mode: str = "original",
           model_factory=None, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """(stored rows, rejects) of a batch of messages.

    Keywords, scores, places and rejects each read the classified rows with
    different columns, so without ``materialize`` the planner would decode
    the JSON once per branch. With it (the default) the classified rows are
    checkpointed once to the shared checkpoint folder and every branch reads
    them from there.
    """
    classified = classify_unique(messages, mode)
    if materialize:
        ensure_checkpoint_dir(messages.sparkSession)
        classified = classified.checkpoint()
    stored = enrich(classified.where(F.col("reject_reason").isNull()), lookups, model_factory)
    return stored, rejects(classified)
