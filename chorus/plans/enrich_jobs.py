"""Jobs that enrich reactions: places, keywords, sentiment, and the ingest.

Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import location_tokens
from chorus.operators import distill, fuzzy, geo, keywords, normalize, sentiment, word_classes
from chorus.operators.lookup import never_shipped
from chorus.plans.digest import DigestTable
from chorus.plans.ingest import Lookups, ingest
from chorus.sources import gazetteer as gazetteer_source
from chorus.sources.messages import MESSAGE_KEY
from chorus.session import ensure_checkpoint_dir, new_work_dir, stored
from chorus.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.distinct_locations(geo.status_locations(_t(spark, data_dir, "status_messages")))


def load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return gazetteer_source.load_gazetteer(_t(spark, data_dir, "gazetteer"))


def gazetteer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.gazetteer_conflicts(_t(spark, data_dir, "gazetteer"))


def match_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.match_country(_locations(spark, data_dir), _t(spark, data_dir, "gazetteer"))


def match_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.match_city(_locations(spark, data_dir), _t(spark, data_dir, "gazetteer"))


def geocode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geocode_fallback(_locations(spark, data_dir), _t(spark, data_dir, "gazetteer"),
                                _t(spark, data_dir, "geocodes"))


def geolocate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geolocate(_locations(spark, data_dir), _t(spark, data_dir, "gazetteer"),
                         _t(spark, data_dir, "geocodes"))


def geolocate_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geolocate_phrases(_locations(spark, data_dir), _t(spark, data_dir, "gazetteer"))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.location_coverage(_t(spark, data_dir, "status_messages"),
                                 _t(spark, data_dir, "gazetteer"), _t(spark, data_dir, "geocodes"))


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.unresolved_locations(_t(spark, data_dir, "status_messages"),
                                    _t(spark, data_dir, "gazetteer"),
                                    _t(spark, data_dir, "geocodes"))


def _kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept reactions, once per message, checkpointed: callers read them twice
    (token explode and join back) and should not decode the JSON twice."""
    ensure_checkpoint_dir(spark)
    return normalize.normalized(_t(spark, data_dir, "status_messages")).select(
        *MESSAGE_KEY, "kind", "text", "lang", "keyword_text").dropDuplicates(MESSAGE_KEY) \
        .checkpoint()


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _kept_rows(spark, data_dir)
    sets = keywords.keyword_sets(rows, MESSAGE_KEY, _t(spark, data_dir, "stop_words"),
                                 _t(spark, data_dir, "pos_lexicon"))
    return rows.select(*MESSAGE_KEY, "lang").join(never_shipped(sets), MESSAGE_KEY)


def extract_keywords_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords with unknown words tagged by the per-language suffix model."""
    rows = _kept_rows(spark, data_dir)
    sets = keywords.keyword_sets(rows, MESSAGE_KEY, _t(spark, data_dir, "stop_words"),
                                 _t(spark, data_dir, "pos_lexicon"), tagger="suffix")
    return rows.select(*MESSAGE_KEY, "lang").join(never_shipped(sets), MESSAGE_KEY)


def score_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.score_text_lexicon(_t(spark, data_dir, "posts"),
                                        _t(spark, data_dir, "sentiment_lexicon"))


def score_sentiment(spark: SparkSession, data_dir: str,
                    model_factory: sentiment.ModelFactory | None = None) -> DataFrame:
    """Positive share of each scored reaction of the stream.

    Scored reactions are the kept rows other than bare reposts; their stored
    text is scored. ``model_factory`` makes the model, once per task (see
    :func:`chorus.operators.sentiment.model_scores`); without one, words of
    the sentiment lexicon are counted.
    """
    rows = _kept_rows(spark, data_dir).where(F.col("kind") != "retweet").select(*MESSAGE_KEY, "lang", "text")
    if model_factory is not None:
        scored = sentiment.model_scores(rows, "text", model_factory)
    else:
        scored = sentiment.lexicon_scores(rows, MESSAGE_KEY, _t(spark, data_dir, "sentiment_lexicon")) \
            .withColumnRenamed("score", "positive_score")
    return scored.select(*MESSAGE_KEY, "positive_score")


def ingest_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message log: write the posts and the rejects tables.

    Returns the stored posts. Both tables lie in a fresh folder, ``posts``
    and ``rejects``, under the shared one.
    """
    folder = new_work_dir(spark, "ingested")
    posts, rejects = ingest(_t(spark, data_dir, "status_messages"), Lookups.from_folder(spark, data_dir))
    posts.write.parquet(f"{folder}/posts")
    rejects.write.parquet(f"{folder}/rejects")
    return spark.read.schema(posts.schema).parquet(f"{folder}/posts")


def daily_digest(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Ingest the message log, write the report of each of its days, and return all reports."""
    digest = DigestTable(spark, new_work_dir(spark, "digest"))
    digest.write(ingest_statuses(spark, data_dir), _t(spark, data_dir, "status_messages"), top)
    return digest.read()


def distill_sentiment(spark: SparkSession, data_dir: str, scored_before: str = "2026-02-16 00:00:00") -> DataFrame:
    """Score later texts by a classifier learned from the scores of earlier ones.

    Texts first stored before ``scored_before`` have the lexicon's score. The
    classifier is written to the shared folder and read back for the others.
    Without any earlier text, all scores are 0.5.
    """
    texts = stored(distill.distinct_texts(_t(spark, data_dir, "posts")), "texts")
    early = F.coalesce(F.col("first_seen") < F.lit(scored_before).cast("timestamp"), F.lit(False))
    scored, later = texts.where(early), texts.where(~early)
    if scored.isEmpty():
        return later.select("lang", "text", F.lit(0.5).alias("positive_score"))
    scores = sentiment.lexicon_scores(scored, ["lang", "text"], _t(spark, data_dir, "sentiment_lexicon"))
    path = new_work_dir(spark, "classifier")
    distill.learn_classifier(stored(scores, "scored-texts")).save(path)
    return distill.score_texts(later, PipelineModel.load(path))


def tag_words_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of the words that the lexicon lacks or withholds as a test, from their use in plain texts."""
    lexicon = word_classes.without_withheld(_t(spark, data_dir, "pos_lexicon"))
    return word_classes.classify_words(_t(spark, data_dir, "plain_texts"), lexicon)


def _unmatched_location_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct location tokens of gated statuses that equal no gazetteer token."""
    tokens = _locations(spark, data_dir).select(
        F.explode(location_tokens(F.col("location"))).alias("s")).distinct()
    known = _t(spark, data_dir, "gazetteer").select(F.col("token").alias("s")).distinct()
    return tokens.join(known, "s", "left_anti")


def jaro_similarity_join(spark: SparkSession, data_dir: str, threshold: float = 0.85) -> DataFrame:
    """Unmatched location tokens paired with similar gazetteer tokens (original variant)."""
    right = _t(spark, data_dir, "gazetteer").select(F.col("token").alias("s"))
    return fuzzy.similarity_join(_unmatched_location_tokens(spark, data_dir), right,
                                 threshold, variant="original")


def jaro_similarity_join_standard(spark: SparkSession, data_dir: str,
                                  threshold: float = 0.85) -> DataFrame:
    """The same pairs scored with standard Jaro similarity."""
    right = _t(spark, data_dir, "gazetteer").select(F.col("token").alias("s"))
    return fuzzy.similarity_join(_unmatched_location_tokens(spark, data_dir), right,
                                 threshold, variant="standard")
