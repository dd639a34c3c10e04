"""A quick sentiment classifier learned from texts that a slow model has scored.

It is a logistic regression on the words of a text, each counted for its
language. A score of 0.8 is learned as four parts positive and one part
negative, so that what the slow model is unsure of weighs little. The learned
classifier is an ordinary Spark ML pipeline: ``save`` it, and score later texts
with what ``PipelineModel.load`` reads.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import word_tokens
from chorus.operators.reactions import BARE_TEXT

FEATURES = 1 << 18


def distinct_texts(posts: DataFrame) -> DataFrame:
    """``(lang, text, first_seen)`` of the texts of stored posts, bare reposts left out."""
    return posts.where(F.col("lang").isNotNull() & (F.col("text") != BARE_TEXT)).groupBy("lang", "text").agg(
        F.min("created_at").alias("first_seen"))


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("_words", F.transform(word_tokens(F.col("text")), lambda w: F.concat_ws(" ", "lang", w)))


def learn_classifier(scored: DataFrame, regularisation: float = 3e-5, rounds: int = 50) -> PipelineModel:
    """Learn from ``lang``, ``text`` and ``score``, the share of "positive"; at least one text is needed."""
    parts = F.array(F.struct(F.lit(1.0).alias("_label"), F.col("score").alias("_share")),
                    F.struct(F.lit(0.0).alias("_label"), (1 - F.col("score")).alias("_share")))
    rows = _with_words(scored).select("_words", F.inline(parts)).where("_share > 0")
    return Pipeline(stages=[
        HashingTF(numFeatures=FEATURES, inputCol="_words", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_share", probabilityCol="_shares",
                           regParam=regularisation, maxIter=rounds, standardization=False),
    ]).fit(rows)


def score_texts(texts: DataFrame, classifier: PipelineModel) -> DataFrame:
    """``(lang, text, positive_score)`` by a learned classifier."""
    return classifier.transform(_with_words(texts.select("lang", "text"))).select(
        "lang", "text", vector_to_array("_shares")[1].alias("positive_score"))
