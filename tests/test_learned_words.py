"""Word classes learned from use, and a classifier learned from scores."""

import tempfile

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chorus.operators import distill
from chorus.operators.keywords import tag_tokens
from chorus.operators.word_classes import classify_words, neighbour_counts, without_withheld
from chorus.plans import enrich_jobs
from chorus.sources.tables import read_table
from tests.helpers import data_dir


def test_withheld_words_get_their_class_from_context(spark):
    folder = data_dir("sf0.1")
    lexicon = read_table(spark, folder, "pos_lexicon")
    found = enrich_jobs.tag_words_in_context(spark, folder).where("occurrences >= 10").cache()
    truth = lexicon.withColumnRenamed("pos", "listed")
    share = F.avg((F.col("pos") == F.col("listed")).cast("int"))
    n, right = found.join(truth, ["lang", "token"]).agg(F.count("*"), share).first()
    assert n >= 100 and right >= 0.9
    # Word endings alone do worse.
    by_ending = tag_tokens(found.select("lang", "token"), without_withheld(lexicon))
    assert by_ending.join(truth, ["lang", "token"]).agg(share).first()[0] < right


def test_classes_of_few_odd_texts(spark):
    lexicon = spark.createDataFrame(
        [("en", "the", "DET"), ("en", "cat", "NOUN"), ("en", "dog", "NOUN"), ("en", "sees", "VERB"), ("en", "hears", "VERB")],
        "lang string, token string, pos string")
    rows = [("en", "The cat sees the dog."), ("en", "THE FOX HEARS the cat!"), ("en", "the dog finds the fox"), ("en", ""),
            ("en", None), (None, "the fox"), ("fr", "le chat"), ("en", "...")]
    texts = spark.createDataFrame(rows * 3, "lang string, text string")
    found = classify_words(texts, lexicon)
    assert sorted(tuple(r) for r in found.collect()) == [("en", "finds", 3, "VERB"), ("en", "fox", 6, "NOUN")]
    assert neighbour_counts(texts).where("token = 'fox' AND side = 'before'").collect() == [("en", "fox", "before", "the", 6)]
    assert classify_words(texts.limit(0), lexicon).count() == 0
    assert classify_words(texts, lexicon.limit(0)).count() == 0


def test_every_fifth_word_is_withheld(spark):
    rows = [(lang, chr(97 + i), "NOUN") for lang in ("en", "fr") for i in range(11)]
    lexicon = spark.createDataFrame(rows + rows[:7], "lang string, token string, pos string")
    assert {tuple(r) for r in without_withheld(lexicon).collect()} == {r for r in rows if r[1] not in "ej"}


def test_learned_classifier_is_stored_and_agrees_on_new_texts(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(60)]

    def texts(n):
        """Made-up texts; words below w20 are good, those below w40 bad."""
        out = []
        for _ in range(n):
            chosen = rng.integers(60, size=6)
            good, bad = int((chosen < 20).sum()), int(((chosen >= 20) & (chosen < 40)).sum())
            out.append(("en", " ".join(words[i] for i in chosen), (good + 1) / (good + bad + 2)))
        return spark.createDataFrame(out, "lang string, text string, score double")

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/classifier"
    distill.learn_classifier(texts(800)).save(path)
    new = texts(300).dropDuplicates(["text"])
    found = distill.score_texts(new, PipelineModel.load(path)).join(new, ["lang", "text"]).where("score <> 0.5")
    assert found.agg(F.avg(((F.col("score") > 0.5) == (F.col("positive_score") > 0.5)).cast("int"))).first()[0] > 0.9
    assert distill.score_texts(spark.createDataFrame([("en", ""), ("xx", "?")], "lang string, text string"),
                               PipelineModel.load(path)).where("positive_score BETWEEN 0 AND 1").count() == 2


def test_only_later_texts_are_scored(spark):
    folder = data_dir("odd")
    found = enrich_jobs.distill_sentiment(spark, folder)
    later = distill.distinct_texts(read_table(spark, folder, "posts")).where(
        "first_seen IS NULL OR first_seen >= TIMESTAMP '2026-02-16 00:00:00'")
    assert found.count() == later.count() == found.join(later, ["lang", "text"]).where("positive_score BETWEEN 0 AND 1").count() > 0
    # Without earlier texts there is nothing to learn from.
    assert enrich_jobs.distill_sentiment(spark, folder, "2000-01-01").agg(F.min("positive_score"), F.max("positive_score")).first() == (0.5, 0.5)
