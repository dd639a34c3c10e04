"""Keyword rules and the two sentiment scorers on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from chorus.operators import keywords, sentiment

ROWS_SCHEMA = "k int, lang string, keyword_text string"


def test_keyword_rules(spark):
    rows = spark.createDataFrame([
        (1, "en", "The CATS and the cats run quickly! x"),
        (2, None, "cats run"),          # no language: no keywords
        (3, "ja", "cats run"),          # unsupported language: no keywords
        (4, "en", "Σ"),                 # nothing left
    ], ROWS_SCHEMA)
    stops = spark.createDataFrame([("en", "the"), ("en", "and")], "lang string, word string")
    lexicon = spark.createDataFrame(
        [("en", "cats", "NOUN"), ("en", "run", "VERB"), ("en", "quickly", "ADV")],
        "lang string, token string, pos string")
    got = {r.k: r.keywords for r in keywords.keyword_sets(rows, ["k"], stops, lexicon).collect()}
    assert got == {1: ["cats", "run"], 2: [], 3: [], 4: []}


def test_suffix_tagger_tags_unknown_words(spark):
    lexicon = spark.createDataFrame(
        [("en", "walking", "VERB"), ("en", "talking", "VERB"), ("en", "quickly", "ADV"),
         ("en", "slowly", "ADV")], "lang string, token string, pos string")
    tokens = spark.createDataFrame([("en", "jumping"), ("en", "softly"), ("en", "walking")],
                                   "lang string, token string")
    got = {r.token: r.pos for r in keywords.tag_tokens(tokens, lexicon).collect()}
    assert got == {"jumping": "VERB", "softly": "ADV", "walking": "VERB"}


def test_lexicon_score(spark):
    rows = spark.createDataFrame([(1, "en", "good good bad"), (2, "en", "nothing"), (3, None, "good")],
                                 "k int, lang string, text string")
    lex = spark.createDataFrame([("en", "good", 1), ("en", "bad", -1)],
                                "lang string, token string, polarity int")
    got = {r.k: (r.pos_hits, r.neg_hits, r.score)
           for r in sentiment.lexicon_scores(rows, ["k"], lex).collect()}
    assert got[1] == (2, 1, pytest.approx(3 / 5))
    assert got[2] == (0, 0, 0.5) and got[3] == (0, 0, 0.5)


def stub_model_factory():
    """A stand-in classifier: positive share 0.9 for texts with 'good', else 0.2."""

    def model(texts, labels, template):
        assert template.format("positive").startswith("The sentiment")
        out = []
        for t in texts:
            p = 0.9 if "good" in t else 0.2
            out.append({"labels": ["negative", "positive"], "scores": [1 - p, p]})
        return out

    return model


def test_model_scores_plug_in(spark):
    rows = spark.createDataFrame([(1, "good day"), (2, "meh"), (3, None)], "k int, text string")
    got = {r.k: r.positive_score
           for r in sentiment.model_scores(rows, "text", stub_model_factory, batch_size=2).collect()}
    assert got[1] == pytest.approx(0.9) and got[2] == pytest.approx(0.2) and got[3] is None
    assert rows.where(F.col("text").isNotNull()).count() == 2


def test_large_ids_pass_a_model_unchanged(spark):
    rows = spark.createDataFrame([(2 ** 60 + 1, None, "good"), (None, 2 ** 60 + 3, "meh")], "a bigint, b bigint, text string")
    found = sentiment.model_scores(rows, "text", stub_model_factory).select("a", "b").collect()
    assert [tuple(r) for r in found] == [(2 ** 60 + 1, None), (None, 2 ** 60 + 3)]
