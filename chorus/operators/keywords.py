"""Keywords of reaction texts.

A keyword is a lower-cased word token (a maximal run of Unicode letters,
marks and digits) of at least two code points that is not a stop word of
the text's language and whose part of speech is a proper noun, adjective,
noun or verb. Keywords form a set, stored sorted by code point so that equal
sets compare equal as arrays. Texts without a supported language get none.

Tags come from a per-language ``(lang, token, pos)`` lexicon. Tokens the
lexicon lacks get the tag of a per-language suffix model learned from the
lexicon itself when ``tagger="suffix"`` (see :func:`suffix_tagger`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import word_tokens
from chorus.operators.lookup import maybe_broadcast, never_shipped
from chorus.operators.normalize import LANGUAGES

CONTENT_TAGS = ["PROPN", "ADJ", "NOUN", "VERB"]
MIN_TOKEN_LENGTH = 2
SUFFIX_LENGTHS = (4, 3, 2, 1)


def content_words(pos_lexicon: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """``(lang, token)`` of lexicon entries tagged as content words."""
    return pos_lexicon.where(F.col("pos").isin(tags or CONTENT_TAGS)) \
        .select("lang", "token").distinct()


def candidate_tokens(rows: DataFrame, key: list[str], text_col: str, lang_col: str,
                     stop_words: DataFrame) -> DataFrame:
    """Distinct ``(key, lang, token)`` of long enough non-stop-word tokens."""
    toks = rows.where(F.col(lang_col).isin(LANGUAGES)).select(
        *key, F.col(lang_col).alias("lang"),
        F.explode(word_tokens(F.col(text_col))).alias("token"),
    ).where(F.length("token") >= MIN_TOKEN_LENGTH)
    stops = maybe_broadcast(stop_words.select("lang", F.col("word").alias("token")).distinct())
    return toks.join(stops, ["lang", "token"], "left_anti")


def keyword_sets(rows: DataFrame, key: list[str], stop_words: DataFrame,
                 pos_lexicon: DataFrame, text_col: str = "keyword_text",
                 lang_col: str = "lang", tagger: str = "lexicon") -> DataFrame:
    """``(key, keywords)`` for every row of ``rows`` (empty array when none).

    ``rows`` should be unique by ``key``; the per-key aggregation and the
    join back then reuse the partitioning of whatever made them unique.
    """
    toks = candidate_tokens(rows, key, text_col, lang_col, stop_words)
    if tagger == "lexicon":
        kept = toks.join(maybe_broadcast(content_words(pos_lexicon)), ["lang", "token"], "left_semi")
    elif tagger == "suffix":
        tags = tag_tokens(toks.select("lang", "token").distinct(), pos_lexicon)
        kept = toks.join(tags.where(F.col("pos").isin(CONTENT_TAGS)).select("lang", "token"),
                         ["lang", "token"], "left_semi")
    else:
        raise ValueError(f"unknown tagger {tagger!r}")
    sets = kept.groupBy(*key).agg(F.array_sort(F.collect_set("token")).alias("keywords"))
    return rows.select(*key).join(never_shipped(sets), key, "left").select(
        *key, F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))


def suffix_tagger(pos_lexicon: DataFrame) -> DataFrame:
    """A per-language suffix model: ``(lang, suffix, pos)``, most frequent tag.

    For each suffix of 1 to 4 code points of the lexicon's tokens, the tag
    seen most often with it (ties broken by tag name). Tokens outside the
    lexicon are tagged by their longest known suffix.
    """
    n = F.length("token")
    sufs = pos_lexicon.select(
        "lang", "pos",
        F.explode(F.array(*[
            F.when(n > k, F.substring("token", -k, k)) for k in SUFFIX_LENGTHS
        ])).alias("suffix"),
    ).where(F.col("suffix").isNotNull())
    counts = sufs.groupBy("lang", "suffix", "pos").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("lang", "suffix").orderBy(F.desc("n"), "pos")
    return counts.withColumn("r", F.row_number().over(best)).where("r = 1") \
        .select("lang", "suffix", "pos")


def tag_tokens(tokens: DataFrame, pos_lexicon: DataFrame) -> DataFrame:
    """Tag distinct ``(lang, token)``: lexicon entry, else longest known suffix."""
    known = pos_lexicon.select("lang", "token", F.col("pos").alias("lex_pos")).dropDuplicates(
        ["lang", "token"])
    model = maybe_broadcast(suffix_tagger(pos_lexicon))
    n = F.length("token")
    cands = tokens.select("lang", "token", F.posexplode(F.array(*[
        F.when(n > k, F.substring("token", -k, k)) for k in SUFFIX_LENGTHS
    ])).alias("rank", "suffix")).where(F.col("suffix").isNotNull())
    guessed = cands.join(model, ["lang", "suffix"]).groupBy("lang", "token").agg(
        F.min(F.struct("rank", "pos"))["pos"].alias("guess"))
    return tokens.join(maybe_broadcast(known), ["lang", "token"], "left") \
        .join(guessed, ["lang", "token"], "left") \
        .select("lang", "token", F.coalesce("lex_pos", "guess").alias("pos"))
