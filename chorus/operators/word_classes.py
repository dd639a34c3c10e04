"""Word classes of unknown words, learned from how texts use them.

A word's class shows in the classes of its neighbours: articles stand before
nouns, adverbs beside verbs. Expectation and maximisation take turns over one
table of neighbour counts. From what is believed about each word follows how
often each class stands beside each other one, and from that follow new
beliefs about the unknown words, which then tell something about their own
neighbours. A word has one class wherever it occurs.

Texts are read once; all rounds work on distinct pairs of neighbours. The
borders of a text count as neighbours with a class of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import word_tokens
from chorus.operators.lookup import maybe_broadcast
from chorus.session import stored

# Stands for a text's border, as a token and as a class.
BORDER = ""
# Beliefs below this are dropped between rounds.
NEGLIGIBLE = 1e-4


def without_withheld(lexicon: DataFrame, every: int = 5) -> DataFrame:
    """The lexicon less every ``every``-th token of each language, in code point order.

    What is withheld can measure how well the classes of the others carry over.
    """
    tokens = lexicon.select("lang", "token").distinct()
    order = Window.partitionBy("lang").orderBy("token")
    withheld = tokens.withColumn("place", F.row_number().over(order)).where(F.col("place") % every == 0)
    return lexicon.join(withheld, ["lang", "token"], "left_anti")


def neighbour_counts(texts: DataFrame) -> DataFrame:
    """``(lang, token, side, neighbour, n)``: how often a word stands beside another.

    ``texts`` has ``lang`` and ``text``; a NULL in either leaves the row out.
    """
    words = F.concat(F.array(F.lit(BORDER)), word_tokens(F.col("text")), F.array(F.lit(BORDER)))
    places = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", words.alias("w")) \
        .where(F.size("w") > 2).select("lang", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 2)).alias("i"))
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.get("w", F.col("i") + step).alias("neighbour"))
                      for side, step in (("before", -1), ("after", 1))))
    return places.select("lang", F.get("w", F.col("i")).alias("token"), F.inline(sides)) \
        .groupBy("lang", "token", "side", "neighbour").agg(F.count(F.lit(1)).alias("n"))


def _usage(contexts: DataFrame, beliefs: DataFrame, classes: DataFrame) -> DataFrame:
    """``(lang, side, pos, beside, weight)``: log share of the class ``beside`` among the neighbours of ``pos``."""
    seen = contexts.join(beliefs, ["lang", "token"]).groupBy("lang", "side", "pos", "beside").agg(
        F.sum(F.col("n") * F.col("p")).alias("n"))
    besides = classes.select("lang", F.col("pos").alias("beside")).unionByName(
        classes.select("lang", F.lit(BORDER).alias("beside")).distinct())
    # At most a few hundred rows per language.
    grid = classes.select("lang", "pos").join(besides, "lang") \
        .withColumn("side", F.explode(F.array(F.lit("before"), F.lit("after"))))
    n = F.coalesce("n", F.lit(0.0)) + 1
    return grid.join(seen, ["lang", "side", "pos", "beside"], "left").select(
        "lang", "side", "pos", "beside",
        F.log(n / F.sum(n).over(Window.partitionBy("lang", "side", "pos"))).alias("weight"))


def classify_words(texts: DataFrame, lexicon: DataFrame, rounds: int = 4) -> DataFrame:
    """``(lang, token, occurrences, pos)`` of every word of the texts that the lexicon lacks.

    ``lexicon`` has ``lang, token, pos``. Languages without an entry are left
    out. Case is ignored, and the first class by name counts where an entry has
    several or a word fits several equally.
    """
    known = stored(lexicon.groupBy("lang", F.lower("token").alias("token")).agg(F.min("pos").alias("pos"))
                   .where("pos IS NOT NULL"), "known-words")
    total = F.sum(F.count(F.lit(1))).over(Window.partitionBy("lang"))
    classes = stored(known.groupBy("lang", "pos").agg(F.log(F.count(F.lit(1)) / total).alias("prior")), "classes")
    languages = maybe_broadcast(classes.select("lang").distinct())
    counts = stored(neighbour_counts(texts).join(languages, "lang", "left_semi"), "neighbours")
    unknown = stored(counts.where("side = 'before'").groupBy("lang", "token").agg(F.sum("n").alias("occurrences"))
                     .join(maybe_broadcast(known), ["lang", "token"], "left_anti"), "unknown-words")
    certain = known.withColumn("p", F.lit(1.0))
    borders = classes.select("lang", F.lit(BORDER).alias("token"), F.lit(BORDER).alias("pos"), F.lit(1.0).alias("p")).distinct()
    guesses = certain.limit(0)
    for _ in range(rounds):
        beliefs = certain.unionByName(guesses)
        beside = beliefs.unionByName(borders).select(
            "lang", F.col("token").alias("neighbour"), F.col("pos").alias("beside"), "p")
        contexts = stored(counts.join(beside, ["lang", "neighbour"]).groupBy("lang", "token", "side", "beside").agg(
            F.sum(F.col("n") * F.col("p")).alias("n")), "contexts")
        usage = F.broadcast(stored(_usage(contexts, beliefs, classes), "usage"))
        fits = contexts.join(unknown, ["lang", "token"], "left_semi").join(usage, ["lang", "side", "beside"]) \
            .groupBy("lang", "token", "pos").agg(F.sum(F.col("n") * F.col("weight")).alias("fit"))
        scored = unknown.join(F.broadcast(classes), "lang").join(fits, ["lang", "token", "pos"], "left").withColumn(
            "fit", F.col("prior") + F.coalesce("fit", F.lit(0.0)))
        # One row per class of a word.
        word = Window.partitionBy("lang", "token")
        likely = F.exp(F.col("fit") - F.max("fit").over(word))
        guesses = stored(scored.withColumn("likely", likely).select(
            "lang", "token", "pos", (F.col("likely") / F.sum("likely").over(word)).alias("p"))
            .where(F.col("p") > NEGLIGIBLE), "guesses")
    best = guesses.groupBy("lang", "token").agg(F.min_by("pos", F.struct(-F.col("p"), "pos")).alias("pos"))
    return unknown.join(best, ["lang", "token"]).select("lang", "token", "occurrences", "pos")
