"""Sentiment scores of reaction texts.

The stored score is the share a classifier gives the label ``positive``
against ``negative``. Three scorers are offered:

* :func:`lexicon_scores`, the default, counts word tokens found in a
  per-language ``(lang, token, polarity)`` lexicon and returns
  ``(pos + 1) / (pos + neg + 2)``: 0.5 without hits, always strictly
  between 0 and 1. It runs entirely as Spark joins and aggregations.
* :func:`classifier_scores` runs a caller's classifier that knows each
  text's language;
* :func:`model_scores` runs a caller-supplied model (for instance a
  zero-shot classifier) on Arrow batches; the model is
  built once per Python worker and called on batches of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.functions.text import WORD_PATTERN, word_tokens
from chorus.operators.lookup import fits_broadcast, maybe_broadcast, never_shipped

LABELS = ("positive", "negative")
HYPOTHESIS_TEMPLATE = "The sentiment of this tweet is {}."


def smoothed_share(pos_hits: Column, neg_hits: Column) -> Column:
    return (pos_hits + F.lit(1.0)) / (pos_hits + neg_hits + F.lit(2.0))


def lexicon_hits(rows: DataFrame, key: list[str], text_col: str, lang_col: str,
                 lexicon: DataFrame) -> DataFrame:
    """``(key, pos_hits, neg_hits)``; every token occurrence counts."""
    toks = rows.select(*key, F.col(lang_col).alias("_lang"),
                       F.explode(word_tokens(F.col(text_col))).alias("token"))
    lex = maybe_broadcast(
        lexicon.select(F.col("lang").alias("_lang"), "token", "polarity")
        .dropDuplicates(["_lang", "token"]))
    hits = toks.join(lex, ["_lang", "token"])
    return hits.groupBy(*key).agg(
        F.count_if(F.col("polarity") > 0).alias("pos_hits"),
        F.count_if(F.col("polarity") < 0).alias("neg_hits"),
    )


def lexicon_scores(rows: DataFrame, key: list[str], lexicon: DataFrame,
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``rows`` (unique by ``key``) with ``pos_hits``, ``neg_hits`` and ``score``."""
    hits = lexicon_hits(rows, key, text_col, lang_col, lexicon)
    out = rows.join(never_shipped(hits), key, "left")
    pos = F.coalesce("pos_hits", F.lit(0)).cast("bigint")
    neg = F.coalesce("neg_hits", F.lit(0)).cast("bigint")
    return out.withColumn("pos_hits", pos).withColumn("neg_hits", neg) \
        .withColumn("score", smoothed_share(F.col("pos_hits"), F.col("neg_hits")))


def score_text_lexicon(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each distinct ``(lang, text)`` of stored posts that carries text."""
    texts = posts.where(F.col("text").isNotNull() & (F.col("text") != "RT")) \
        .select("lang", "text").distinct()
    return lexicon_scores(texts, ["lang", "text"], lexicon) \
        .select("lang", "text", "pos_hits", "neg_hits", "score")


ModelFactory = Callable[[], Callable[[list[str], tuple[str, ...], str], list[dict]]]


def model_scores(rows: DataFrame, text_col: str, model_factory: ModelFactory,
                 labels: tuple[str, ...] = LABELS, template: str = HYPOTHESIS_TEMPLATE,
                 batch_size: int = 32, out_col: str = "positive_score") -> DataFrame:
    """Add ``out_col``: the model's score for ``labels[0]`` for each text.

    ``model_factory()`` returns ``model(texts, labels, template)``, which
    answers one ``{"labels": [...], "scores": [...]}`` per text. NULL texts
    are not sent to the model and score NULL. Filter rows before calling:
    the planner cannot push filters through the Python step.
    """
    target = labels[0]

    def factory() -> Callable[[list[str], list[None]], list[float]]:
        model = model_factory()

        def classify(texts: list[str], _: list[None]) -> list[float]:
            return [answer["scores"][answer["labels"].index(target)]
                    for start in range(0, len(texts), batch_size)
                    for answer in model(texts[start:start + batch_size], labels, template)]

        return classify

    return classifier_scores(rows, text_col, None, factory, out_col)


# Makes a classifier, once per task: texts and their languages to the shares of "positive".
ClassifierFactory = Callable[[], Callable[[list[str], list[str | None]], list[float]]]


def classifier_scores(rows: DataFrame, text_col: str, lang_col: str | None, classifier_factory: ClassifierFactory,
                      out_col: str = "positive_score") -> DataFrame:
    """Add ``out_col``: what a classifier answers for each text; NULL texts score NULL.

    All other columns pass through unchanged. Without ``lang_col``, languages
    are None.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField(out_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = classifier_factory()
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            langs = batch.column(lang_col).to_pylist() if lang_col else [None] * len(texts)
            known = [i for i, text in enumerate(texts) if text is not None]
            out: list[float | None] = [None] * len(texts)
            if known:
                for i, share in zip(known, classify([texts[i] for i in known], [langs[i] for i in known]), strict=True):
                    out[i] = float(share)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.float64())], schema.names)

    return rows.mapInArrow(score, schema)


def lexicon_classifier(lexicon: DataFrame) -> ClassifierFactory:
    """A classifier that answers as :func:`lexicon_scores` does, for lexicons that fit in memory."""
    if not fits_broadcast(lexicon):
        raise ValueError("the lexicon is too large for a classifier in memory; use lexicon_scores")
    polarity = {(r["lang"], r["token"]): r["polarity"] for r in lexicon.select("lang", "token", "polarity").collect()}

    def factory() -> Callable[[list[str], list[str | None]], list[float]]:
        import regex

        words = regex.compile(WORD_PATTERN)

        def classify(texts: list[str], langs: list[str | None]) -> list[float]:
            out = []
            for text, lang in zip(texts, langs):
                hits = [polarity.get((lang, word), 0) for word in words.findall(text.lower())]
                positive, negative = sum(h > 0 for h in hits), sum(h < 0 for h in hits)
                out.append((positive + 1) / (positive + negative + 2))
            return out

        return classify

    return factory
