"""Benchmark passages inside documents: a set join on rare words, verified.

Every benchmark item is cut into windows of consecutive words. A document
that holds a window must hold all its words, so it is enough to look for the
window's rarest one: the necessary prefix when words are ordered by how many
windows share them. The place of that word fixes where the
window would have to start, the document's length rules out places near its
ends, and the words there are then compared one by one.

Only DataFrame operations are used; all of it runs in the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.session import stored

# What separates words: all of ASCII but letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Windows looked for in one pass over the documents; more take more passes.
MAX_WINDOWS = 20_000


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _split(text: Column | str) -> Column:
    """Words as written; an empty string may stand first and last."""
    return F.split(text, GAPS)


def item_windows(items: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """Distinct windows ``(window, length, items)`` with the items that have each.

    A window is its lower-case words joined by spaces.
    """
    listed = items.select(F.col(item_col).cast("string").alias("item"),
                          F.filter(_split(text_col), lambda w: w != "").alias("words"))
    last = F.greatest(F.size("words") - window_words, F.lit(0)) + 1
    return listed.where(F.size("words") > 0) \
        .select("item", "words", F.explode(F.sequence(F.lit(1), last)).alias("at")) \
        .groupBy(lower_ascii(F.concat_ws(" ", F.slice("words", F.col("at"), F.lit(window_words)))).alias("window"),
                 F.least(F.size("words"), F.lit(window_words)).alias("length")) \
        .agg(F.collect_set("item").alias("items"))


def _word_set(df: DataFrame, column: str) -> Column:
    """The distinct words of a bounded table as one constant array."""
    found = sorted(r[0] for r in df.select(column).distinct().collect())
    return F.split(F.lit(" ".join(found)), " ")


def _rarest_words(windows: DataFrame) -> DataFrame:
    """Windows with the place of the word that the fewest windows share.

    Of equally rare words the longest is taken, which documents tend to have
    less often.
    """
    tokens = windows.select("window", "length", "items",
                            F.posexplode(F.split(F.lower("window"), " ")).alias("place", "token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return tokens.join(counts, "token").groupBy("window", "length").agg(
        F.first("items").alias("items"),
        F.min(F.struct("n", (-F.length("token")).alias("shortness"), "token", "place")).alias("rarest")) \
        .select("window", "length", "items", "rarest.place", "rarest.token")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, n_hit, item_ids)`` for every document.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    lower case. ``n_hit`` counts the document's words inside an occurrence of
    a window; ``item_ids`` are the sorted ids, as strings, of the items whose
    windows occur. An item of fewer than ``window_words`` words is one
    window; one that is NULL or without words has none. A NULL document has
    no words. Repeated items count once; an item without an id marks words,
    but is not listed.
    """
    first, last = F.element_at("words", 1), F.element_at("words", -1)
    # Tokens lower all letters: they only find candidates, never lose one.
    words = docs.select(F.col(id_col).alias("id"), _split(F.coalesce(text_col, F.lit(""))).alias("words")) \
        .select("id", "words", F.transform("words", F.lower).alias("tokens"),
                (F.size("words") - (first == "").cast("int")
                 - ((F.size("words") > 1) & (last == "")).cast("int")).cast("bigint").alias("n_words"))
    windows = stored(item_windows(items, item_col, item_text_col, window_words), "windows")
    turns = max(1, -(-windows.count() // MAX_WINDOWS))
    hits = None
    for turn in range(turns):
        rare = stored(_rarest_words(
            windows.where(F.pmod(F.xxhash64("window"), F.lit(turns)) == turn)), "rare-words")
        found = _occurrences(words, rare)
        hits = found if hits is None else hits.unionByName(found)
    # Spans of a document in order; each adds what reaches past those before.
    return hits.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.collect_set("items").alias("items")).select(
        "id", "n_words",
        F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n"),
            F.greatest(acc["end"], s["end"]).alias("end")), lambda acc: acc["n"]).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"))


def _occurrences(words: DataFrame, rare: DataFrame) -> DataFrame:
    """``(id, n_words, span, items)`` of each window found, and a row without
    a span for each document."""
    near = F.when(F.arrays_overlap("tokens", _word_set(rare, "token")), F.col("tokens"))
    start = F.col("at") - F.col("place")
    same = (start >= 0) & (start + F.col("length") <= F.size("words")) & (lower_ascii(
        F.concat_ws(" ", F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")))) == F.col("window"))
    return words.select("id", "n_words", "words", F.posexplode_outer(near).alias("at", "token")) \
        .join(F.broadcast(rare), "token", "left") \
        .where(same | (F.coalesce("at", F.lit(0)) == 0)) \
        .select("id", "n_words",
                F.when(same, F.struct(start.alias("start"), (start + F.col("length")).alias("end"))).alias("span"),
                F.when(same, F.col("items")).alias("items"))
