"""Secrets in documents: pattern candidates, sifted by a random forest.

Long runs of letters and digits are candidates; those without a digit only in
an issuer's form or where a name like ``token`` is given them. Most are harmless: card or
order numbers, checksums, ids in paths. A random forest learns from labelled
findings which of them to drop, by length, changes between kinds of
characters, how much of the string dictionary words cover, where the
document comes from, and the words next to it.

Only DataFrame operations and Spark's own forest are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.session import stored

# A whole run of token characters, also one that follows an equals sign.
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
SECRET_NAMES = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer"
# Forms that issuers publish for their keys.
ISSUED_FORMS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{24,}|AIza[A-Za-z0-9_-]{35})$"
# A secret's name with a value after it.
NAMED_VALUE = rf"(?:{SECRET_NAMES})[^=:]*[=:]"
SAMPLE_PATHS = r"(?i)test|example|sample|mock|fixture|doc"
DICTIONARY_WORDS = 400
# Labelled findings of each kind that the forest learns from at most.
MAX_LABELLED = 10_000

_KINDS = ("a-z", "A-Z", "0-9", "+/_=-")
_FEATURES = ("length", "changes", "digits", "capitals", "lows", "marks", "distinct", "hex", "covered",
             "path_depth", "sample_path", "named", "assigned", "quoted", "near_length", "next_length")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               path_col: str | None = "source") -> DataFrame:
    """``(id, word, candidate, before, after, around, path)``, one per finding.

    ``word`` is the number of the white-space-separated word that holds the
    candidate, ``around`` that word, and ``before`` the two words before it.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    suspects = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                           F.coalesce(path, F.lit("")).alias("path")).where(F.col("text").rlike(RUN))
    words = suspects.select("id", "path", F.split("text", r"\s+").alias("words"))
    # Only words that can hold a candidate are looked at with their neighbours.
    at = F.filter(F.transform("words", lambda w, i: F.when(F.length(w) >= 16, i)), lambda i: i.isNotNull())
    near = words.select("id", "path", "words", F.explode(at).alias("word")).select(
        "id", "path", "word", F.get("words", F.col("word")).alias("around"),
        F.concat_ws(" ", F.get("words", F.col("word") - 2), F.get("words", F.col("word") - 1)).alias("before"),
        F.coalesce(F.get("words", F.col("word") + 1), F.lit("")).alias("after"))
    runs = near.select("id", "word", F.explode(F.regexp_extract_all("around", F.lit(RUN), F.lit(0)))
                       .alias("candidate"), "before", "after", "around", "path")
    lead = F.concat_ws(" ", "before", F.call_function("substring_index", F.col("around"), F.col("candidate"), F.lit(1)))
    return runs.where(F.col("candidate").rlike("[0-9]") | F.col("candidate").rlike(ISSUED_FORMS) | lead.rlike(NAMED_VALUE))


def dictionary(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The commonest words of four to twelve lower-case letters."""
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word"))
    top = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in top.collect()]


def features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add the forest's inputs to candidates."""
    c, length = F.col("candidate"), F.length("candidate").cast("double")
    changes = "|".join(f"(?<=[{a}])(?=[{b}])" for a in _KINDS for b in _KINDS if a != b)
    known = "|".join(sorted(words, key=lambda w: (-len(w), w)))
    uncovered = F.length(F.regexp_replace(F.lower(c), known, "")) if words else F.length(c)

    def share(kind: str) -> Column:
        return F.regexp_count(c, F.lit(f"[{kind}]")) / length

    values = {
        "length": length, "changes": F.regexp_count(c, F.lit(changes)) / length,
        "lows": share("a-z"), "capitals": share("A-Z"), "digits": share("0-9"), "marks": share("+/_=-"),
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / F.least(length, F.lit(64.0)),
        "hex": c.rlike("^[0-9a-f]+$").cast("double"), "covered": 1 - uncovered / length,
        "path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "sample_path": F.col("path").rlike(SAMPLE_PATHS).cast("double"),
        "named": F.concat_ws(" ", "before", F.replace("around", "candidate", F.lit(""))).rlike(SECRET_NAMES).cast("double"),
        "assigned": F.concat_ws(" ", "before", "around").rlike("[=:]").cast("double"),
        "quoted": F.col("around").rlike("[\"'`]").cast("double"),
        "near_length": F.length("before").cast("double"), "next_length": F.length("after").cast("double"),
    }
    return found.withColumns({f"f_{k}": F.coalesce(v, F.lit(0.0)) for k, v in values.items()})


def labelled_by_form(found: DataFrame) -> DataFrame:
    """Findings with a ``label`` where their form alone settles it.

    For a corpus without reviewed findings: keys in an issuer's published
    form, and mixed strings that are quoted and assigned to a name like
    ``token``, are secrets (1); numbers, and strings that nothing assigns or
    names, are not (0). The rest stays unlabelled and is left out.
    """
    named = F.concat_ws(" ", "before", "around").rlike(SECRET_NAMES)
    assigned = F.concat_ws(" ", "before", "around").rlike("[=:]")
    mixed = F.col("candidate").rlike("[A-Za-z]")
    secret = F.col("candidate").rlike(ISSUED_FORMS) | (named & assigned & mixed & F.col("around").rlike("[\"'`]"))
    return found.withColumn("label", F.when(secret, 1).when(~mixed | (~named & ~assigned), 0)).where("label IS NOT NULL")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = "source", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``(id, word, candidate, score, is_secret)`` for every candidate.

    ``labelled`` are reviewed findings: the columns of :func:`candidates`
    and a 0/1 ``label``; without them :func:`labelled_by_form` provides
    some. At most ``max_labelled`` of each kind are used. If there are
    findings of one kind only, all candidates get that kind, and without any
    all count as secrets: nothing is dropped unless something taught it. A
    NULL text has no candidates.
    """
    found = stored(candidates(docs, id_col, text_col, path_col), "candidates")
    if labelled is None:
        labelled = labelled_by_form(found)
    order = [F.xxhash64("candidate", "id", "word"), "candidate", "id", "word"]
    sample = stored(reduce(DataFrame.unionByName, [
        labelled.where(F.col("label") == kind).orderBy(*order).limit(max_labelled) for kind in (0, 1)]), "findings")
    kinds = {r.label for r in sample.select("label").distinct().collect()}
    if len(kinds) < 2:
        score = F.lit(float(min(kinds, default=1)))
        return found.select("id", "word", "candidate", score.alias("score"), (score >= 0.5).alias("is_secret"))
    words = dictionary(docs, text_col)
    inputs = VectorAssembler(inputCols=[f"f_{k}" for k in _FEATURES], outputCol="inputs")
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=20, maxDepth=6, seed=7,
                                    featureSubsetStrategy="sqrt")
    model = forest.fit(inputs.transform(features(sample, words)).select("inputs", F.col("label").cast("double")))
    scored = model.transform(inputs.transform(features(found, words)))
    score = vector_to_array("probability")[1]
    return scored.select("id", "word", "candidate", score.alias("score"), (score >= 0.5).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every string that ``findings`` calls a secret replaced.

    Longer secrets go first, so that none survives as part of another. Other
    columns and documents stay as they are.
    """
    strings = findings.where("is_secret").groupBy(F.col("id").alias("_id")).agg(
        F.reverse(F.array_sort(F.collect_set(F.struct(F.length("candidate").alias("n"), "candidate")))).alias("_found"))
    clean = F.aggregate("_found", F.col(text_col), lambda text, s: F.replace(text, s["candidate"], F.lit(mark)))
    return docs.join(strings, F.col(id_col).cast("bigint") == F.col("_id"), "left").withColumn(
        text_col, F.when(F.col("_found").isNull(), F.col(text_col)).otherwise(clean)).drop("_id", "_found")
