"""Toxicity of texts by a linear classifier that ignores who is mentioned.

Features are the presence of words and word stems. Where a labelled text
mentions a group of people, copies are made that name another group
instead, and the loss adds the squared change of the score between the text
and each copy. A group that is insulted often in the labelled texts thus
gets no weight of its own, and neutral mentions of it are not reported.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm import textmodel as tm

# Interchangeable terms for groups of people, one tuple per kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
STEM_BYTES = (4, 5, 6, 7, 8)
MAX_FEATURES = 2000


@dataclass
class Model:
    features: np.ndarray
    weights: np.ndarray
    bias: float
    slots: np.ndarray | None = None


def fit(texts: list[str | None], labels: np.ndarray, penalty: float = 20.0,
        identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Model:
    """Fit on texts with 0/1 labels; ``penalty`` weighs the score changes.

    With labels of one kind only, or none, every score is that label's
    smoothed share.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(prior / (1 - prior)))
    if not 0 < labels.sum() < len(labels):
        return Model(np.zeros(0, np.int64), np.zeros(0), bias)
    telling, seen = tm.telling_features(texts, STEM_BYTES, labels, MAX_FEATURES)
    terms = [[tm.feature_of(t, STEM_BYTES) for t in kind] for kind in identity_terms]
    named = np.unique(np.concatenate([f for kind in terms for f in kind])) if terms else np.zeros(0, np.int64)
    chosen = np.union1d(named[seen[named] > 0], telling)
    slots = tm.slot_table(chosen)
    x = np.zeros((len(texts), len(chosen)), np.float32)
    x[tm.presence(texts, STEM_BYTES, slots)] = 1
    swaps = _swaps(x, slots, terms)

    def gradient(w: np.ndarray) -> np.ndarray:
        error = (tm.sigmoid(x @ w[1:].astype(np.float32) + w[0]) - labels).astype(np.float32)
        g = np.concatenate([[error.sum()], x.T @ error + 0.3 * w[1:]]) / len(labels)
        for count, change in swaps:
            g[1:] += 2 * penalty * count / len(labels) * (change @ w[1:]) * change
        return g

    w = tm.adam(gradient, np.concatenate([[bias], np.zeros(len(chosen))]), 400, 0.1)
    return Model(chosen, w[1:], float(w[0]))


def _swaps(x: np.ndarray, slots: np.ndarray, terms: list[list[np.ndarray]]) -> list[tuple[int, np.ndarray]]:
    """How features change when one term replaces another, with the number of
    texts that have the replaced one."""
    def columns(features: np.ndarray) -> np.ndarray:
        found = slots[features].astype(int)
        out = np.zeros(x.shape[1])
        out[found[found > 0] - 1] = 1
        return out

    found = []
    for kind in terms:
        for i, old in enumerate(kind):
            whole = slots[old[0]]
            count = int(x[:, whole - 1].sum()) if whole else 0
            found += [(count, columns(new) - columns(old)) for j, new in enumerate(kind) if count and j != i]
    return found


def score(model: Model, texts: list[str | None]) -> np.ndarray:
    if model.slots is None:
        model.slots = tm.slot_table(model.features)
    row, col = tm.presence(texts, STEM_BYTES, model.slots)
    return tm.sigmoid(np.bincount(row, weights=model.weights[col], minlength=len(texts)) + model.bias)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", max_labelled: int = tm.MAX_LABELLED) -> DataFrame:
    """``(id, score)`` of every document: 0 to 1, higher if likelier toxic.

    The model is fitted on at most ``max_labelled`` of the labelled
    documents given; all texts are scored whole. NULL and empty texts get
    the score of a text without known words.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"))
    model = tm.fit_on_sample(texts, known, lambda rows, y: fit([r[0] for r in rows], y), ["text"], max_labelled)
    return tm.score_rows(texts, ["text"], model, lambda m, rows: score(m, [r[0] for r in rows]))
