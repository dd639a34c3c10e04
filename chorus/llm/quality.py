"""Quality of texts by a factorisation machine.

Inputs are the presence of hashed words, statistics of the text's structure
and a number from its metadata. Besides a weight, each input has a short
vector; the product of two inputs' vectors is the weight of their
combination. The sum over all combinations is half the difference between
the squared sum and the sum of squares, so a score takes time linear in the
inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm import textmodel as tm
from chorus.llm import words

MAX_FEATURES = 800
FACTORS = 6


@dataclass
class Model:
    features: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    slots: np.ndarray | None = None


def structure(texts: list[str | None], sizes: list[float | None]) -> np.ndarray:
    """Per text: log words, mean word length, shares of capitals, digits,
    symbols and line ends, share of distinct words, share of the commonest
    word, and the logarithm of its size as the metadata has it."""
    out = np.zeros((len(texts), 9))
    for begin, block in words.blocks(texts):
        hashes, data = block.hashes(), block.data
        kinds = np.zeros(256, np.int8)
        kinds[65:91], kinds[48:58], kinds[10] = 1, 2, 4
        kinds[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3
        marks = kinds[data]
        sums = np.array([np.concatenate([[0], np.cumsum(marks == k)]) for k in (1, 2, 3, 4)])
        for i in range(len(block.first) - 1):
            part = block.slice(i)
            n = part.stop - part.start
            if not n:
                continue
            a, b = block.start[part.start], block.end[part.stop - 1]
            _, counts = np.unique(hashes[part], return_counts=True)
            out[begin + i, :8] = [np.log1p(n), (block.end[part] - block.start[part]).mean(),
                                  *((sums[:, b] - sums[:, a]) / (b - a)), len(counts) / n, counts.max() / n]
    out[:, 8] = np.log1p([max(s or 0, 0) for s in sizes])
    return out


def _inputs(model: Model, texts: list[str | None], sizes: list[float | None]) -> np.ndarray:
    if model.slots is None:
        model.slots = tm.slot_table(model.features)
    row, col = tm.presence(texts, (), model.slots)
    x = np.zeros((len(texts), len(model.features) + len(model.center)), np.float32)
    x[row, col] = 1
    x[:, : len(model.features)] /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    x[:, len(model.features):] = np.clip((structure(texts, sizes) - model.center) / model.scale, -4, 4)
    return x


def _margin(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return bias + x @ weights + 0.5 * ((x @ factors) ** 2 - (x * x) @ (factors * factors)).sum(axis=1)


def fit(texts: list[str | None], sizes: list[float | None], labels: np.ndarray) -> Model:
    """Fit on texts with 0/1 labels. With labels of one kind only, or none,
    every score is that label's smoothed share."""
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(prior / (1 - prior)))
    stats = structure(texts, sizes)
    if not 0 < labels.sum() < len(labels):
        return Model(np.zeros(0, np.int64), np.zeros(9), np.ones(9), bias, np.zeros(9), np.zeros((9, 1)))
    chosen, _ = tm.telling_features(texts, (), labels, MAX_FEATURES)
    model = Model(chosen, stats.mean(axis=0), stats.std(axis=0) + 1e-6, bias, np.zeros(0), np.zeros(0))
    x = _inputs(model, texts, sizes)
    squares, n = x * x, x.shape[1]

    def gradient(p: np.ndarray) -> np.ndarray:
        w, v = p[1:n + 1].astype(np.float32), p[n + 1:].reshape(n, FACTORS).astype(np.float32)
        error = (tm.sigmoid(_margin(x, p[0], w, v)) - labels).astype(np.float32)
        inner = x @ v
        dv = x.T @ (error[:, None] * inner) - v * (squares.T @ error)[:, None]
        return np.concatenate([[error.sum()], x.T @ error + 0.5 * w, (dv + 2 * v).ravel()]) / len(labels)

    start = np.concatenate([[bias], np.zeros(n), np.random.default_rng(1).normal(0, 0.02, n * FACTORS)])
    p = tm.adam(gradient, start, 250, 0.08)
    model.bias, model.weights, model.factors = float(p[0]), p[1:n + 1], p[n + 1:].reshape(n, FACTORS)
    model.slots = None
    return model


def score(model: Model, texts: list[str | None], sizes: list[float | None]) -> np.ndarray:
    return tm.sigmoid(_margin(_inputs(model, texts, sizes), model.bias, model.weights, model.factors))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   size_col: str = "n_chars", label_col: str = "quality",
                   max_labelled: int = tm.MAX_LABELLED) -> DataFrame:
    """``(id, score)`` of every document: 0 to 1, higher if likelier good.

    The model is fitted on at most ``max_labelled`` of the labelled
    documents given; all texts are scored whole. NULL counts as an empty
    text, and as size 0.
    """
    columns = ["text", "size"]
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                        F.col(size_col).cast("double").alias("size"))
    known = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"))
    model = tm.fit_on_sample(texts, known, lambda rows, y: fit([r[0] for r in rows], [r[1] for r in rows], y),
                             columns, max_labelled)
    return tm.score_rows(texts, columns, model, lambda m, rows: score(m, [r[0] for r in rows], [r[1] for r in rows]))
