"""Shared parts of the text classifiers: labelled sample, features, fitting.

A model is fitted in one task on a bounded sample of labelled texts; its
weights are a few hundred kilobytes, which every scoring task gets.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm import words

FEATURE_BITS = 22
# Labelled texts that a model is fitted on at most.
MAX_LABELLED = 12_000


def fit_on_sample(docs: DataFrame, labels: DataFrame, fit: Callable[[list, np.ndarray], object],
                  columns: list[str], max_labelled: int = MAX_LABELLED):
    """``fit(rows, labels)`` over at most ``max_labelled`` labelled documents.

    ``docs`` has ``id`` and ``columns``, ``labels`` has ``id`` and a 0/1
    ``label``; other labels are left out. The sample is the same in every
    run: the ids with the smallest hashes.
    """
    chosen = labels.where("label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    rows = docs.select("id", *columns).join(F.broadcast(chosen), "id").drop("id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[], []]
        for batch in batches:
            found[0].extend(zip(*(c.to_pylist() for c in batch.columns[:-1])))
            found[1].extend(batch.column(batch.num_columns - 1).to_pylist())
        model = fit(found[0], np.array(found[1], np.float64))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = rows.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else fit([], np.zeros(0))


def word_features(block: words.Block, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` of all words, and of their first bytes.

    Prefixes let inflected forms share what was learned of their stem.
    """
    shift = np.uint64(64 - FEATURE_BITS)
    ids = [block.hashes() >> shift]
    text = [block.text]
    for n in prefixes:
        long = block.end - block.start >= n
        ids.append(words.mix(block.hashes(n)[long] + np.uint64(n)) >> shift)
        text.append(block.text[long])
    return np.concatenate(text), np.concatenate(ids).astype(np.int64)


def feature_of(word: str, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    return word_features(words.Block([word.encode()], lower=True), prefixes)[1]


def _present(texts: list[str | None], prefixes: tuple[int, ...],
             slots: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct ``(text, feature)`` pairs of each block of texts."""
    for begin, block in words.blocks(texts, lower=True):
        row, col = word_features(block, prefixes)
        if slots is not None:
            col = slots[col].astype(np.int64) - 1
            row, col = row[col >= 0], col[col >= 0]
        key = np.unique(row << FEATURE_BITS | col)
        yield (key >> FEATURE_BITS) + begin, key & (1 << FEATURE_BITS) - 1


def presence(texts: list[str | None], prefixes: tuple[int, ...], slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, column)`` pairs of the chosen features.

    ``slots`` maps a feature to its column plus one, 0 for one not chosen.
    """
    found = list(_present(texts, prefixes, slots))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, int), np.zeros(0, int))


def telling_features(texts: list[str | None], prefixes: tuple[int, ...], labels: np.ndarray, most: int,
                     least_gain: float = 12.0) -> tuple[np.ndarray, np.ndarray]:
    """The features whose presence tells most about the label (G-test).

    The second array counts the texts that have each feature. Texts are
    counted block by block: together they have too many features to hold.
    """
    seen, marked = np.zeros(1 << FEATURE_BITS, np.int32), np.zeros(1 << FEATURE_BITS)
    for row, col in _present(texts, prefixes):
        np.add.at(seen, col, 1)
        np.add.at(marked, col, labels[row])
    ids = np.flatnonzero(seen)
    a, n, total, positive = marked[ids], seen[ids], len(labels), labels.sum()
    gain = np.zeros(len(ids))
    for got, among, share in ((a, n, positive / total), (positive - a, total - n, positive / total)):
        for k, p in ((got, share), (among - got, 1 - share)):
            gain += 2 * k * np.log(np.maximum(k, 1e-12) / np.maximum(among * p, 1e-12))
    best = np.argsort(-gain, kind="stable")[:most]
    return ids[best[gain[best] >= least_gain]], seen


def slot_table(features: np.ndarray) -> np.ndarray:
    slots = np.zeros(1 << FEATURE_BITS, np.int16)
    slots[features] = np.arange(1, len(features) + 1)
    return slots


def adam(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Minimise by Adam from the full gradient."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def score_rows(docs: DataFrame, columns: list[str], model, score: Callable[[object, list], np.ndarray]) -> DataFrame:
    """``(id, score)`` of ``docs``' rows, a few hundred at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = list(zip(*(c.to_pylist() for c in part.columns[1:])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score(shared.value, rows), pa.float64())], ["id", "score"])

    return docs.select("id", *columns).mapInArrow(run, "id bigint, score double")
