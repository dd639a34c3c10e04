"""Ranked search of many items at once, sharing what their terms have in common.

Items share terms, and a document's score for an item is a sum over terms. So
sums are shared: terms that occur in the same items become one, and pairs of
terms that stand side by side in several items, ordered from frequent to
rare, are joined into sets, again and again. That gives a graph in which
every set is the sum of two smaller ones. For a batch of documents each set
is added up once, and an item's scores are what its few last sets give.

The work per document is a bag of the terms that items hold, written once.
Tasks keep each item's best documents only, and these are merged at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm import words
from chorus.session import stored

# Terms of all items searched in one pass over the documents, about.
PASS_TERMS = 500_000
# Partial sums held at once; bounds a task's memory.
BLOCK_SUMS = 1 << 22


def text_terms(texts: DataFrame) -> DataFrame:
    """``(key, term)``: the distinct terms of ``(key, text)`` rows, hashed."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in words.blocks(batch.column(1).to_pylist(), True, words.LETTERS_ONLY):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + block.text)), pa.array(block.hashes().view(np.int64))],
                    ["key", "term"])

    key = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(run, f"key {key}, term bigint").distinct()


def term_bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(id, n, terms, counts)`` of ``(id, text)`` rows.

    ``n`` counts all terms of a text; ``terms`` are places in the sorted
    ``vocabulary`` and ``counts`` how often each occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, block in words.blocks(batch.column(1).to_pylist(), True, words.LETTERS_ONLY):
                hashes = block.hashes().view(np.int64)
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                found, counts = np.unique(block.text[hit] * len(known) + place[hit], return_counts=True)
                rows = len(block.first) - 1
                ends = pa.array(np.searchsorted(found, np.arange(rows + 1) * len(known)), pa.int32())
                terms = (found % max(len(known), 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(np.diff(block.first)),
                     pa.ListArray.from_arrays(ends, pa.array(terms)),
                     pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "id bigint, n bigint, terms array<int>, counts array<int>")


@dataclass
class SharedSums:
    """A graph of term sets: which terms start where, and what is added to what."""

    size: int
    # The set that a term is counted in, for each term.
    leaf: np.ndarray
    # Steps of (set, first part, second part); a step uses sets of earlier ones.
    steps: list[np.ndarray]
    # The sets that add up to each item's score, and where each item's begin.
    ends: np.ndarray
    begin: np.ndarray

    def scores(self, leaves: np.ndarray) -> np.ndarray:
        """Items x documents from the sums of the first sets x documents."""
        sums = np.zeros((self.size, leaves.shape[1]), np.int64)
        sums[: len(leaves)] = leaves
        for step in self.steps:
            sums[step[:, 0]] = sums[step[:, 1]] + sums[step[:, 2]]
        return np.add.reduceat(sums[self.ends], self.begin, axis=0)


def share_sums(item_terms: list[np.ndarray], n_terms: int) -> SharedSums:
    """Find the term sets that items have in common; every item has a term."""
    holders: list[list[int]] = [[] for _ in range(n_terms)]
    for item, terms in enumerate(item_terms):
        for term in terms:
            holders[term].append(item)
    # Frequent sets first, so that items with common words begin alike.
    groups = {key: i for i, key in enumerate(sorted(set(map(tuple, holders)), key=lambda k: (-len(k), k)))}
    leaf = np.array([groups[tuple(held)] for held in holders], np.int64)
    rows = [sorted({int(leaf[term]) for term in terms}) for terms in item_terms]

    size, steps = len(groups), []
    while True:
        often = Counter(pair for row in rows for pair in zip(row, row[1:]))
        made: dict[tuple[int, ...], int] = {}
        rows = [_joined(row, often, made, size) for row in rows]
        if not made:
            break
        steps.append(np.array([(node, *pair) for pair, node in made.items()]))
        size += len(made)
    return SharedSums(size, leaf, steps, np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])]))


def _joined(row: list[int], often: Counter, made: dict[tuple[int, ...], int], size: int) -> list[int]:
    """``row`` with pairs that other items hold too replaced by their union."""
    at, out = 0, []
    while at < len(row):
        pair, later = tuple(row[at: at + 2]), tuple(row[at + 1: at + 3])
        # Of two overlapping pairs, the more frequent one is joined.
        if often[pair] > 1 and often[pair] >= often[later]:
            out.append(made.setdefault(pair, size + len(made)))
            at += 2
        else:
            out.append(row[at])
            at += 1
    return out


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's ``k`` best rows, equal scores by document."""
    order = np.lexsort((doc, -score, item))
    held = item[order]
    rank = np.arange(len(held)) - np.searchsorted(held, held)
    return order[rank < k]


def _ranked(bags: DataFrame, plan: SharedSums, weights: np.ndarray, keys: pa.Array, n_docs: int, n_terms: int,
            k: int, schema: str) -> DataFrame:
    """Each task's ``k`` best documents per item, as ``(item_id, id, score)``."""
    model = bags.sparkSession.sparkContext.broadcast((plan, weights, keys))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights, keys = model.value
        item, doc, score = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(keys), np.int64)
        leaves = int(plan.leaf.max()) + 1
        step = max(1, min(512, BLOCK_SUMS // plan.size))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, n = (part.column(c).to_numpy() for c in (0, 1))
                row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                terms, times = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * n * n_docs // n_terms
                gain = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
                sums = np.zeros((leaves, len(ids)), np.int64)
                np.add.at(sums, (plan.leaf[terms], row), gain)
                scores = plan.scores(sums)
                i, d = np.nonzero(scores >= least[:, None])
                item, doc, score = (np.concatenate(c) for c in ((item, i), (doc, ids[d]), (score, scores[i, d])))
                kept = _best(item, doc, score, k)
                item, doc, score = item[kept], doc[kept], score[kept]
                # A full list only takes what reaches its last entry.
                full = np.flatnonzero(np.bincount(item, minlength=len(keys)) == k)
                least[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(item)), pa.array(doc), pa.array(score)],
                                         ["item_id", "id", "score"])

    return bags.where("size(terms) > 0").mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, id, score)``: the ``k`` best documents of each item.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; letters A-Z count as lower case. A rare term weighs more, repeats
    count less and less, and long documents need more of them. Only scores
    above 0 are ranked, equal ones by ascending id.

    Rows of one item id, NULL included, are one item with the terms of all.
    Items without terms, or with none that a document holds, have no rows.
    Documents without a term, or with a NULL text, count for no statistic.
    Documents with equal ids are ranked as separate ones.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    wanted = stored(text_terms(items.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text"))), "terms")
    schema = f"item_id {wanted.schema['key'].dataType.simpleString()}, id bigint, score bigint"
    passes = max(1, round(wanted.count() / PASS_TERMS))
    best = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        # All terms of an item are in one pass, which bounds what is collected.
        held = wanted.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).toArrow()
        if held.num_rows:
            best = best.unionByName(_search_pass(texts, held.combine_chunks(), k, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "id", "score")


def _search_pass(texts: DataFrame, held: pa.Table, k: int, schema: str) -> DataFrame:
    """The best documents for the items of ``held``, which has ``(key, term)`` rows."""
    vocabulary, place = np.unique(held["term"].to_numpy(), return_inverse=True)
    coded = held["key"].combine_chunks().dictionary_encode(null_encoding="encode")
    item = coded.indices.to_numpy()
    order = np.argsort(item, kind="stable")
    item_terms = np.split(place[order], np.searchsorted(item[order], np.arange(1, len(coded.dictionary))))

    bags = stored(term_bags(texts, vocabulary), "term-bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    often = np.zeros(len(vocabulary), np.int64)
    counted = bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    often[counted["term"].to_numpy()] = counted["n"].to_numpy()
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in often], np.int64)
    return _ranked(bags, share_sums(item_terms, len(vocabulary)), weights, coded.dictionary, n_docs, n_terms, k, schema)
