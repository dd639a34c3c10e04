"""Ranked search compared with scoring every document for every item."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from chorus.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, item_id string, score int"
ITEMS = "item_id bigint, text string, doc_id int"


def _terms(text):
    found = TERM.findall(text or "")
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in found]


def _expected(docs, items, k):
    bags = {doc: Counter(_terms(text)) for doc, text in docs}
    bags = {doc: bag for doc, bag in bags.items() if bag}
    total = sum(bag.total() for bag in bags.values())
    df = Counter(term for bag in bags.values() for term in bag)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc, bag in bags.items():
            m = 50 + 50 * bag.total() * len(bags) // total
            score = sum(floor(1000 * log((2 * len(bags) + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in terms if bag[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def _made(rng, n, words):
    return [" ".join(rng.choice(words, rng.integers(1, 40), p=None)) for _ in range(n)]


@pytest.mark.parametrize("pass_terms", [1 << 20, 40])
def test_equals_scoring_every_pair(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(search, "PASS_TERMS", pass_terms)
    rng = np.random.default_rng(3)
    words = [*"abcdefgh", "Über", "über", "ΣΑΣ", "x1", "X1", "naïve", "of", "Of", "don't", "a_b", " ", "日本"]
    docs = list(enumerate(_made(rng, 120, words)))
    docs += [(200, None), (201, ""), (202, "., !"), (203, docs[0][1]), (204, docs[0][1]), (205, "of " * 5000 + "rare")]
    items = [*enumerate(_made(rng, 12, words)), (50, None), (51, ""), (52, "unheard"), (3, "rare of"), (3, "rare of"),
             (None, "naïve rare")]
    got = search.search(
        spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], ITEMS), k=7)
    assert got.columns == ["item_id", "rank", "id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == _expected(docs, items, 7)


def test_shared_sets_add_up_to_every_item():
    rng = np.random.default_rng(5)
    items = [np.unique(rng.integers(0, 30, rng.integers(1, 20))) for _ in range(40)]
    plan = search.share_sums(items, 30)
    gain = rng.integers(0, 1000, (30, 4))
    leaves = np.zeros((plan.leaf.max() + 1, 4), np.int64)
    np.add.at(leaves, plan.leaf, gain)
    assert (plan.scores(leaves) == [gain[i].sum(axis=0) for i in items]).all()
    additions = sum(map(len, plan.steps)) + len(plan.ends)
    assert plan.steps and additions < sum(map(len, items))


@pytest.mark.parametrize("docs,items", [([], [(1, "a", 1)]), ([(1, "a", "", 1)], []), ([(1, None, "", 1)], [(1, "a", 1)]), ([], [])])
def test_empty_tables_give_no_rows(spark, docs, items):
    found = search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert found.collect() == []
