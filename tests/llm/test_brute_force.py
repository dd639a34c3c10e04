"""Linked vectors and benchmark passages in full against brute force, and tables without rows."""

import os
import random
import re

import numpy as np
import pytest

from chorus.llm import caps, decontaminate, packing, urlfilter, warc


def test_components_of_linked_vectors(spark):
    rng = np.random.default_rng(5)
    # Chains whose ends aren't linked directly, in random order, with copies and unrelated vectors.
    rows = []
    for _ in range(6):
        a, b = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
        rows += [np.cos(t) * a + np.sin(t) * b for t in np.arange(8) * 0.25]
    rows += [*rng.normal(size=(30, 24)), 3 * rows[4], rows[20]]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    while not np.array_equal(group, least := np.where(linked, group, len(rows)).min(axis=1)):
        group = least
    df = spark.createDataFrame([(i, list(map(float, r))) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>")
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in caps.near_vectors(df).collect()}
    assert got == {i: (int(linked[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(rows))}
    assert len(set(group)) == 36


def _contaminated(text, windows):
    """Number of words, words hit, and items found, by trying every window at every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, items = set(), set()
    for window, owners in windows.items():
        for at in range(len(words) - len(window) + 1):
            if tuple(words[at:at + len(window)]) == window:
                hit.update(range(at, at + len(window)))
                items |= owners
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("windows_a_pass", [20_000, 7])
def test_contamination_equals_brute_force(spark, monkeypatch, windows_a_pass):
    monkeypatch.setattr(decontaminate, "MAX_WINDOWS", windows_a_pass)
    # Made-up texts of few words, so that windows overlap, repeat and nearly match.
    rng = random.Random(7)
    vocabulary = ["a", "B", "c", "É", "é", "d1", "中"]

    def text(most):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "--", "\n", ", "]) for _ in range(rng.randrange(most)))

    items = [(i, text(9)) for i in range(25)] + [(3, "a b"), (30, None), (31, "?"), (None, "c c c")]
    windows = {}
    for item, value in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
        for at in range(max(1, len(words) - 3) if words else 0):
            windows.setdefault(tuple(words[at:at + 4]), set()).update([] if item is None else [str(item)])
    texts = [*(text(40) for _ in range(150)), None, "", "...", text(3000)]
    found = decontaminate.contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id int, text string"), window_words=4).collect()
    assert {r.id: (r.n_words, r.n_hit, r.item_ids) for r in found} == {
        i: _contaminated(t, windows) for i, t in enumerate(texts)}


def test_tables_without_rows_give_none(spark):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    assert caps.near_vectors(vectors).count() == 0
    assert urlfilter.judge_urls(pages, rules).count() == 0
    assert warc.read_archives(warc.write_archives(pages, "2026-01-01T00:00:00Z")).count() == 0
    assert packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert decontaminate.contamination(docs, docs, item_col="doc_id").count() == 0
