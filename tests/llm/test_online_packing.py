"""Streaming packing: exact round trip, no padding, few cuts."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chorus.llm import online_packing
from chorus.llm.online_packing import LevelPacker, pack_stream

DOCS = "doc_id bigint, text string, length string, ids int"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _size(pieces):
    return sum(len(p[2]) // 4 for p in pieces)


def test_every_id_lies_in_one_gapless_place(spark, tokenizer_path):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["one", "Two,", "naïve", "\n", "x9"], n)) for n in rng.integers(0, 900, 60)]
    texts += [None, "", "word " * 5000, texts[0], texts[0], "<|endoftext|> is text"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = pack_stream(docs, tokenizer_path, length=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(by_doc[i])
        assert [t for _, part, _ in pieces for t in part] == ids
        assert [start for start, _, _ in pieces] == np.cumsum([0, *(len(p) for _, p, _ in pieces[:-1])]).tolist()
        assert {n for *_, n in pieces} == {len(ids)}
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        total = sum(n for _, n in places)
        assert total <= 256 and (total & (total - 1)) == 0


def test_level_minimises_the_sum_of_squares():
    rng = np.random.default_rng(2)
    packer = LevelPacker(32)
    for doc, size in enumerate(rng.integers(1, 32, 500)):
        def after(level):
            count = packer.count.copy()
            count[level] -= level > 0
            count[level + size] += level + size < 32
            return (count ** 2).sum()

        choices = [h for h in range(33 - size) if h == 0 or packer.count[h]]
        chosen = packer.level_for(size)
        assert chosen in choices and after(chosen) == min(map(after, choices))
        for window in packer.add((doc, 0, bytes(4 * size), size)):
            assert _size(window) == 32


def test_most_documents_stay_whole_and_open_windows_are_bounded():
    rng = np.random.default_rng(4)
    packer = LevelPacker(1024)
    windows = [w for d, n in enumerate(rng.integers(20, 800, 5000)) for w in packer.add((d, 0, bytes(4 * n), n))]
    windows += packer.close()
    assert sum(map(len, windows)) < 1.1 * 5000
    # Documents of one length that never fill a window together.
    packer = LevelPacker(1024, max_open=50)
    windows = []
    for d in range(1000):
        windows += packer.add((d, 0, bytes(4 * 600), 600))
        assert packer.count.sum() <= 50
    windows += packer.close()
    assert sum(map(_size, windows)) == 600_000
    assert all(_size(w) & (_size(w) - 1) == 0 for w in windows)


def test_no_documents_give_no_pieces(spark, tokenizer_path):
    found = pack_stream(spark.createDataFrame([], DOCS), tokenizer_path)
    assert found.collect() == [] and found.columns == online_packing.COLUMNS
