"""What Python workers hold at once. The texts are made up for the tests."""

import tracemalloc

import numpy as np
import pyarrow as pa

from chorus.llm import minhash, toxicity


class Batches:
    """Stands for a DataFrame whose rows come as one large batch."""

    def __init__(self, batch):
        self.batch = batch

    def mapInArrow(self, run, schema):
        return run(iter([self.batch]))


def _texts(count, words):
    rng = np.random.default_rng(3)
    known = rng.integers(10 ** 6, 10 ** 7, 20_000).astype(str)
    return [" ".join(row) for row in known[rng.integers(0, len(known), (count, words))]]


def _peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_large_batches_are_sketched_in_parts():
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000)), pa.array(_texts(10_000, 300))], ["id", "text"])
    for made in (minhash.sketches, minhash.shingle_sets):
        rows = []
        assert _peak_mb(lambda: rows.extend(part.num_rows for part in made(Batches(batch), 5))) < 50
        assert sum(rows) == 10_000


def test_fitting_does_not_hold_the_features_of_all_texts():
    texts = _texts(1500, 1000)
    labels = np.arange(1500) % 2.0
    assert _peak_mb(lambda: toxicity.fit(texts, labels)) < 150
