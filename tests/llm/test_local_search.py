"""The local search of best-fit packing: fewer bins, no lost pieces, quick on equal ones."""

import time

import numpy as np
import pytest

from chorus.llm.packing import best_fit, improve


def _packed(lengths, capacity=2048):
    first = best_fit(lengths, capacity)
    bins = improve(first, lengths, capacity)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in b) <= capacity for b in bins)
    return len(first), len(bins), -(-sum(lengths) // capacity)


@pytest.mark.parametrize("low,high", [(300, 900), (450, 800)])
def test_pieces_of_middle_length_need_fewer_bins(low, high):
    before, after, least = _packed(np.random.default_rng(1).integers(low, high, 3000).tolist())
    # At least a third of what best fit wastes is saved.
    assert before - after >= (before - least) / 3


@pytest.mark.parametrize("length", [1, 13, 700, 2048])
def test_many_equal_pieces_take_seconds(length):
    begun = time.perf_counter()
    _, bins, _ = _packed([length] * 60_000)
    assert bins == -(-60_000 // (2048 // length))
    assert time.perf_counter() - begun < 30


def test_small_cases():
    assert _packed([], 10)[1] == 0
    assert _packed([6, 5, 5, 4, 4, 3, 3], 10)[1] == 3
    assert _packed([10, 1], 10)[1] == 2
