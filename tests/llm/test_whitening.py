"""Whitening compared with plain integer and double arithmetic."""

from math import floor, inf, nan

import numpy as np
import pytest

from chorus.llm.whitening import bit_scatter, whiten

VECTORS = "vec_id bigint, embedding array<float>, n string, whitened int"


def test_bit_scatter_is_exact():
    rng = np.random.default_rng(0)
    for x in (rng.integers(-5, 9, (130, 4)), rng.integers(-(1 << 40), 1 << 40, (70, 3)), np.full((3, 2), 7)):
        plain = x.astype(object)
        assert (bit_scatter(x) == plain.T @ plain).all()


def test_equals_plain_arithmetic(spark):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(300, 5)) * [1, 2, 3, 4, 5] + 3).astype(np.float32).tolist()
    rows += [rows[0], rows[0], [0.0] * 5]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [nan] * 5, [inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], [1e38] * 5]
    data = [(i, v, "x", 1) for i, v in enumerate([*rows, *odd])]
    found = whiten(spark.createDataFrame(data, VECTORS).repartition(3), components=3).collect()
    assert sorted(r.id for r in found) == list(range(len(rows)))

    x = np.array([[floor(1024 * float(c)) + 100_000 for c in v] for v in rows], object)
    n, sums = len(rows), x.sum(axis=0)
    centred = ((n * x - sums) / n).astype(float)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    for r in found:
        assert r.n == n and int(r.deviation) == ((n * x[r.id] - sums) ** 2).sum()
        want = centred[r.id] @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
        assert np.allclose(np.abs(r.whitened), np.abs(want), atol=1e-9)
        assert np.allclose(r.explained, variances[::-1][:3] / variances.sum(), rtol=1e-9)
        assert r.identity_error < 1e-9
    # One sign per component for all rows.
    made = np.array([r.whitened for r in sorted(found, key=lambda r: r.id)])
    assert np.allclose(made.T @ made / n, np.eye(3), atol=1e-9)


def test_large_entries_stay_exact(spark):
    rows = [(0, [5e8, 1.0]), (1, [-5e8, 2.0]), (2, [3.0, 4.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    x = [[floor(1024 * c) + 100_000 for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    assert {r.id: int(r.deviation) for r in found} == {
        i: sum((3 * c - s) ** 2 for c, s in zip(x[i], sums)) for i in range(3)}


@pytest.mark.parametrize("rows,count", [([], 0), ([(1, None, "", 1)], 0), ([(1, [], "", 1)], 0), ([(1, [1.0, 2.0], "", 1)] * 3, 3)])
def test_without_variance_there_are_no_components(spark, rows, count):
    found = whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == count and all(r.whitened == [] and r.deviation == 0 for r in found)
