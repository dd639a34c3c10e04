"""Whitening of vectors from exact integer statistics.

Entries become integers of 1/1024. The sums of all products of two
dimensions are counted on bits: a block of rows is shifted to start at zero,
each bit of a dimension is packed across the rows into 64-bit words, and a
product sum is the weighted number of bits that two such planes share. So
the covariance is exact however many rows there are, and the same in
whatever order tasks finish. It is centred as integers, before it is rounded
once to doubles and decomposed.

A constant dimension of ones is counted along: its products with the others
are the number of rows and the sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import stored

STEPS, SHIFT = 1024, 100_000
# Larger entries count as not finite.
LARGEST = 2.0 ** 30
# Entries of one block of rows; bounds a task's memory.
BLOCK_ENTRIES = 1 << 20


def integer_blocks(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, x)``: the places and the integer entries of usable vectors.

    Vectors of one length come together. A vector that is NULL or holds a
    NULL or an entry that isn't finite is left out.
    """
    sizes = np.asarray(column.value_lengths().fill_null(0))
    values = column.flatten().cast(pa.float64())
    entries = values.fill_null(np.nan).to_numpy(zero_copy_only=False)
    first = np.cumsum(sizes) - sizes
    good = column.is_valid().to_numpy(zero_copy_only=False)
    good[np.repeat(np.arange(len(sizes)), sizes)[~(np.abs(entries) < LARGEST)]] = False
    for size in np.unique(sizes[good & (sizes > 0)]):
        rows = np.flatnonzero(good & (sizes == size))
        step = max(1, BLOCK_ENTRIES // int(size))
        for at in range(0, len(rows), step):
            part = rows[at: at + step]
            block = entries[first[part][:, None] + np.arange(size)]
            yield part, np.floor(STEPS * block).astype(np.int64) + SHIFT


def bit_scatter(x: np.ndarray) -> np.ndarray:
    """The sums of products of every two columns, as Python integers."""
    n, dims = x.shape
    low = x.min(axis=0)
    rest = x - low
    bits = max(1, int(rest.max()).bit_length())
    planes = np.zeros((dims, bits, -(-n // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits(((rest >> b) & 1).astype(np.uint8), axis=0)
        planes[:, b, : packed.shape[0]] = packed.T
    words = planes.view(np.uint64)
    # Small weights stay in machine words, others become Python integers.
    exact = np.int64 if 2 * bits + n.bit_length() < 62 else object
    weight = np.array([1 << b for b in range(bits)], exact)
    out = np.zeros((dims, dims), object)
    for i in range(dims):
        for b in range(bits):
            shared = np.bitwise_count(words[i:] & words[i, b]).sum(axis=2, dtype=np.int64)
            out[i, i:] += (shared.astype(exact) @ weight * weight[b]).astype(object)
    out = np.triu(out) + np.triu(out, 1).T
    sums, low = rest.sum(axis=0).astype(object), low.astype(object)
    return out + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def scatter(vectors: DataFrame) -> DataFrame:
    """``(dims, a, b, total)``: product sums of the dimensions ``a <= b``.

    ``vectors`` has a single column of arrays. Dimension 0 is the constant.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in integer_blocks(batch.column(0)):
                dims = x.shape[1]
                totals[dims] = totals.get(dims, 0) + bit_scatter(np.insert(x, 0, 1, axis=1))
        for dims, total in totals.items():
            a, b = np.triu_indices(dims + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), dims), pa.int32()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                 pa.array([Decimal(v) for v in total[a, b]], pa.decimal128(38, 0))], ["dims", "a", "b", "total"])

    return vectors.mapInArrow(run, "dims int, a int, b int, total decimal(38,0)") \
        .groupBy("dims", "a", "b").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


def principal_axes(total: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(axes, variances, explained)`` by falling variance, from a scatter matrix.

    Directions without variance are left out.
    """
    n = total[0, 0]
    centred = n * total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    covariance = (centred / (n * n)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > 1e-12 * max(variances.max(), 0)]
    return axes[:, order], variances[order], variances[order] / np.trace(covariance)


def _distances(x: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, list[Decimal]]:
    """``n * x - sums`` and the exact sum of its squares for each row."""
    largest = n * int(np.abs(x).max()) + max(map(abs, sums))
    exact = np.int64 if largest < 1 << 62 else object
    apart = x.astype(exact) * n - sums.astype(exact)
    if int(np.abs(apart).max()) ** 2 * x.shape[1] >= 1 << 63:
        apart = apart.astype(object)
    return apart, [Decimal(int(v)) for v in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 8) -> DataFrame:
    """Project vectors on their principal axes, each scaled to variance 1.

    Returns ``(id, n, deviation, whitened, explained, identity_error)`` for
    every usable vector. ``whitened`` and ``explained`` are arrays with one
    entry per component, at most ``components``; ``deviation`` is the exact
    sum of the squares of ``n * x - sum(x)`` over the dimensions, for the
    integer entries x. ``identity_error`` is the largest difference between
    the covariance of ``whitened`` and the identity.

    All rows count for the statistics, repeated ones as often as they occur.
    Vectors that are NULL or empty, or hold a NULL or an entry that isn't
    finite, are left out; so are vectors of another length than most (of the
    longest, if several lengths are equally frequent). Without usable
    vectors, or where all are the same, there are no components.
    """
    spark = vectors.sparkSession
    wanted = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = wanted.schema["id"].dataType.simpleString()
    totals = stored(scatter(wanted.select("vector")), "scatter")
    most = totals.where("a = 0 AND b = 0").orderBy(F.desc("total"), F.desc("dims")).first()
    dims = most["dims"] if most else 0
    total = np.zeros((dims + 1, dims + 1), object)
    # One number per pair of dimensions, whatever the number of rows.
    for row in totals.where(F.col("dims") == dims).collect() if most else []:
        total[row["a"], row["b"]] = total[row["b"], row["a"]] = int(row["total"])
    n = int(total[0, 0])
    axes, variances, explained = principal_axes(total, components) if n else (np.zeros((0, 0)), [], [])
    model = spark.sparkContext.broadcast((n, total[0, 1:], axes / np.sqrt(variances)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, scaled = model.value
        for batch in batches:
            for rows, x in integer_blocks(batch.column(1)):
                if x.shape[1] != len(sums):
                    continue
                apart, squares = _distances(x, count, sums)
                made = (apart / count).astype(float) @ scaled
                ends = np.arange(len(rows) + 1, dtype=np.int32) * made.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(squares, pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel()))], ["id", "deviation", "whitened"])

    made = stored(wanted.mapInArrow(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>"), "whitened")
    pairs = [(a, b) for a in range(len(variances)) for b in range(a, len(variances))]
    found = made.agg(*(F.covar_pop(F.get("whitened", F.lit(a)), F.get("whitened", F.lit(b))) for a, b in pairs)).first() \
        if pairs else []
    error = max((abs(value - (a == b)) for value, (a, b) in zip(found, pairs)), default=0.0)
    return made.select(
        "id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*(F.lit(float(v)) for v in explained)).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"))
