"""Vectors that point almost the same way, found by spherical-cap filters.

Filter directions form a product code: the space is rotated at random and
cut into blocks, and in each block a direction is plus or minus one axis.
There are billions of such directions, yet those nearest to a vector are
listed quickly, block by block, giving up on a partial sum that can't reach
the cap any more. Two vectors at a small angle lie in a common cap; they
meet in a join on caps and are then compared exactly.

A cap shared by many vectors is cut into blocks of rows, and the blocks are
compared two by two, each pair in one piece of work of bounded size. It
gives counts and groups, not pairs. A pair that shares several caps counts
in the smallest one only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.words import mix
from chorus.operators.components import connected_components
from chorus.session import stored

BLOCK_DIMENSIONS = 8
# A vector lies in the caps of all directions whose product with it comes
# within this share of the best one's, for each of some rotations. On random
# vectors of 64 dimensions, 99% of pairs at a cosine of 0.95 share a cap, and
# each vector has about 60.
CAP_DEPTH = 0.02
ROTATIONS = 5
# Rows of one cap that are compared with each other at once.
BLOCK_ROWS = 512


@lru_cache(maxsize=16)
def _rotation(size: int, seed: int) -> np.ndarray:
    wide = -(-size // BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS
    q, r = np.linalg.qr(np.random.default_rng(seed * 100_003 + size).normal(size=(wide, wide)))
    return (q * np.sign(np.diag(r)))[:size]


def caps(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, cap)`` for all caps that unit vectors (rows) lie in."""
    rows, keys = [], []
    for turn in range(ROTATIONS):
        turned = (vectors @ _rotation(vectors.shape[1], turn)).reshape(len(vectors), -1, BLOCK_DIMENSIONS)
        scores = np.concatenate([turned, -turned], axis=2)
        best = scores.max(axis=2)
        least = best.sum(axis=1) * (1 - CAP_DEPTH)
        rest = best[:, ::-1].cumsum(axis=1)[:, ::-1]
        row, total = np.arange(len(vectors)), np.zeros(len(vectors))
        key = np.full(len(vectors), vectors.shape[1] * ROTATIONS + turn, np.uint64)
        for block in range(scores.shape[1]):
            ahead = rest[:, block + 1] if block + 1 < scores.shape[1] else np.zeros(len(vectors))
            sums = total[:, None] + scores[row, block]
            at, choice = np.nonzero(sums + ahead[row, None] >= least[row, None] - 1e-12)
            row, total = row[at], sums[at, choice]
            key = mix(key[at] + choice.astype(np.uint64) + np.uint64(1))
        rows.append(row)
        keys.append(key)
    return np.concatenate(rows), np.concatenate(keys)


def _units(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Unit vectors of the usable rows, and those rows' indices."""
    at, units = [], []
    for i, values in enumerate(column.to_pylist()):
        if values and None not in values:
            vector = np.array(values, np.float64)
            norm = np.linalg.norm(vector)
            if np.isfinite(norm) and norm > 0:
                at.append(i)
                units.append(vector / norm)
    return np.array(at, np.int64), units


def _content(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import blake2b

    for batch in batches:
        digests: list[bytes | None] = [None] * batch.num_rows
        for i, unit in zip(*_units(batch.column(1))):
            digests[i] = blake2b((unit + 0.0).tobytes(), digest_size=16).digest()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], ["id", "content"])


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            at, units = _units(part.column(2))
            found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(at)
            for size in {len(u) for u in units}:
                same = [k for k, u in enumerate(units) if len(u) == size]
                rows, keys = caps(np.array([units[k] for k in same]))
                order = np.lexsort((keys, rows))
                edges = np.searchsorted(rows[order], np.arange(len(same) + 1))
                for n, k in enumerate(same):
                    found[k] = np.unique(keys[order[edges[n]:edges[n + 1]]].view(np.int64))
            kept = part.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array(units, pa.list_(pa.float64())),
                 pa.array(found, pa.list_(pa.int64()))], ["id", "size", "unit", "caps"])


def _compare(cap: int, rows: pa.Table, cosine: float) -> pa.RecordBatch:
    """Links between the two blocks of one piece of work."""
    ids, size = rows["id"].to_numpy(), rows["size"].to_numpy()
    units = np.array(rows["unit"].to_pylist())
    left = rows["block"].to_numpy() == rows["low"].to_numpy()
    right = rows["block"].to_numpy() == rows["high"].to_numpy()
    linked = units[left] @ units[right].T >= cosine
    if np.array_equal(left, right):
        np.fill_diagonal(linked, False)
    # Pairs that share a smaller cap are counted there.
    lists = [np.array([c for c in shared if c < cap], np.int64) for shared in rows["shared"].to_pylist()]
    names, column = np.unique(np.concatenate(lists), return_inverse=True)
    has = np.zeros((len(ids), len(names)), np.float32)
    has[np.repeat(np.arange(len(ids)), [len(x) for x in lists]), column] = 1
    counted = linked & (has[left] @ has[right].T == 0)
    links = np.zeros(len(ids), np.int64)
    links[left] += counted @ size[right]
    if not np.array_equal(left, right):
        links[right] += size[left] @ counted
    group = ids.copy()
    while True:
        before = group.copy()
        for one, other, pairs in ((left, right, linked), (right, left, linked.T)):
            near = np.where(pairs, group[other], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            group[one] = np.minimum(group[one], near)
        if np.array_equal(before, group):
            break
    some = (links > 0) | (group != ids)
    return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (ids, links, group)], ["id", "links", "group"])


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every vector.

    Vectors with a cosine of at least ``cosine`` are linked; a component is
    named by its smallest id, which is the one to keep. Vectors that are
    NULL, empty or zero, hold a NULL or non-finite value, or differ in
    length are not linked. Equal directions count as one vector with a
    weight while links are sought.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    content = stored(rows.mapInArrow(_content, "id bigint, content binary"), "vectors")
    same = content.where("content IS NOT NULL").groupBy("content").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
    members = content.join(same, "content", "left").select("id", F.coalesce("first", "id").alias("first"), "size")
    firsts = same.select(F.col("first").alias("id"), "size").join(rows, "id")
    listed = stored(firsts.mapInArrow(
        _listed, "id bigint, size bigint, unit array<double>, caps array<bigint>"), "caps")

    entries = listed.select("id", F.explode("caps").alias("cap"))
    crowded = entries.groupBy("cap").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = entries.join(crowded, "cap").groupBy("id").agg(
        F.array_sort(F.collect_list("cap")).alias("shared"),
        F.collect_list(F.struct("cap", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))).alias("each"))
    block = F.pmod(F.xxhash64("id"), F.col("place.blocks")).cast("int")
    work = listed.drop("caps").join(shared, "id") \
        .select("id", "size", "unit", "shared", F.explode("each").alias("place")) \
        .select("id", "size", "unit", "shared", "place.cap", block.alias("block"),
                F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)).alias("other")) \
        .select(F.xxhash64("cap", F.least("block", "other"), F.greatest("block", "other")).alias("work"), "cap",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "id", "size", "unit", "shared")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            marks = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1), len(marks)]
            for a, b in zip(edges, edges[1:]):
                if held and a < b and held[-1].column(0)[0].as_py() != marks[a]:
                    yield _compare(held[0].column(1)[0].as_py(), pa.Table.from_batches(held), cosine)
                    held = []
                if a < b:
                    held.append(batch.slice(a, b - a))
        if held:
            yield _compare(held[0].column(1)[0].as_py(), pa.Table.from_batches(held), cosine)

    found = stored(work.repartition("work").sortWithinPartitions("work").mapInArrow(
        run, "id bigint, links bigint, group bigint"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "group").distinct())
    known = links.join(groups.withColumnRenamed("vertex", "id"), "id", "full").withColumnRenamed("id", "first")
    component = F.coalesce("component", "first")
    return members.join(known, "first", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.coalesce("size", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
