"""Near-duplicate documents by one-permutation minwise hashing.

Every document becomes a set of word shingles. One hash of each shingle
gives all the minima: its top bits choose a bin, and each bin keeps its
smallest value. Empty bins copy a filled one, chosen by a fixed random order
per bin that both documents of a pair share (optimal densification), so two
sketches agree in a bin with a probability equal to the sets' similarity.
Bins are banded; documents that agree in a whole band share a bucket.

Inside a bucket every document is compared with one hub only, so the number
of candidates grows with the documents and not with the squares of the
buckets. Where a bucket still holds several groups afterwards, other
members become its hubs, until few comparisons find a link. The members of
buckets that hold several groups even then are compared by an exact join:
two sets can only be similar enough if they share one of their rarest
shingles. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm import words
from chorus.operators.components import connected_components
from chorus.operators.lookup import maybe_broadcast
from chorus.session import stored

BINS, ROWS_PER_BAND = 256, 8
# Hubs of a bucket that the first one left in several groups.
HUBS = 8
# Shingles are counted by this many of their top bits to tell rare from common.
COUNT_BITS = 20
# Texts that a task handles at once: workers keep the memory they ever needed.
TEXTS = 512
# Members of a group that are listed together, about.
LISTED = 1000
# Row i: the order in which bin i looks for a filled bin to copy.
_DONORS = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)], np.uint8)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
_WEIGHTS = words.mix(np.arange(1, ROWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
_BANDS = words.mix(np.arange(1001, 1001 + BINS // ROWS_PER_BAND, dtype=np.uint64))


def _size_classes() -> np.ndarray:
    """The smallest set size of each class; sizes in one differ by 4% at most."""
    least = [0, 1]
    while least[-1] < 1 << 40:
        least.append(max(least[-1] + 1, least[-1] * 104 // 100))
    return np.array(least)


_CLASSES = _size_classes()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of a non-empty sorted shingle set."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(at, append=len(shingles)) > 0
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    if len(empty):
        source[empty] = _DONORS[empty, np.argmax(filled[_DONORS[empty]], axis=1)]
    minima = shingles[at[source]].reshape(-1, ROWS_PER_BAND)
    return words.mix((words.mix(minima) * _WEIGHTS).sum(axis=1) + _BANDS)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def _per_text(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    for _, block in words.blocks(batch.column(1).to_pylist(), lower=True):
        hashes = block.hashes()
        for i in range(len(block.first) - 1):
            yield words.shingle_set(hashes[block.slice(i)], shingle_words)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.view(np.int64)))


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, n_shingles, content, bands)`` of ``(id, text)`` rows.

    ``content`` is a 128-bit digest of the set and ``bands`` its bucket
    keys; both are NULL for a text without words.
    """
    from hashlib import blake2b

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, digests, keys = [], [], []
            for found in _per_text(batch, shingle_words):
                sizes.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                keys.append(band_keys(found) if len(found) else np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys)],
                ["id", "n_shingles", "content", "bands"])

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, content binary, bands array<bigint>")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, shingles)``: the full sets of ``(id, text)`` rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(list(_per_text(batch, shingle_words)))], ["id", "shingles"])

    return docs.mapInArrow(run, "id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    shared, total = F.size(F.array_intersect("sa", "sb")), F.size("sa") + F.size("sb")
    return both.where(100 * shared >= percent * (total - shared)).select("a", "b")


def _shared_at_least(a, b, percent: int):
    """How many shingles similar sets of sizes ``a`` and ``b`` share, rounded up."""
    return (percent * (a + b) + 99 + percent) // (100 + percent)


def rare_keys(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, place, side)``: similar sets have a key in common, that of their rarest shared shingle.

    Shingles are ordered by ``counts`` of their top bits. If two sets share
    ``s`` of their shingles, the first shared one is among all but the last
    ``s - 1`` of each. How many they must share depends on both sizes, so
    there are keys for each class of sizes that the other set can have.
    ``side`` is -1 where that class is above the set's own, 1 where it is
    below, and else 0; only opposite sides can match.
    """
    often = counts[shingles >> np.uint64(64 - COUNT_BITS)]
    order = np.lexsort((shingles, often))
    n = len(shingles)
    low, high = -(-percent * n // 100), 100 * n // percent
    own, first, last = np.searchsorted(_CLASSES, [n, low, high], "right") - 1
    other = np.arange(first, last + 1)
    wanted = n - _shared_at_least(n, np.maximum(_CLASSES[other], low), percent) + 1
    place = np.arange(wanted.sum()) - np.repeat(np.cumsum(wanted) - wanted, wanted)
    pair = np.repeat(np.minimum(own, other) * len(_CLASSES) + np.maximum(own, other), wanted)
    # What occurs once is in no other set.
    again = often[order[place]] > 1
    place, pair, side = place[again], pair[again], np.repeat(np.sign(own - other), wanted)[again]
    return words.mix(shingles[order[place]] + words.mix(pair.astype(np.uint64))), place, side


def _similar_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of different groups that can be similar enough.

    ``sets`` has the columns ``id``, ``group`` and ``shingles``.
    """
    top = F.shiftrightunsigned("shingle", 64 - COUNT_BITS).alias("top")
    found = sets.select(F.explode("shingles").alias("shingle")).groupBy(top).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["top"].to_numpy()] = found["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [row.values.to_numpy().view(np.uint64) for row in part.column(2)]
                made = [rare_keys(row, shared.value, percent) for row in rows]
                sizes = [len(key) for key, _, _ in made]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([key for key, _, _ in made]).view(np.int64)),
                     *(pa.array(np.repeat(part.column(c).to_numpy(), sizes)) for c in (0, 1, 3)),
                     pa.array(np.repeat([len(row) for row in rows], sizes)),
                     *(pa.array(np.concatenate([m[c] for m in made])) for c in (1, 2))],
                    ["key", "id", "group", "part", "n", "place", "side"])

    # Members of one group meet as lists, so they aren't paired with each other. Large groups have several lists.
    large = sets.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > LISTED)
    part = F.pmod(F.xxhash64("id"), F.ceil(F.coalesce("size", F.lit(1)) / LISTED)).alias("part")
    keys = sets.join(maybe_broadcast(large), "group", "left").select("id", "group", "shingles", part).mapInArrow(
        run, "key bigint, id bigint, group bigint, part bigint, n bigint, place bigint, side bigint")
    lists = keys.groupBy("key", "side", "group", "part").agg(F.collect_list(F.struct("id", "n", "place")).alias("members"))
    named = F.struct("group", "part")
    low = lists.where("side <= 0").select("key", "side", named.alias("low"), F.col("members").alias("x"))
    high = lists.where("side >= 0").select("key", named.alias("high"), F.col("members").alias("y"))
    met = low.join(high, "key").where("low.group < high.group OR (side < 0 AND low.group > high.group)")
    # Two similar lists meet at many keys. The longer one stays a list until all its meetings with a document are known.
    short = F.size("x") <= F.size("y")
    singles = met.select(
        F.explode(F.when(short, F.col("x")).otherwise(F.col("y"))).alias("one"), F.when(short, F.col("y")).otherwise(F.col("x")).alias("others"),
        F.when(short, F.col("high")).otherwise(F.col("low")).alias("list"))

    def near(other: Column) -> Column:
        # At most what follows the first shared shingle in both sets is shared too.
        left = F.least(F.col("one.n") - F.col("one.place"), other["n"] - other["place"])
        return (100 + percent) * left >= percent * (F.col("one.n") + other["n"])

    ids = F.array_sort(F.transform(F.filter("others", near), lambda other: other["id"]))
    partners = singles.select(F.col("one.id").alias("id"), "list", ids.alias("ids")).where("size(ids) > 0") \
        .groupBy("id", "list").agg(F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))
    return partners.select("id", F.explode("ids").alias("other")).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _grouped(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, group)``: the component of each id, named by its smallest one."""
    return ids.join(connected_components(links).withColumnRenamed("vertex", "id"), "id", "left") \
        .select("id", F.coalesce("component", "id").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every document.

    Documents whose shingle sets have a similarity of at least ``percent``
    hundredths are linked; a component is named by its smallest id, and that
    document is the one to keep. Letters A-Z count as lower case. A text that
    is NULL or has no words is linked with nothing and kept. ``id_col`` must
    be unique. Documents with equal sets count as one while candidates are
    sought, however many they are.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketch = stored(sketches(texts, shingle_words), "sketches")
    same = sketch.where("n_shingles > 0").groupBy("content").agg(F.min("id").alias("first"))
    members = stored(sketch.join(same, "content", "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"),
        F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")), "members")

    entries = members.where("bands IS NOT NULL").select(
        "id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .where("low < high").select("bucket")
    crowded = stored(entries.join(shared, "bucket"), "buckets")

    wanted = crowded.select("id").distinct()
    # A merge join moves each text once, whatever the number of documents.
    sets = stored(shingle_sets(texts.join(wanted.hint("merge"), "id", "left_semi"), shingle_words), "shingle-sets")

    links = tried = None
    groups = wanted.withColumn("group", F.col("id"))
    turn = 0
    while True:
        grouped = crowded.join(groups, "id")
        # The first hub is the smallest id, the same in all buckets of a group.
        orders = [F.col("id")] if turn == 0 else [F.xxhash64("id", F.lit(HUBS * turn + i)) for i in range(HUBS)]
        hubs = grouped.groupBy("bucket").agg(
            F.array(*[F.min(F.struct(o.alias("order"), "id", "n", "group")) for o in orders]).alias("hubs"),
            F.min("group").alias("low"), F.max("group").alias("high")).where("low < high") \
            .select("bucket", F.explode("hubs").alias("hub"))
        pairs = grouped.join(hubs, "bucket").where(
            (F.col("group") != F.col("hub.group"))
            & (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n"))
        ).select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "candidates")
        found = stored(_confirmed(pairs, sets, percent), "links")
        links = found if links is None else links.unionByName(found)
        tried = pairs if tried is None else tried.unionByName(pairs)
        # Hubs serve to merge large groups; where few comparisons link
        # anything, the exact join below finds the rest with less work.
        if 10 * found.count() <= pairs.count():
            break
        groups = stored(_merged(groups, found), "groups")
        turn += 1

    groups = stored(_grouped(wanted, links), "groups")
    # The first hub has met all others, so two members are always compared.
    several = crowded.join(groups, "id").groupBy("bucket").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("size")) \
        .where("low < high AND size > 2").select("bucket")
    rest = stored(crowded.join(several, "bucket").select("id").distinct().join(groups, "id"), "ungrouped")
    if not rest.isEmpty():
        pairs = _similar_candidates(sets.join(rest, "id"), percent).join(tried, ["a", "b"], "left_anti")
        found = stored(_confirmed(stored(pairs, "candidates"), sets, percent), "links")
        if not found.isEmpty():
            groups = _grouped(wanted, links.unionByName(found))

    return members.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "id", "n_shingles", F.coalesce("group", "first").alias("component_id"),
        (F.col("id") == F.coalesce("group", "first")).alias("kept"))


def _merged(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Join the groups of linked documents, each to the smallest it meets.

    Groups only spare comparisons inside them, so one step is enough here;
    the components are made once, from all links.
    """
    of = [groups.select(F.col("id").alias(end), F.col("group").alias(f"of_{end}")) for end in ("a", "b")]
    moves = found.join(of[0], "a").join(of[1], "b").where("of_a != of_b") \
        .groupBy(F.greatest("of_a", "of_b").alias("group")).agg(F.min(F.least("of_a", "of_b")).alias("to"))
    return groups.join(moves, "group", "left").select("id", F.coalesce("to", "group").alias("group"))
