"""Packing documents into training sequences of a fixed length.

Texts are tokenised once; only the sizes of their pieces travel. Pieces are
dealt into groups of bounded size, and each group is packed in one task:
best fit, longest first, then a local search over the bins that are not
full. Beginning with the emptiest, a bin moves its pieces into others, or
exchanges one for one, two for one or one for two, whenever that fills the
other bin further. The sum of squared fills grows with every step, until
bins fall empty and no step is left. A group leaves at most about one sequence part full, which
is why groups are large.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Pieces packed together at most, about; more make more groups.
GROUP_PIECES = 60_000
MAX_CACHED = 1_000_000
# How byte-level BPE tokenizers split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACES_MEET = re.compile(r" \s|\s ")
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    Reads the file of a byte-level BPE tokenizer; ids are those that the
    ``tokenizers`` library gives without adding special tokens. The split
    never joins what a single space separates, so a text is the sum of its
    words, each with its leading space. Words recur; each is encoded once
    and remembered.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # In such files printable bytes stand for themselves and the others,
        # in order, for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.first: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def _learn(self, known: dict[str, bytes], words: set[str], before: str) -> None:
        for word in words:
            ids = self.encoding.encode(before + word, allowed_special="all") \
                if any(s in word for s in self.special) else self.encoding.encode_ordinary(before + word)
            known[word] = array("I", ids).tobytes()

    def __call__(self, text: str) -> bytes:
        first, *rest = [text] if _SPACES_MEET.search(text) else text.split(" ")
        if len(self.first) + len(self.spaced) > MAX_CACHED:
            self.first.clear()
            self.spaced.clear()
        self._learn(self.first, {first}.difference(self.first), "")
        self._learn(self.spaced, set(rest).difference(self.spaced), " ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))


def encoder(path: str) -> Encoder:
    """The encoder of this Python worker for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut ``(id, text)`` rows into ``(id, piece, start, length, ids_crc32)``.

    A document is its token ids and an end mark. Only a longer one than a
    sequence is cut, so that all pieces but the first are whole sequences.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                ids = part.column(0).to_pylist()
                for doc, text in zip(ids, part.column(1).to_pylist()):
                    raw = encode(text or "") + end
                    n = len(raw) // 4
                    stops = range((n - 1) % length + 1, n + 1, length)
                    for k, stop in enumerate(stops):
                        start = stop - length if k else 0
                        rows.append((doc, k, start, stop - start, zlib.crc32(raw[4 * start: 4 * stop])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(run, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices, longest pieces first, each into the fullest bin it fits."""
    bins, by_free, free_sizes = [], [[] for _ in range(capacity + 1)], 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = free_sizes >> lengths[i]
        if fitting:
            free = lengths[i] + (fitting & -fitting).bit_length() - 1
            at = by_free[free].pop()
            if not by_free[free]:
                free_sizes ^= 1 << free
            bins[at].append(i)
        else:
            free, at = capacity, len(bins)
            bins.append([i])
        free -= lengths[i]
        if not by_free[free]:
            free_sizes |= 1 << free
        by_free[free].append(at)
    return bins


class _Offers:
    """What underfull bins would take, by the length that fills them.

    A bin with room ``r`` is filled by a piece of ``r``, or by one of ``r + t``
    in exchange for pieces of ``t``. Bins are found by that length and their
    room, so no two bins have to be compared.
    """

    def __init__(self, capacity: int):
        self.lengths = 0
        self.rooms = [0] * (capacity + 1)
        self.bins: dict[tuple[int, int], dict[int, tuple[int, ...]]] = {}

    def change(self, number: int, room: int, taken: Iterable[tuple[int, ...]], add: bool) -> None:
        """Add or withdraw what a bin offers for the pieces ``taken`` from it."""
        for pieces in taken:
            length = room + sum(pieces)
            held = self.bins.setdefault((length, room), {})
            if add:
                held[number] = pieces
                self.rooms[length] |= 1 << room
                self.lengths |= 1 << length
            else:
                held.pop(number, None)
                if not held:
                    self.rooms[length] &= ~(1 << room)
                    if not self.rooms[length]:
                        self.lengths &= ~(1 << length)

    def best(self, size: int, most_left: int) -> tuple[int, int, int] | None:
        """``(left, -gain, length)`` of the offer that ``size`` fills best, if it leaves less room than ``most_left``."""
        later = self.lengths >> size
        while later:
            left = (later & -later).bit_length() - 1
            if left >= most_left:
                return None
            room = self.rooms[size + left].bit_length() - 1
            # A bin that had no more room than is left would gain nothing.
            if room > left:
                return left, left - room, size + left
            later &= later - 1
        return None


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by exchanges that increase the sum of squared fills.

    Each underfull bin in turn, the emptiest first, gives one or two pieces to
    another for none, one or two (three or less change places), such that the
    other is filled as far as possible. That goes on until a pass over all
    bins changes nothing, or no fewer bins can hold the pieces. Pieces of one
    length are the same here, so many equal ones cost no more than a few.
    """
    least = -(-sum(lengths) // capacity)
    held = [Counter(lengths[i] for i in b) for b in bins]
    fill = [sum(lengths[i] for i in b) for b in bins]
    few, pairs = _Offers(capacity), _Offers(capacity)

    def offer(k: int, add: bool) -> None:
        if 0 < fill[k] < capacity:
            few.change(k, capacity - fill[k], [(), *((n,) for n in held[k])], add)
            pairs.change(k, capacity - fill[k], _pairs(held[k]), add)

    for k in range(len(bins)):
        offer(k, True)
    left, changed = len(bins), True
    while changed and left > least:
        changed = False
        for donor in sorted((k for k in range(len(bins)) if 0 < fill[k] < capacity), key=fill.__getitem__):
            if not 0 < fill[donor] < capacity:
                continue
            offer(donor, False)
            while fill[donor]:
                # Squared fills only grow if the other bin ends up fuller than this one is.
                most = capacity - fill[donor]
                options = [(found, given, offers) for given, tables in (
                    *(((n,), (few, pairs)) for n in held[donor]), *((p, (few,)) for p in _pairs(held[donor])))
                    for offers in tables if (found := offers.best(sum(given), most))]
                if not options:
                    break
                (_, _, length), given, offers = min(options, key=lambda o: o[0])
                room = offers.rooms[length].bit_length() - 1
                other, taken = next(iter(offers.bins[length, room].items()))
                offer(other, False)
                held[donor] = held[donor] - Counter(given) + Counter(taken)
                held[other] = held[other] - Counter(taken) + Counter(given)
                moved = sum(given) - sum(taken)
                fill[donor], fill[other] = fill[donor] - moved, fill[other] + moved
                offer(other, True)
                changed = True
            offer(donor, True)
            left -= not fill[donor]
            if left <= least:
                break
    places = defaultdict(list)
    for b in bins:
        for i in b:
            places[lengths[i]].append(i)
    return [[places[n].pop() for n in b.elements()] for b in held if b]


def _pairs(held: Counter) -> list[tuple[int, int]]:
    """The different pairs of lengths in a bin."""
    return [*combinations(held, 2), *((n, n) for n, times in held.items() if times > 1)]


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns ``(id, piece, start, length, ids_crc32, sequence_id, offset)``.
    A NULL text is an empty document, of one end mark. ``tokenizer`` is the
    path of a tokenizer file that every executor can read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    cut = stored(pieces(texts, tokenizer, length), "pieces")
    groups = max(1, round(cut.count() / GROUP_PIECES))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        group = None
        for batch in batches:
            marks = batch.column(0).to_numpy()
            for at, stop in _runs(marks):
                if held and marks[at] != group:
                    yield _placed(held, group, length)
                    held = []
                group = marks[at]
                held.append(batch.slice(at, stop - at))
        if held:
            yield _placed(held, group, length)

    dealt = cut.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), "*")
    return dealt.repartition(groups, "group").sortWithinPartitions("group", "id", "piece").mapInArrow(
        run, "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def _runs(marks: np.ndarray) -> Iterable[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(np.diff(marks)) + 1), len(marks)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if a < b]


def _placed(held: list[pa.RecordBatch], group: int, capacity: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    lengths = rows.column(4).to_pylist()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
        at = 0
        for i in members:
            sequence[i], offset[i] = (int(group) << 32) + number, at
            at += lengths[i]
    return pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(sequence), pa.array(offset)],
                                      [*rows.schema.names[1:], "sequence_id", "offset"])
