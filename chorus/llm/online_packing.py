"""Packing documents into short windows while they stream by.

A task keeps its partly filled windows by fill level, and an array of how
many there are at each. The next document goes where the sum of the squares
of these numbers grows least: that keeps many different levels open, so that
later documents find windows they fill exactly. No document waits and none
moves between tasks.

Windows that are full leave at once. Those still open at the end are joined:
their contents are laid end to end and cut into full windows, and what is
left over into windows whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.packing import END_OF_DOCUMENT, encoder

WINDOW_TOKENS = 1024
# A task joins its open windows when there are more; bounds its memory.
MAX_OPEN = 4096

SCHEMA = "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]

# A piece: its document, where it starts there, its ids, its document's ids.
Piece = tuple[int, int, bytes, int]


class LevelPacker:
    """Places pieces in windows of ``capacity`` tokens; hands out closed windows."""

    def __init__(self, capacity: int, max_open: int = MAX_OPEN):
        self.capacity, self.max_open = capacity, max_open
        self.count = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def level_for(self, size: int) -> int:
        """The fill level to put ``size`` tokens on; 0 opens a window."""
        levels = self.count[: self.capacity - size + 1]
        change = 2 * (self.count[size:] - levels) + 2
        # A new window leaves no level, and a full one joins none.
        change[[0, -1]] -= 1
        change[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        # Of equal choices, the fullest window.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece that is shorter than a window."""
        size = len(piece[2]) // 4
        level = self.level_for(size)
        window = [*(self.open[level].pop() if level else []), piece]
        if level:
            self.count[level] -= 1
        if level + size == self.capacity:
            yield window
        else:
            self.open[level + size].append(window)
            self.count[level + size] += 1
            if self.count.sum() > self.max_open:
                yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Hand out all open windows, joined so that none needs padding."""
        rest: list[Piece] = []
        for level in range(self.capacity - 1, 0, -1):
            for window in self.open[level]:
                if level & (level - 1):
                    rest += window
                else:
                    yield window
            self.open[level] = []
        self.count[:] = 0
        left = sum(len(piece[2]) for piece in rest) // 4
        window, room = [], 0
        for doc, start, ids, tokens in rest:
            while ids:
                room = room or (self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1))
                part, ids = ids[: 4 * room], ids[4 * room:]
                window.append((doc, start, part, tokens))
                taken = len(part) // 4
                start, room, left = start + taken, room - taken, left - taken
                if not room:
                    yield window
                    window = []


def pack_stream(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                length: int = WINDOW_TOKENS) -> DataFrame:
    """Cut and place every document as it is read.

    Returns a row per piece: ``(id, start, length, ids, doc_tokens,
    sequence_id, offset)``. ``ids`` holds the piece's token ids as unsigned
    little-endian 32-bit integers; ``start`` counts its document's ids before
    it, and ``doc_tokens`` all of them, with the end mark. Documents longer
    than a window fill whole ones first. A sequence is ``length`` tokens long
    or a power of two.

    A NULL or empty text is an empty document, of one end mark; documents
    with equal ids are packed one by one. ``tokenizer`` is the path of a
    tokenizer file that every executor can read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encode, packer = encoder(tokenizer), LevelPacker(length)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for i in range(batch.num_rows):
                doc, raw = batch.column(0)[i].as_py(), encode(batch.column(1)[i].as_py() or "") + end
                tokens = len(raw) // 4
                whole = tokens - tokens % length
                for start in range(0, whole, length):
                    yield [(doc, start, raw[4 * start: 4 * (start + length)], tokens)]
                if whole < tokens:
                    yield from packer.add((doc, whole, raw[4 * whole:], tokens))
        yield from packer.close()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        for number, window in enumerate(windows(batches)):
            offset = 0
            for doc, start, ids, tokens in window:
                rows.append((doc, start, len(ids) // 4, ids, tokens, first + number, offset))
                offset += len(ids) // 4
            if len(rows) >= 2000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return texts.mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.binary() if name == "ids" else pa.int64() for name in COLUMNS]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], COLUMNS)
