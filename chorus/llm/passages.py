"""Removing passages that stand earlier in the corpus.

A passage is a window of consecutive words. Every window names an anchor:
the smallest hash among its runs of ten words. Equal windows name equal
anchors, and neighbouring windows mostly share theirs, so about one word in
six is an anchor. Only anchors that occur twice matter. The text around each
is sent to the shard of its anchor, where a suffix automaton grows from what
came earlier in the corpus. Later text streams through it; the automaton
gives at each word the length of the longest match that ends there, and what
is matched for a whole window is removed.

Text that equals an earlier snippet word for word needs no automaton, so the
copies in a large group cost one lookup each and no memory. A common phrase
can be the anchor of many different texts. Those are cut into their windows,
each with a shard of its own, so no automaton holds more than ``MOST_TEXTS``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm import words
from chorus.session import stored

WINDOW_WORDS = 20
ANCHOR_WORDS = 10
# Different texts around one anchor that an automaton takes, about 10 kB each.
MOST_TEXTS = 4096


class SuffixAutomaton:
    """All word sequences that occur in the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for ``state``'s sequences followed by ``word`` alone."""
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def add(self, text: list[bytes]) -> None:
        last = 0
        for word in text:
            if (known := self.next[last].get(word)) is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, text: list[bytes]) -> Iterator[int]:
        """At each word, the length of the longest known sequence ending there."""
        state = length = 0
        for word in text:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, place, first, last)``: anchors with the windows that name them."""
    size = min(ANCHOR_WORDS, window)
    runs = words.grams(hashes, size)
    if len(hashes) < window:
        return runs[:0], *[np.zeros(0, np.int64)] * 3
    # Of equal hashes the leftmost counts, wherever the window stands.
    span = window - size + 1
    place = np.arange(len(runs) - span + 1)
    least, begin = runs[: len(place)].copy(), place.copy()
    for step in range(1, span):
        later = runs[step: step + len(begin)]
        smaller = later < least
        least[smaller] = later[smaller]
        place[smaller] = begin[smaller] + step
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return runs[place[first]], place[first], first, last


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, words.Block, int, np.ndarray]]:
    """Each text's row, block, place in the block, and word hashes."""
    for begin, block in words.blocks(batch.column(column).to_pylist()):
        hashes = block.hashes()
        for i in range(len(block.first) - 1):
            yield begin + i, block, i, hashes[block.slice(i)]


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _repeated(docs: DataFrame, window: int) -> DataFrame:
    """``(id, place, common)`` of the anchors that occur more than once.

    ``common`` is NULL but in one more row for each anchor that stands in more
    than ``MOST_TEXTS`` different texts: it names the anchor and nothing else.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, found = batch.slice(at, 512), [[], [], [], []]
                ids = part.column(0).to_numpy()
                for row, _, _, hashes in _texts(part, 1):
                    anchor, place, first, last = anchors(hashes, window)
                    # The outer windows cover all of the text around an anchor.
                    whole = words.grams(hashes, window)
                    around = (words.mix(whole[first]) + whole[last]).view(np.int64) >> 32
                    for held, values in zip(found, (anchor.view(np.int64), np.full(len(place), ids[row]), place, around)):
                        held.append(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_joined(f, np.int64), t) for f, t in zip(found, (*[pa.int64()] * 3, pa.int32()))],
                    ["anchor", "id", "place", "around"])

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In sorted order a repeated anchor has an equal neighbour. The last
        # row of a batch waits for the next one.
        before, waiting, texts = None, None, 0
        for batch in batches:
            rows = pa.Table.from_batches([waiting, batch] if waiting else [batch]).combine_chunks().to_batches()[0]
            anchor, around = rows.column(0).to_numpy(), rows.column(3).to_numpy()
            same = anchor[1:] == anchor[:-1]
            again = np.concatenate([[before == anchor[0]], same]) | np.concatenate([same, [False]])
            # The number of different texts around the anchor up to each row;
            # ``texts`` is that of the first row, which the last batch counted.
            changes = np.concatenate([[0], np.cumsum(around[1:] != around[:-1])])
            begin = np.maximum.accumulate(np.where(np.concatenate([[False], ~same]), np.arange(len(anchor)), 0))
            count = changes - changes[begin] + np.where(begin == 0, max(texts, 1), 1)
            fresh = np.concatenate([[not waiting], ~same | (around[1:] != around[:-1])])
            yield _places(rows.filter(pa.array(again[:-1].tolist() + [False])), anchor[fresh & (count == MOST_TEXTS + 1)])
            before = anchor[-2] if len(anchor) > 1 else before
            waiting, texts = rows.slice(len(anchor) - 1), count[-1]
        if waiting:
            yield _places(waiting.slice(0, int(before == waiting.column(0)[0].as_py())), np.zeros(0, np.int64))

    found = docs.mapInArrow(find, "anchor bigint, id bigint, place bigint, around int")
    return found.repartition("anchor").sortWithinPartitions("anchor", "around") \
        .mapInArrow(keep, "id bigint, place bigint, common bigint")


def _places(rows: pa.RecordBatch, common: np.ndarray) -> pa.RecordBatch:
    """Anchors' rows, followed by one for each common anchor."""
    none = pa.nulls(len(common), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([rows.column(1), none]), pa.concat_arrays([rows.column(2), none]),
         pa.concat_arrays([pa.nulls(rows.num_rows, pa.int64()), pa.array(common, pa.int64())])], ["id", "place", "common"])


def _snippets(docs: DataFrame, window: int) -> DataFrame:
    """``(shard, id, start, snippet)``: the text around repeated anchors.

    It goes to the shard of its anchor, and around a common anchor each
    window to one of its own: equal windows meet in both cases.
    """
    found = stored(_repeated(docs, window), "anchors")
    places = found.where("common IS NULL").groupBy("id").agg(F.collect_list("place").alias("places"))
    named = found.where("common IS NOT NULL").select("common").toArrow()["common"].to_numpy().view(np.uint64)
    common = docs.sparkSession.sparkContext.broadcast(named)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part, rows = batch.slice(at, 128), []
                ids, places = part.column(0).to_pylist(), part.column(2).to_pylist()
                for row, block, i, hashes in _texts(part, 1):
                    anchor, place, first, last = anchors(hashes, window)
                    wanted = np.isin(place, places[row])
                    shard, first, last = anchor[wanted], first[wanted], last[wanted]
                    if (split := np.isin(shard, common.value)).any():
                        alone = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[split], last[split])])
                        shard = np.concatenate([shard[~split], words.grams(hashes, window)[alone]])
                        first, last = np.concatenate([first[~split], alone]), np.concatenate([last[~split], alone])
                    base, raw = block.first[i], block.data
                    begin, end = block.start[base + first], block.end[base + last + window - 1]
                    rows += [(a, ids[row], s, b" ".join(raw[b:e].tobytes().split())) for a, s, b, e in zip(
                        shard.view(np.int64).tolist(), first.tolist(), begin.tolist(), end.tolist())]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.binary()))],
                        ["shard", "id", "start", "snippet"])

    return docs.join(places, "id").mapInArrow(cut, "shard bigint, id bigint, start bigint, snippet binary")


class _Shard:
    """The texts of one shard so far, in the order of the corpus."""

    def __init__(self) -> None:
        self.seen: set[bytes] = set()
        self.pending: list[bytes] = []
        self.automaton = SuffixAutomaton()

    def earlier(self, snippet: bytes, window: int) -> list[tuple[int, int]]:
        """Spans of the snippet's words that earlier windows cover; adds it."""
        if snippet in self.seen:
            return [(0, snippet.count(b" ") + 1)]
        spans: list[tuple[int, int]] = []
        if self.seen:
            for text in self.pending:
                self.automaton.add(text.split())
            self.pending.clear()
            for at, length in enumerate(self.automaton.matches(snippet.split()), 1):
                if length >= window:
                    start = at - window
                    if spans and start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], at)
                    else:
                        spans.append((start, at))
        self.seen.add(snippet)
        self.pending.append(snippet)
        return spans


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(id, start, end)``: words of ``(id, text)`` rows to remove."""
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shard = None, _Shard()
        for batch in batches:
            rows = []
            for key, doc, start, snippet in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    last, shard = key, _Shard()
                rows += [(doc, start + a, start + b) for a, b in shard.earlier(snippet, window)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "start", "end"])

    return _snippets(docs, window).repartition("shard") \
        .sortWithinPartitions("shard", "id", "start").mapInArrow(match, "id bigint, start bigint, end bigint")


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, n_removed, text)`` with repeated passages removed.

    Words are separated by white space and compared as they are. A word goes
    if a window of ``window`` words covers it whose words also start earlier:
    in a document with a smaller id, or earlier in the same one. The first
    occurrence always stays. Kept words are joined by single spaces; a NULL
    text has no words. ``id_col`` must be unique.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    spans = stored(repeated_spans(texts.where("text IS NOT NULL"), window), "spans").groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for text, starts, ends in zip(*(c.to_pylist() for c in part.columns[1:])):
                    found = (text or "").encode("utf-8", "surrogatepass").split()
                    edges = np.zeros(len(found) + 1, np.int64)
                    np.add.at(edges, starts or [], 1)
                    np.add.at(edges, ends or [], -1)
                    kept = [w for w, depth in zip(found, edges.cumsum()) if not depth] if starts else found
                    rows.append((len(found), len(found) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string())))],
                    ["id", "n_words", "n_removed", "text"])

    return texts.join(spans, "id", "left").mapInArrow(rewrite, "id bigint, n_words bigint, n_removed bigint, text string")
