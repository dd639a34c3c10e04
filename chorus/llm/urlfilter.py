"""Allow and block rules for web addresses, looked up in a digest array.

A rule is a host and the start of a path, such as ``example.org/en/``. The
index holds the 64-bit xxhash of every rule in one sorted array, and the
rules' texts beside it. Each executor gets the files once and maps them into
memory, so its workers share the pages they touch and none loads the whole
list. All host suffixes and path prefixes of an address are hashed and found
by one vectorised binary search; a hit counts only if the stored text is the
same, so equal hashes of different rules do no harm.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPARK_SEED = 42  # of Spark's xxhash64


@dataclass(frozen=True)
class RuleIndex:
    """Names of the distributed files, and the lengths of rules' paths."""

    name: str
    path_lengths: tuple[int, ...]

    def open(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted keys, each rule's end in the texts, and the texts."""
        return tuple(np.memmap(SparkFiles.get(f"{self.name}.{part}"), kind, "r")
                     for part, kind in (("keys", "<u8"), ("ends", "<u8"), ("texts", "u1")))


def build_index(rules: DataFrame) -> RuleIndex:
    """Index ``(host, path, verdict)`` rules and send it to all executors.

    Spark sorts the rules; the driver only streams them to disk. Of equal
    rules with different verdicts, ``block`` wins. Rules with a NULL are
    left out.
    """
    text = F.concat("host", "path")
    listed = rules.select(F.lower("host").alias("host"), "path", "verdict").dropna() \
        .groupBy(text.alias("rule"), F.length("path").alias("length")).agg(F.max("verdict").alias("verdict")) \
        .select("rule", "length", "verdict", F.xxhash64("rule").alias("key")) \
        .orderBy(F.shiftrightunsigned("key", 1), F.col("key").bitwiseAND(1), "rule")
    name, end, lengths = f"rules-{uuid.uuid4().hex}", 0, set()
    folder = tempfile.mkdtemp(prefix="rules-")
    paths = [os.path.join(folder, f"{name}.{part}") for part in ("keys", "ends", "texts")]
    with open(paths[0], "wb") as keys, open(paths[1], "wb") as ends, open(paths[2], "wb") as texts:
        for row in listed.toLocalIterator():
            stored_text = f"{row.verdict[0]}{row.rule}".encode()
            end += len(stored_text)
            keys.write(np.int64(row.key).astype("<i8").tobytes())
            ends.write(np.uint64(end).astype("<u8").tobytes())
            texts.write(stored_text)
            lengths.add(row.length)
        if not end:  # an empty file can't be mapped
            for file in (keys, ends):
                file.write(np.uint64(0).tobytes())
            texts.write(b"-")
    for path in paths:
        rules.sparkSession.sparkContext.addFile(path)
    return RuleIndex(name, tuple(sorted(lengths)))


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    cut = min(ends, default=len(rest))
    path = rest[cut:].partition("#")[0].partition("?")[0]
    return rest[:cut].encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), path


def _prefixes(host: str, path: str, lengths: tuple[int, ...]) -> Iterator[str]:
    """All rules that would fit an address, the longest first."""
    labels = host.split(".")
    suffixes = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    fitting = [(suffix, path[:n]) for suffix in suffixes for n in lengths if n <= len(path)]
    for suffix, start in sorted(fitting, key=lambda p: (-len(p[0]) - len(p[1]), -len(p[0]))):
        yield suffix + start


def _probe(texts: list[bytes], index: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[str | None]:
    """The verdict of each text that is a stored rule."""
    keys, ends, stored = index
    wanted = np.fromiter((xxhash.xxh64_intdigest(t, SPARK_SEED) for t in texts), np.uint64, len(texts))
    out: list[str | None] = [None] * len(texts)
    first, last = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    for i in np.flatnonzero(last > first):
        for at in range(first[i], last[i]):
            begin = int(ends[at - 1]) if at else 0
            rule = stored[begin:int(ends[at])].tobytes()
            if rule[1:] == texts[i]:
                out[i] = "block" if rule[:1] == b"b" else "allow"
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every address.

    A rule fits its host and all subdomains if the path starts with the
    rule's. The longest rule decides, of equally long ones that with the
    longer host. Without one, ``rule`` is NULL and the verdict ``otherwise``.
    A NULL address, like one without ``://``, has an empty host and path, and
    no rule.
    """
    index = build_index(rules)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = index.open()
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            tried = [list(_prefixes(*p, index.path_lengths)) for p in parts]
            flat = [t for each in tried for t in each]
            verdicts = iter(zip(flat, _probe([t.encode("utf-8", "surrogatepass") for t in flat], files)))
            hits = [next((hit for hit in [next(verdicts) for _ in each] if hit[1]), (None, otherwise)) for each in tried]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in zip(*(p + h for p, h in zip(parts, hits))))]
                if parts else [batch.column(0), *[pa.array([], pa.string())] * 4],
                ["id", "host", "path", "rule", "verdict"])

    return pages.select(F.col(id_col).cast("bigint").alias("id"), url_col).mapInArrow(
        run, "id bigint, host string, path string, rule string, verdict string")
