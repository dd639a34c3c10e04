"""Web archives (WARC 1.1) with a two-level capture index.

Pages are written as compressed records, one archive per task. A payload
that several pages share is stored once; the others refer to it. The index
lists all captures by their address with the host reversed, so that a site's
pages are neighbours. It is cut into compressed blocks, and a sparse
directory holds each block's first key: finding an address takes a binary
search there, one range read of a block, and one of the record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.urlfilter import split_url
from chorus.session import new_work_dir, stored

# Archived bytes that one task reads back, about.
TASK_BYTES = 128 << 20
BLOCK_CAPTURES = 3000
# Fast compression: archives are read far more often than their size matters.
LEVEL = 1
_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "id bigint, key string, archive string, at bigint, size bigint"


@dataclass(frozen=True)
class Archives:
    """A folder of archives with its index: all captures, and the directory."""

    captures: DataFrame
    directory: DataFrame


def url_key(url: str | None) -> str:
    """The address with its host reversed: ``org,example)/path?query``."""
    host, _ = split_url(url)
    rest = (url or "").partition("://")[2][len(host):] if host else (url or "")
    return ",".join(reversed(host.split("."))) + ")" + rest


def _gzip(data: bytes) -> bytes:
    member = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return member.compress(data) + member.flush()


def _header(url: str) -> str:
    """An address as a header can hold it: on one line, in ASCII."""
    return re.sub(r"[^\x21-\x7e]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "surrogatepass")), url)


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit of the page ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_RECORD_ID}{page}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>"]
    return _gzip("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def parse_record(data: bytes) -> tuple[int, int, str, str, int | None, bytes]:
    """``(page, payload bytes, digest, type, refers to, stored payload)``.

    The digest of a stored payload is computed anew and must be the one that
    the record states.
    """
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind, refers = fields["WARC-Type"], fields.get("WARC-Refers-To")
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload is damaged")

    def page(text: str) -> int:
        return int(text.strip("<>").removeprefix(_RECORD_ID))

    return page(fields["WARC-Record-ID"]), size, digest, kind, page(refers) if refers else None, payload


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of an address. Hadoop's name for S3 is ``s3a``."""
    return FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a://") else uri)


def write_archives(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit: int = 0) -> Archives:
    """Write all pages and index them. A NULL payload is an empty one.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that
    with the largest id is stored and the others refer to it. Files of
    failed or repeated tasks are left out of the index.
    """
    spark = pages.sparkSession
    folder = new_work_dir(spark, "warc")
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    digests = rows.where(F.length("payload") >= least_revisit).select("id", F.unhex(F.sha1("payload")).alias("digest"))
    repeated = stored(digests.groupBy("digest").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "payloads")
    revisits = stored(digests.join(repeated, "digest").where("id < last").select("id", "last"), "revisits")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page, url, payload, last in zip(*(c.to_pylist() for c in batch.columns)):
                    data = record(page, url, payload, last, date)
                    out.write(data)
                    found.append((page, url_key(url), name, at, len(data)))
                    at += len(data)
                yield _captures(found)

    captures = stored(rows.join(revisits, "id", "left").mapInArrow(write, _CAPTURE), "captures")
    blocks = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id")

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        name, at, held = f"{uuid.uuid4().hex}.cdx.gz", 0, []
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            def close() -> pa.RecordBatch:
                nonlocal at, held
                data = _gzip("\n".join(map(json.dumps, held)).encode())
                out.write(data)
                row = [held[0][1]], [f"{folder}/{name}"], [at], [len(data)]
                at, held = at + len(data), []
                return pa.RecordBatch.from_arrays([*map(pa.array, row)], ["first_key", "file", "at", "size"])

            for batch in batches:
                for capture in zip(*(c.to_pylist() for c in batch.columns)):
                    held.append(capture)
                    if len(held) == BLOCK_CAPTURES:
                        yield close()
            if held:
                yield close()

    directory = stored(blocks.mapInArrow(index, "first_key string, file string, at bigint, size bigint"), "directory")
    return Archives(captures, directory)


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, kinds)], ["id", "key", "archive", "at", "size"])


def _range(path: str, at: int, size: int) -> bytes:
    files, name = _file_system(path)
    with files.open_input_file(name) as source:
        source.seek(at)
        return source.read(size)


def _block(file: str, at: int, size: int) -> list[list]:
    """A block's captures, each with the full path of its archive."""
    folder = file.rpartition("/")[0]
    lines = zlib.decompress(_range(file, at, size), 31).decode().split("\n")
    return [[page, key, f"{folder}/{archive}", *place] for page, key, archive, *place in map(json.loads, lines)]


def read_archives(archives: Archives) -> DataFrame:
    """``(id, payload_bytes, payload_digest, record_type, refers_to)``.

    Goes through every block of the index and range-reads every record that
    it names, archive by archive.
    """
    def list_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, file, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                yield _captures(_block(file, at, size))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            found = []
            for archive, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != path:
                    files, name = _file_system(archive)
                    path, source = archive, files.open_input_file(name)
                source.seek(at)
                found.append(parse_record(source.read(size))[:5])
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, kinds)],
                                             ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # Stretches of an archive, so that a large one is shared by many tasks. Their
    # number comes from the archives' size, as the index that is shuffled is small.
    size = archives.captures.agg(F.sum("size")).first()[0] or 0
    tasks = max(archives.captures.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    stretch = F.floor(F.col("at") / (size // (4 * tasks) + 1))
    return archives.directory.repartition("file", "at").mapInArrow(list_blocks, _CAPTURE) \
        .repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "at").select("archive", "at", "size") \
        .mapInArrow(read, "id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


class Lookup:
    """Captures of single addresses. Holds one key per index block."""

    def __init__(self, archives: Archives):
        self.blocks = [tuple(r) for r in archives.directory.orderBy("first_key", "file", "at").collect()]
        self.keys = [b[0] for b in self.blocks]

    def __call__(self, url: str) -> list[tuple]:
        """All records of an address, as :func:`parse_record` gives them."""
        key, found = url_key(url), []
        for block in self.blocks[max(0, bisect_left(self.keys, key) - 1):]:
            if block[0] > key:
                break
            found += [parse_record(_range(*c[2:])) for c in _block(*block[1:]) if c[1] == key]
        return found
