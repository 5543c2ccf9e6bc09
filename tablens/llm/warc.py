"""Web pages in WARC records, packed into ZIP archives that are read by byte ranges.

An archive is a ZIP file with two stored (not compressed) members: the records, each compressed by itself, and an index of
their places.  The reader finds the members through the archive's central directory, ZIP64 fields included, and then
reads single records where they lie, without extracting anything.  Records with equal payloads are stored once: the others
revisit the one with the smallest key.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablens.workspace import materialize, scratch_path

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.jsonl"
#: Compressed bytes after which a new archive starts.
ARCHIVE_BYTES = 64 << 20
#: Bytes fetched at once when records are read.
READ_BYTES = 4 << 20


#: How ``pyarrow`` names file systems that Hadoop knows by other schemes.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def arrow_uri(path: str) -> str:
    """A Hadoop path as ``pyarrow`` reads it."""
    for scheme, own in SCHEMES.items():
        if path.startswith(scheme):
            return own + path[len(scheme) :].lstrip("/")
    return path


def payload_digest(payload: bytes) -> str:
    """The SHA-1 digest in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit of ``refers_to`` without the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse(data: bytes) -> dict:
    """Key, payload size, digest, type and reference of a compressed record; checks a response against its digest."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    refers_to = fields.get("WARC-Refers-To")
    return {
        "key": int(fields["WARC-Record-ID"][10:-1]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to[10:-1]) if refers_to else None,
    }


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", page: str = "html", date: str = "1970-01-01T00:00:00Z", least: int = 0) -> DataFrame:
    """Write a record for every page and return the archives' ``path`` and number of ``records``.

    ``folder`` is any place that ``pyarrow`` can write to from all executors, under its Hadoop name or another.  Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest key is a response and the others revisit it.  A null page has the empty payload; keys are whole numbers.  Only archives that the result
    names are complete: a task that is lost and run again leaves its first archive behind.
    """
    rows = pages.select(pages[key].cast("long").alias("key"), pages[url].alias("url"), F.coalesce(pages[page], F.lit("")).alias("html"))
    # Long digests find equal payloads; only pages that have a copy are joined.
    marks = materialize(rows.where(F.octet_length("html") >= least).select("key", F.sha2(F.col("html").cast("binary"), 256).alias("mark")), "warc")
    firsts = marks.groupBy("mark").agg(F.min("key").alias("refers_to"), F.count(F.lit(1)).alias("many")).where("many > 1")
    revisits = materialize(marks.join(firsts, "mark").where("key != refers_to").select("key", "refers_to").distinct(), "warc")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(arrow_uri(folder))
        store.create_dir(base)
        pending = _rows(batches)
        first = next(pending, None)
        while first:
            name = f"{uuid.uuid4().hex}.zip"
            index, at = [], 0
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while first and at < ARCHIVE_BYTES:
                        payload = first["html"].encode()
                        data = record(first["key"], first["url"] or "", payload, payload_digest(payload), first["refers_to"], date)
                        member.write(data)
                        index.append({"key": first["key"], "offset": at, "length": len(data)})
                        at += len(data)
                        first = next(pending, None)
                archive.writestr(INDEX, "".join(json.dumps(x) + "\n" for x in index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return materialize(rows.join(revisits, "key", "left").mapInArrow(write, "path string, records long"), "warc")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file starts, and its size, from the central directory."""

    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    total = file.size()
    tail_at = max(total - 65_557, 0)
    tail = read(tail_at, total - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, size, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        record_at = struct.unpack("<Q", tail[end - 12 : end - 4])[0]
        count, size, at = struct.unpack("<QQQ", read(record_at + 32, 24))
    directory, found, p = read(at, size), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[p + 10 : p + 12])
        packed, plain, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[p + 20 : p + 34])
        offset, = struct.unpack("<I", directory[p + 42 : p + 46])
        name = directory[p + 46 : p + 46 + name_size].decode()
        extra = directory[p + 46 + name_size : p + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the fields that don't fit above, in this order
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                plain, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, offset))
            extra = extra[4 + length :]
        if method == 0:
            name_size_here, extra_here = struct.unpack("<HH", read(offset + 26, 4))
            found[name] = offset + 30 + name_size_here + extra_here, packed
        p += 46 + name_size + extra_size + comment_size
    return found


def read_records(path: str) -> Iterator[dict]:
    """The records of an archive, read by ranges of a few megabytes."""
    store, name = fs.FileSystem.from_uri(arrow_uri(path))
    with store.open_input_file(name) as file:
        places = members(file)
        file.seek(places[INDEX][0])
        index = [json.loads(line) for line in file.read(places[INDEX][1]).splitlines()]
        start, held, data = places[RECORDS][0], 0, b""
        for entry in index:
            at, size = entry["offset"], entry["length"]
            if at + size > held + len(data):
                file.seek(start + at)
                held, data = at, file.read(min(max(size, READ_BYTES), places[RECORDS][1] - at))
            yield parse(data[at - held : at - held + size])


def read_archives(archives: DataFrame, key: str = "page_id") -> DataFrame:
    """Every record of the archives in column ``path``: ``key``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    types = {"key": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = list(read_records(path))
                yield pa.RecordBatch.from_pydict({key if k == "key" else k: pa.array([r[k] for r in rows], t) for k, t in types.items()})

    # Archives are dealt out so that each is a task's work.
    dealt = archives.select("path").repartition(max(archives.count(), 1), "path")
    return dealt.mapInArrow(read, f"`{key}` long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives and read their records back; ``folder`` is by default a new one in the shared checkpoint folder."""
    return read_archives(write_archives(pages, folder or scratch_path(pages.sparkSession, "warc-archives")))
