"""Web pages as WARC records in ZIP archives, and reading single records back without unpacking.

An archive is a ZIP file whose members are stored uncompressed: one WARC file, in
which every record is its own gzip member, and an index with the place of each
record. A reader finds the members through the central directory (with its
64-bit extension where an archive needs it) and then reads only the byte ranges
it wants. A payload that an earlier page already has is written once; later
records refer to it.

Executors write and read archives through Arrow's file systems, which reach local
mounts and the common object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuppa.llm.shared import new_folder, staged, text_steps

#: Bytes of records after which a task starts a new archive.
ARCHIVE_BYTES = 256 << 20
_WARC, _INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX32 = 0xFFFFFFFF


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if path.startswith(("s3a:", "s3n:")):  # Hadoop's names for the same store
        path = "s3" + path[3:]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: int | None) -> str:
    """The name of a page in record ids; pages without an id share one."""
    return f"urn:page:{'unknown' if page_id is None else page_id}"


def page_of(urn: str) -> int | None:
    """The page id in a name that :func:`page_urn` made."""
    name = urn.removeprefix("urn:page:")
    return None if name == "unknown" else int(name)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    target = "".join(c if c.isprintable() else "%20" for c in url or page_urn(page_id))
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{page_urn(page_id)}>",
               f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        headers += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{page_urn(refers_to)}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(headers).encode() + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(member: bytes) -> dict:
    """Type, page, reference, digest, payload and its full length of one record."""
    raw = gzip.decompress(member)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
    page = lambda name: page_of(fields[name].strip("<>")) if name in fields else None
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": payload,
            "payload_bytes": int(length)}


class ArchiveWriter:
    """Writes stored ZIP members one after another; sizes follow each member, so nothing is held back.

    ``zip64_from`` is the size or offset from which the 64-bit fields are used.
    """

    def __init__(self, out: BinaryIO, zip64_from: int = _MAX32) -> None:
        self._out, self._limit, self._at, self._members = out, zip64_from, 0, []

    def _write(self, data: bytes) -> None:
        self._out.write(data)
        self._at += len(data)

    def member(self, name: str, parts: Iterable[bytes]) -> None:
        """Add a member from its parts; bit 3 of the flags says that its size and checksum come after it."""
        start, coded, check = self._at, name.encode(), 0
        self._write(struct.pack("<4s5H3L2H", b"PK\x03\x04", 45, 0x808, 0, 0, 0x21, 0, 0, 0, len(coded), 0) + coded)
        data_start = self._at
        for part in parts:
            check = zlib.crc32(part, check)
            self._write(part)
        size = self._at - data_start
        wide = size >= self._limit
        self._write(struct.pack("<4sL2Q" if wide else "<4s3L", b"PK\x07\x08", check, size, size))
        self._members.append((coded, check, size, start))

    def close(self) -> None:
        """Write the central directory, with ZIP64 records where a number does not fit."""
        start = self._at
        for name, check, size, offset in self._members:
            wide = size >= self._limit or offset >= self._limit
            extra = struct.pack("<2H3Q", 1, 24, size, size, offset) if wide else b""
            size, offset = (_MAX32, _MAX32) if wide else (size, offset)
            self._write(struct.pack("<4s6H3L5H2L", b"PK\x01\x02", 45, 45, 0x808, 0, 0, 0x21, check, size, size,
                                    len(name), len(extra), 0, 0, 0, 0, offset) + name + extra)
        size, n = self._at - start, len(self._members)
        if start + size >= self._limit:
            end = self._at
            self._write(struct.pack("<4sQ2H2L4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, n, n, size, start))
            self._write(struct.pack("<4sLQL", b"PK\x06\x07", 0, end, 1))
            size, start = _MAX32, _MAX32
        self._write(struct.pack("<4s4H2LH", b"PK\x05\x06", 0, 0, n, n, size, start, 0))


@dataclass
class Member:
    """Where the data of a stored member begins, and its size."""

    start: int
    size: int


class ArchiveReader:
    """Reads byte ranges of the stored members of a ZIP archive."""

    def __init__(self, source: BinaryIO, size: int) -> None:
        self._source = source
        self.members = self._directory(size)

    def _read(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)

    def _directory(self, size: int) -> dict[str, Member]:
        tail_start = max(0, size - 66_000)  # the end record and the longest comment
        tail = self._read(tail_start, size - tail_start)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("not a ZIP archive: no end of central directory")
        count, length, start = struct.unpack("<H2L", tail[at + 10:at + 20])
        if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
            wide = self._read(struct.unpack("<Q", tail[at - 12:at - 4])[0], 56)
            count, length, start = struct.unpack("<3Q", wide[32:56])
        directory, members, at = self._read(start, length), {}, 0
        for _ in range(count):
            method, = struct.unpack("<H", directory[at + 10:at + 12])
            packed, full, n, extra_n, comment_n = struct.unpack("<2L3H", directory[at + 20:at + 34])
            offset, = struct.unpack("<L", directory[at + 42:at + 46])
            name = directory[at + 46:at + 46 + n].decode()
            extra = directory[at + 46 + n:at + 46 + n + extra_n]
            while len(extra) >= 4:
                kind, extra_size = struct.unpack("<2H", extra[:4])
                if kind == 1:  # 64-bit values stand for the fields that are full, in this order
                    wide_values = iter(struct.unpack(f"<{extra_size // 8}Q", extra[4:4 + extra_size // 8 * 8]))
                    full, packed, offset = (next(wide_values) if v == _MAX32 else v for v in (full, packed, offset))
                extra = extra[4 + extra_size:]
            if method == 0:
                name_n, extra_n = struct.unpack("<2H", self._read(offset + 26, 4))
                members[name] = Member(offset + 30 + name_n + extra_n, packed)
            at += 46 + n + struct.unpack("<H", directory[at + 30:at + 32])[0] + comment_n
        return members

    def read(self, name: str, start: int = 0, size: int | None = None) -> bytes:
        """Bytes of a member from ``start`` on."""
        member = self.members[name]
        size = member.size - start if size is None else min(size, member.size - start)
        return self._read(member.start + start, size)


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the smallest page with an equal payload, null for itself.

    Payloads under ``least_bytes`` are never referred to. Only digests are
    compared across pages; a page that very many repeat is pre-aggregated. Rows
    that share a page_id refer each by their own payload, and a page without an
    id keeps its payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    digests = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    digests = staged(digests, "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    return rows.join(revisits, ["page_id", "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every page and return ``archive`` (path) and ``records`` of the archives written.

    Every attempt at a task writes under names of its own and only finished
    archives are returned, so a repeated task leaves no doubled records.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_path(folder)
        system.create_dir(root, recursive=True)
        pending = (row for batch in text_steps(batches, "html") for row in batch.to_pylist())
        row = next(pending, None)
        while row is not None:
            path, index, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0

            def records() -> Iterator[bytes]:
                nonlocal row, at
                while row is not None and at < archive_bytes:
                    payload = row["html"].encode("utf-8", "surrogatepass")
                    record = warc_record(row["page_id"], row["url"], payload, digest_of(payload), row["refers_to"])
                    index.append(f"{page_urn(row['page_id'])} {at} {len(record)}\n")
                    at += len(record)
                    yield record
                    row = next(pending, None)

            with system.open_output_stream(path) as out:
                archive = ArchiveWriter(out)
                archive.member(_WARC, records())
                archive.member(_INDEX, ["".join(index).encode()])
                archive.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)])], ["archive", "records"])

    return with_references(pages, least_bytes).mapInArrow(write, "archive string, records long")


def read_archives(archives: DataFrame, folder: str, range_records: int = 500) -> DataFrame:
    """All records of the ``archives`` (column ``archive``), read by byte ranges as their indexes place them.

    The records of an archive are spread over tasks in ranges of ``range_records``.
    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (empty for revisits). A payload that does not
    match its digest is an error.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = open_path(folder)[0]
        for batch in batches:
            for path in batch["archive"].to_pylist():
                with system.open_input_file(path) as source:
                    index = ArchiveReader(source, source.size()).read(_INDEX).decode().splitlines()
                places = [tuple(map(int, line.split()[1:])) for line in index]
                groups = [places[i:i + range_records] for i in range(0, len(places), range_records)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(groups), pa.string()), pa.array([g[0][0] for g in groups], pa.int64()),
                     pa.array([[size for _, size in g] for g in groups], pa.list_(pa.int64()))],
                    ["archive", "start", "sizes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = open_path(folder)[0]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for group in batch.to_pylist():
                with system.open_input_file(group["archive"]) as source:
                    archive, at, rows = ArchiveReader(source, source.size()), group["start"], []
                    for size in group["sizes"]:
                        row = parse_record(archive.read(_WARC, at, size))
                        at += size
                        if row["record_type"] == "response" and digest_of(row["payload"]) != row["payload_digest"]:
                            raise ValueError(f"{group['archive']}: page {row['page_id']} does not match its digest")
                        rows.append(row)
                        if sum(len(r["payload"]) for r in rows[-64:]) > 8 << 20 or len(rows) == 64:
                            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in
                                                              zip(names, types)], names)
                            rows = []
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)],
                                                     names)

    spread = archives.select("archive").mapInArrow(place, "archive string, start long, sizes array<long>")
    tasks = archives.sparkSession.sparkContext.defaultParallelism * 4
    return spread.repartition(tasks, "archive", "start").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "payload binary")


def archived(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` (a new shared one by default) and read all records back.

    Takes ``page_id``, ``url`` and ``html``; null html is an empty payload and a
    null url becomes a name made from the page id. Rows that share a page_id or
    have none each get a record. An empty table gives no archive and an empty result.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    return read_archives(staged(write_archives(pages, folder, least_bytes), "archive-list"), folder)
