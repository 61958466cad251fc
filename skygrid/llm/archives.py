"""Web archives packed in ZIP files: written and read back by record.

A ZIP file holds gzipped WARC records and an index of where each starts.  Both
are stored, not deflated, so a reader finds them through the ZIP directory and
fetches any record by its byte range, without unpacking the archive.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table, stored
from skygrid.session import scratch_dir

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads from this size on are kept once; later pages refer to the first.
LEAST_SHARED_BYTES = 100
#: Records go to a new archive beyond this size, which also bounds a task's memory.
ARCHIVE_BYTES = 16 << 20
#: Neighbouring records are fetched together up to this size.
FETCH_BYTES = 2 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path there of any location that Spark and Arrow both know."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


@dataclass(frozen=True)
class Member:
    """A stored ZIP member: where its bytes start in the file and how many there are."""

    name: str
    start: int
    size: int


def stored_members(file: pa.NativeFile) -> list[Member]:
    """Lists the stored members of a ZIP file from its directory, ZIP64 included."""
    size = file.size()
    tail_start = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        (record_start,) = struct.unpack_from("<Q", tail, locator + 8)
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, record_start), 32)
    directory, at, members = file.read_at(length, start), 0, []
    for _ in range(count):
        method, packed, full = struct.unpack_from("<H8xII", directory, at + 10)
        name_length, extra_length, note_length = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        full, packed, header = _wide(extra, full, packed, header)
        if method == 0:
            local_name, local_extra = struct.unpack_from("<HH", file.read_at(30, header), 26)
            members.append(Member(name, header + 30 + local_name + local_extra, full))
        at += 46 + name_length + extra_length + note_length
    return members


def _wide(extra: bytes, *values: int) -> list[int]:
    """Replaces the 32-bit values that are full by those of the ZIP64 field."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = extra[at + 4 : at + 4 + length]
        at += 4 + length
    out, place = [], 0
    for value in values:
        if value == 0xFFFFFFFF:
            (value,) = struct.unpack_from("<Q", wide, place)
            place += 8
        out.append(value)
    return out


def _record(page: dict, date: str) -> bytes:
    """A WARC record of a page; a revisit has the HTTP header but no payload."""
    payload = page["payload"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"), ("WARC-Profile", SAME_PAYLOAD)]
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return header.encode() + block + b"\r\n\r\n"


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """Fields of a page's WARC record, with its payload (null for a revisit)."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    if not revisit and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"payload differs from its digest in record {fields['warc-record-id']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "")[len("<urn:page:") : -1]
        return int(number) if number else None

    return {
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "payload": None if revisit else payload,
    }


def _writer(folder: str, date: str):
    def save(data: list[bytes], index: list[str]) -> pa.RecordBatch:
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w", zipfile.ZIP_STORED) as archive:
            archive.writestr(DATA_MEMBER, b"".join(data))
            archive.writestr(INDEX_MEMBER, "".join(index))
        system, root = _open(folder)
        name = f"{uuid.uuid4().hex}.wacz"
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{name}") as out:
            out.write(packed.getbuffer())
        return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(index)]})

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, index, size = [], [], 0
        for batch in batches:
            for page in batch.to_pylist():
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                record = packer.compress(_record(page, date)) + packer.flush()
                index.append(json.dumps({"page": page["page_id"], "offset": size, "length": len(record)}) + "\n")
                data.append(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield save(data, index)
                    data, index, size = [], [], 0
        if index:
            yield save(data, index)

    return write


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Writes a WARC record per page to ZIP-packaged archives under ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored and a null html is empty.  Of equal payloads of at least
    ``LEAST_SHARED_BYTES`` the page with the smallest id keeps the payload and
    the others refer to it; rows that repeat that id keep it too.  Returns the
    archives written, ``archive`` and ``records``.  A task that runs again
    writes new files, and only those returned count.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = stored(spark, firsts.where("n > 1").select("digest", "first"), "first-pages")
    rows = rows.join(firsts, "digest", "left")
    later = ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.select("page_id", "url", "payload", "digest", F.when(later, F.col("first")).alias("refers_to"))
    return stored(spark, rows.mapInArrow(_writer(folder, date), "archive string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Reads every record of the listed archives by its byte range.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (both of
    the full payload), ``record_type``, ``refers_to`` and ``payload``.  A payload that does not
    have the size and digest of its header raises an error.  Archives have a bounded size, and
    each is read by a task of its own.
    """
    types = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = _open(path)
                with system.open_input_file(place) as file:
                    members = {m.name: m for m in stored_members(file)}
                    index, data = members[INDEX_MEMBER], members[DATA_MEMBER]
                    entries = [json.loads(x) for x in file.read_at(index.size, index.start).splitlines()]
                    for ranges in _neighbours([(e["offset"], e["length"]) for e in entries]):
                        first, (last, length) = ranges[0][0], ranges[-1]
                        part = file.read_at(last + length - first, data.start + first)
                        records = [parse_record(zlib.decompress(part[o - first : o - first + n], 31)) for o, n in ranges]
                        yield pa.RecordBatch.from_pylist(records, schema=pa.schema(types))

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, schema)


def _neighbours(ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Groups ranges that follow each other, up to ``FETCH_BYTES`` together."""
    group: list[tuple[int, int]] = []
    for offset, length in sorted(ranges):
        if group and (offset != sum(group[-1]) or offset + length - group[0][0] > FETCH_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the whole ``pages`` table and reads it back from the archives."""
    archives = write_archives(spark, read_table(spark, folder, "pages"), scratch_dir(spark, "web-archives"))
    return read_archives(archives).drop("payload", "url")
