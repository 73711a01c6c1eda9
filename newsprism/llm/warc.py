"""Web archives (WARC 1.1): records written by tasks, and a sequential reader."""

from __future__ import annotations

import base64
import functools
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.storage import create, open_stream
from newsprism.session import materialize, ship_package

# A task starts a new archive once one has this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n"
_AFTER_BLOCK = b"\r\n\r\n"
_RECORD = "record_type string, record_id string, refers_to string, target_uri string, payload_bytes long, payload_digest string, digests_match boolean, payload binary"


class BadArchive(ValueError):
    """An archive that ends early, or whose records are not framed as the format says."""


def sha1_label(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_archives(captures: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per capture under ``folder`` and return the archives written: path, records, bytes.

    Needs ``record_id`` (a URI or NULL), ``rank``, ``target_uri`` and ``payload``
    (binary; NULL is an empty one).  Of captures with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest rank becomes a response and
    the others revisit it, without repeating the payload; captures that tie for
    the largest rank are all responses.  A NULL rank is below all others.

    A retried task writes files of its own; only those of the attempt that
    succeeded are in the result.  The captures are shuffled by payload digest,
    and a digest shared by many of them is split by Spark's skew handling.
    """
    ship_package(captures.sparkSession)
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    captures = captures.select("record_id", "rank", "target_uri", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = captures.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    newest = shared.agg(F.max(F.struct("rank", "record_id")).alias("newest"), F.count("*").alias("n")).where("n > 1")
    newest = materialize(newest.select("digest", "newest.*").toDF("digest", "newest_rank", "newest_id"), "payloads")
    revisits = F.col("newest_rank").isNotNull() & (F.col("rank").isNull() | (F.col("rank") < F.col("newest_rank")))
    records = captures.join(newest, "digest", "left").select(
        "record_id", "target_uri", revisits.alias("revisit"), F.when(revisits, F.col("newest_id")).alias("refers_to"), "payload"
    )
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(records.mapInArrow(functools.partial(_write, folder=folder, date=now), "path string, records long, bytes long"), "archives")


def _header(fields: list[tuple[str, str | int | None]]) -> bytes:
    """Named fields, without those that are None; control characters in values become spaces."""
    lines = ["WARC/1.1", *[f"{k}: {re.sub(r'[\x00-\x1f\x7f]', ' ', str(v))}" for k, v in fields if v is not None]]
    return "\r\n".join(lines).encode() + _END + _END


def make_record(record_id: str | None, uri: str | None, date: str, payload: bytes, revisit: bool, refers_to: str | None) -> bytes:
    """One record as a gzip member of its own."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    header = _header([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id and f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("WARC-Refers-To", refers_to and f"<{refers_to}>"),
        ("WARC-Payload-Digest", f"sha1:{sha1_label(payload)}"),
        ("WARC-Block-Digest", f"sha1:{sha1_label(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ])
    return gzip.compress(header + block + _AFTER_BLOCK, compresslevel=6, mtime=0)


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    path, out, records, size = "", None, 0, 0

    def finished() -> pa.RecordBatch:
        out.close()
        return pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})

    for batch in batches:
        for row in zip(*[batch.column(c) for c in ("record_id", "target_uri", "payload", "revisit", "refers_to")], strict=True):
            record_id, uri, payload, revisit, refers_to = (x.as_py() for x in row)
            if out is None:
                path, records, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                out = create(path)
            data = make_record(record_id, uri, date, payload, revisit, refers_to)
            out.write(data)
            records, size = records + 1, size + len(data)
            if size >= ARCHIVE_BYTES:
                yield finished()
                out = None
    if out is not None:
        yield finished()


def gzip_members(stream: BinaryIO, read_bytes: int = READ_BYTES) -> Iterator[bytes]:
    """The content of one gzip member after another, holding no more than one at a time."""
    data = stream.read(read_bytes)
    while data:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not data:
                raise BadArchive("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data or stream.read(read_bytes)
        yield b"".join(parts)


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """Frame a record by its Content-Length and check its digests."""
    head, end, rest = data.partition(_END + _END)
    fields = _fields(head)
    size = int(fields.get("content-length", -1))
    if not head.startswith(b"WARC/") or not end or size < 0 or rest[size:] != _AFTER_BLOCK:
        raise BadArchive(f"not a record of the stated length: {head[:200]!r}")
    block, kind = rest[:size], fields.get("warc-type")
    payload, payload_bytes = block, size
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END + _END)
        payload_bytes = int(_fields(http).get("content-length", len(payload)))
    stated = {name: fields.get(f"warc-{name}-digest", "").removeprefix("sha1:") for name in ("block", "payload")}
    checks = [("block", block)] + [("payload", payload)] * (kind != "revisit")
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": payload_bytes,
        "payload_digest": stated["payload"] or None,
        "digests_match": all(not stated[name] or stated[name] == sha1_label(part) for name, part in checks)
        and (kind == "revisit" or payload_bytes == len(payload)),
        "payload": None if kind == "revisit" else payload,
    }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives at ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    a revisit, which has none of its own.  ``digests_match`` is false where the
    content differs from a digest or length that the record states.  An archive
    that is cut short or wrongly framed raises ``BadArchive``.

    Each archive is read from start to end by one task, record by record.
    """
    ship_package(archives.sparkSession)
    paths = archives.select("path").repartition(max(archives.count(), 1))
    return paths.mapInArrow(functools.partial(_read, with_payload=with_payload), _RECORD)


def _read(batches: Iterator[pa.RecordBatch], with_payload: bool, batch_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.bool_() if n == "digests_match" else pa.int64() if n == "payload_bytes" else pa.string()) for n in (f.split()[0] for f in _RECORD.split(", "))])
    rows, size = [], 0
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_stream(path) as stream:
                for member in gzip_members(stream):
                    rows.append(parse_record(member))
                    if not with_payload:
                        rows[-1]["payload"] = None
                    size += len(rows[-1]["payload"] or b"") + 200
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
