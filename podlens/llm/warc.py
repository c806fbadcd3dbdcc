"""Write web pages as WARC archives and read archives back in chunks.

Each task writes one archive of gzip members, a record each, and reports where
its records are; only archives that a finished task reports count, so a
repeated task does no harm.  Records with equal payloads are written once: the
one with the largest id as ``response``, the others as ``revisit`` records
that refer to it.

Reading gives a chunked record table: one row for each ``chunk_bytes`` of a
payload, with the record's id, the chunk's number and the length and digest of
all bytes so far.  No step holds a whole payload while reading, however large
it is; the row marked ``last`` has the payload's full length and digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podlens.llm.tables import stored
from podlens.session import run_dir

CHUNK_BYTES = 1 << 20
#: Archive bytes that one reading task takes on.
PART_BYTES = 32 << 20
#: Parts are read by a task each, up to here; then tasks read several.
MOST_TASKS = 20_000
NO_ID = -(2**63)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTS_SQL = "path string, start bigint, records bigint"
CHUNKS = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("chunk", pa.int64()), ("content", pa.binary()), ("last", pa.bool_()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string())])
CHUNKS_SQL = ("record_id bigint, url string, record_type string, refers_to bigint, chunk bigint, content binary, "
              "last boolean, payload_bytes bigint, payload_digest string")


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _record_uri(record_id: int | None, copy: int) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}:{copy}>"


def _record_id(uri: str) -> int | None:
    number = uri.split(":")[2]
    return int(number) if number else None


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        path, sink, parts = f"{base}/{uuid.uuid4().hex}.warc.gz", None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("record_id", "url", "copy", "refers_to", "revisit")}
                payload = memoryview(batch.column("payload")[i].as_buffer() or b"")
                sha1 = hashlib.sha1(payload)
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                head = ["WARC/1.1", f"WARC-Type: {'revisit' if row['revisit'] else 'response'}",
                        f"WARC-Record-ID: {_record_uri(row['record_id'], row['copy'])}", f"WARC-Date: {date}",
                        f"WARC-Target-URI: {quote(row['url'] or '', safe=':/?#[]@!$&()*+,;=%~')}",
                        f"WARC-Payload-Digest: sha1:{_digest(sha1)}", "Content-Type: application/http; msgtype=response"]
                if row["revisit"]:
                    head += [f"WARC-Refers-To: {_record_uri(row['refers_to'], 1)}", f"WARC-Profile: {PROFILE}"]
                    payload = payload[:0]
                head.append(f"Content-Length: {len(http) + len(payload)}")
                if sink is None:
                    files.create_dir(base, recursive=True)
                    sink = files.open_output_stream(path, compression=None)
                if not parts or sink.tell() - parts[-1][0] >= PART_BYTES:
                    parts.append([sink.tell(), 0])
                with gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=4, mtime=0) as member:
                    member.write("\r\n".join(head).encode() + b"\r\n\r\n" + http)
                    for at in range(0, len(payload), CHUNK_BYTES):
                        member.write(payload[at: at + CHUNK_BYTES])
                    member.write(b"\r\n\r\n")
                parts[-1][1] += 1
        if sink is not None:
            sink.close()
        yield pa.RecordBatch.from_pydict({"path": [path] * len(parts), "start": [p[0] for p in parts],
                                          "records": [p[1] for p in parts]},
                                         pa.schema([("path", pa.string()), ("start", pa.int64()), ("records", pa.int64())]))

    return write


def write_archives(pages: DataFrame, folder: str | None = None, least_shared_bytes: int = 0) -> tuple[str, DataFrame]:
    """Write ``record_id``, ``url`` and ``payload`` (binary) as WARC records.

    Returns the folder and the parts of its archives (``path``, ``start``,
    ``records``).  Payloads under ``least_shared_bytes`` are always written in
    full.  A null payload is an empty one.  Of rows that repeat an id and a
    payload one is the response.  Rows without an id count as the smallest.
    """
    folder = folder or run_dir(pages.sparkSession, "warc")
    rows = pages.select(F.coalesce("record_id", F.lit(NO_ID)).alias("id"), "url",
                        F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    seen = rows.select("id", "digest").distinct()
    first = seen.groupBy("digest").agg(F.max("id").alias("first"))
    rows = rows.join(seen.join(first, "digest"), ["id", "digest"]).withColumn(
        "copy", F.row_number().over(Window.partitionBy("id", "digest").orderBy("url")))
    revisit = (F.octet_length("payload") >= least_shared_bytes) & ((F.col("id") != F.col("first")) | (F.col("copy") > 1))
    records = rows.select(F.nullif("id", F.lit(NO_ID)).alias("record_id"), "url", "payload", "copy",
                          F.nullif("first", F.lit(NO_ID)).alias("refers_to"), revisit.alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return folder, stored(records.mapInArrow(_write(folder, date), PARTS_SQL))


def _headers(stream: gzip.GzipFile) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes they took."""
    fields, size = {}, 0
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
        size += len(line)
    return fields, size + len(line)


def _record_chunks(stream: gzip.GzipFile, chunk_bytes: int) -> Iterator[dict]:
    fields, _ = _headers(stream)
    http, used = _headers(stream)
    left, revisit = int(fields["content-length"]) - used, fields["warc-type"] == "revisit"
    row = {"record_id": _record_id(fields["warc-record-id"]), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
           "refers_to": _record_id(fields["warc-refers-to"]) if revisit else None}
    written = fields["warc-payload-digest"].removeprefix("sha1:")
    sha1, size, chunk = hashlib.sha1(), 0, 0
    while True:
        content = stream.read(min(left, chunk_bytes))
        if left and not content:
            raise EOFError(f"record {row['record_id']} ends {left} bytes early")
        left -= len(content)
        size += len(content)
        sha1.update(content)
        digest = written if revisit else _digest(sha1)
        if not left and digest != written:
            raise ValueError(f"record {row['record_id']} has digest {digest}, not {written}")
        yield row | {"chunk": chunk, "content": content, "last": not left, "payload_digest": digest,
                     "payload_bytes": int(http["content-length"]) if revisit else size}
        if not left:
            break
        chunk += 1
    stream.read(4)


def read_archives(folder: str, parts: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of archives below ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with files.open_input_file(part["path"]) as source:
                    source.seek(part["start"])
                    stream, rows, held = gzip.GzipFile(fileobj=source), [], 0
                    for _ in range(part["records"]):
                        for row in _record_chunks(stream, chunk_bytes):
                            rows.append(row)
                            held += len(row["content"])
                            if held >= 4 * CHUNK_BYTES:
                                yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                                rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    # A number given here isn't lowered: the list of parts is tiny, but what they name isn't.
    tasks = max(1, min(parts.count(), MOST_TASKS))
    return parts.repartition(tasks, "path", "start").mapInArrow(read, CHUNKS_SQL)
