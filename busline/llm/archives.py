"""Converting ARC web archives, the format before WARC, to WARC archives, and reading those.

An ARC file opens with a record that names its version, which fixes the fields of every header line:
version 1 has URL, IP address, date, content type and length, version 2 five more before the length.
The declared lengths alone part the records. Of each one the converter makes a WARC record with an
identifier, a timestamp, a type and digests; of captures with equal payloads the first is written as
a response and the others as revisits of it, without the payload.

Archives are rows of `path` and `content`, as Spark's binaryFile reader gives them, gzipped or not.
Records without an HTTP header, such as those of DNS, become resources: whole, with their own content
type, and never revisits. A record whose header can't be read, or whose declared length passes the end of
its file, hides where the next begins: `unreadable_records` lists it, and what follows it there is left
out. Empty payloads are payloads like others.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import md5, sha1
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "record_id string, url string, ip string, date string, content_type string, http binary, payload binary, payload_digest string"
UNREADABLE = "path string, place long, header string"
_FIELDS_AFTER_URL = {b"1": 4, b"2": 9}
_BATCH_BYTES = 1 << 23


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _arc_captures(path: str, content: bytes, unreadable: bool = False) -> Iterator[tuple]:
    """The records of an ARC file but the first, which describes the file; or the one that can't be read."""
    data, at, fields = _plain(content), 0, 0
    while at < len(data):
        end = data.find(b"\n", at)
        if end == at or data[at : end].isspace():
            at = end + 1
            continue
        line = data[at:end].rstrip(b"\r")
        parts = line.rsplit(b" ", fields or line.count(b" "))
        begin, body = end + 1, end + 1 + int(parts[-1]) if parts[-1].isdigit() else -1
        known = fields or _FIELDS_AFTER_URL.get(data[begin : max(body, 0)].split(b" ", 1)[0])
        dated = not fields or (len(parts) > fields and re.fullmatch(rb"\d{14}", parts[2]))
        if end < 0 or not begin <= body <= len(data) or not known or not dated:
            if unreadable:
                yield path, at, line.decode(errors="replace")
            return
        if fields and not unreadable:
            block = data[begin:body]
            http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            date = b"%b-%b-%bT%b:%b:%bZ" % tuple(parts[2][a:b] for a, b in ((0, 4), (4, 6), (6, 8), (8, 10), (10, 12), (12, 14)))
            name = str(UUID(bytes=md5(f"{path} {at}".encode()).digest(), version=4))
            url, ip, when, kind = (p.decode(errors="replace") for p in (parts[0], parts[1], date, parts[3]))
            yield name, url, ip, when, kind, http, payload, _digest(payload)
        fields, at = known, body


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of some million bytes of payload (the second column from the end)."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-2] or b"") + 200
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def arc_captures(archives: DataFrame) -> DataFrame:
    """One row per capture in ARC archives; `http` is its response header, `payload` what follows it."""
    schema = pa.schema([(n, pa.binary() if n in ("http", "payload") else pa.string()) for n in RECORD.replace(",", "").split()[::2]])

    def captured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for p, c in zip(b.column(0).to_pylist(), b.column(1)) for r in _arc_captures(p, c.as_py()))
        yield from _batches(rows, schema)

    return archives.select("path", "content").mapInArrow(captured, RECORD)


def unreadable_records(archives: DataFrame) -> DataFrame:
    """The record at which the reading of an archive had to stop: `path`, `place` in the file and `header` line."""
    schema = pa.schema([("path", pa.string()), ("place", pa.int64()), ("header", pa.string())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for p, c in zip(batch.column(0).to_pylist(), batch.column(1)) for r in _arc_captures(p, c.as_py(), unreadable=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return archives.select("path", "content").mapInArrow(listed, UNREADABLE)


def with_revisits(captures: DataFrame, order: Column) -> DataFrame:
    """Adds `refers_to`: the `record_id` of the first capture, by `order`, with the same payload; null for that one."""
    answer = F.length("http") > 0
    firsts = captures.groupBy("payload_digest").agg(F.min(F.when(answer, F.struct(order.alias("place"), "record_id")))["record_id"].alias("first"))
    first = F.when(answer & (F.col("first") != F.col("record_id")), F.col("first"))
    return captures.join(firsts, "payload_digest").withColumn("refers_to", first).select(*captures.columns, "refers_to")


def write_warc(captures: DataFrame, path: str) -> None:
    """Writes captures as gzipped WARC files, a response, revisit or resource record each."""

    def record(row: dict) -> bytes:
        again = row["refers_to"]
        block = row["http"] + b"\r\n\r\n" + (b"" if again else row["payload"]) if row["http"] else row["payload"]
        fields = {
            "WARC-Type": "revisit" if again else "response" if row["http"] else "resource",
            "WARC-Record-ID": f"<urn:uuid:{row['record_id']}>",
            "WARC-Date": row["date"],
            "WARC-Target-URI": row["url"],
            "WARC-IP-Address": row["ip"],
            "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
            "WARC-Block-Digest": f"sha1:{_digest(block)}",
            "Content-Type": "application/http; msgtype=response" if row["http"] else row["content_type"],
            "Content-Length": str(len(block)),
        }
        if again:
            fields |= {"WARC-Refers-To": f"<urn:uuid:{again}>", "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
        return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([record(r) for r in batch.to_pylist()], pa.binary())], ["record"])

    # A WARC record ends with two line ends, so records are the lines of a text file parted by those.
    lines = captures.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


_FIELD = re.compile(rb"^([^:\r\n]+): *([^\r\n]*)", re.M)
WARC_RECORD = "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, http string, payload binary, payload_bytes long"


def _warc_records(content: bytes) -> Iterator[tuple]:
    data, at = _plain(content), 0
    while (head := data.find(b"\r\n\r\n", at)) > 0:
        fields = {k.lower(): v.decode(errors="replace") for k, v in _FIELD.findall(data[at:head])}
        end = head + 4 + int(fields[b"content-length"])
        block = data[head + 4 : end]
        http, _, payload = block.partition(b"\r\n\r\n") if fields[b"content-type"].startswith("application/http") else (b"", b"", block)
        again = fields.get(b"warc-refers-to")
        lengths = {k.lower(): v for k, v in _FIELD.findall(http)}
        size = int(lengths.get(b"content-length", len(payload))) if again else len(payload)
        bare = lambda name: name and name.removeprefix("<urn:uuid:").removesuffix(">")
        yield (
            bare(fields[b"warc-record-id"]), fields[b"warc-type"], fields.get(b"warc-target-uri"), fields[b"warc-date"], bare(again),
            fields[b"warc-payload-digest"].removeprefix("sha1:"), http.decode(errors="replace"), None if again else payload, size,
        )
        at = end + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files; a revisit has no payload, but its size and digest."""
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in WARC_RECORD.replace(",", "").split()[::2]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((r for b in batches for c in b.column(0) for r in _warc_records(c.as_py())), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, WARC_RECORD)
