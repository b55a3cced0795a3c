"""WARC archives as a Spark data source, named ``warc``, for reading and appending.

Archives are compressed record by record. The writer notes each record's compressed length in the
gzip header, so that the reader can step over a record without inflating it; without that note it
inflates to the record's end, but keeps nothing. Comparisons of record type and header columns with
constants are pushed into the reader, which parses a record's headers first and takes its payload only
if they match. Files are planned into partitions by size; a file is never split.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

from rivulet.llm.storage import shared_path, stored

SCHEMA = "record_id STRING, record_type STRING, target_uri STRING, date STRING, refers_to STRING, payload_digest STRING, payload_bytes BIGINT, payload BINARY"
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date", "refers_to": "WARC-Refers-To"}
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
LEAST_DUPLICATE = 1000


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    name: str | None


def _clean(value: str) -> str:
    """A header value on one line: control characters and spaces as percent escapes."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(row: dict) -> bytes:
    """One WARC record as a gzip member. A response holds HTTP headers and the payload, a revisit only
    the headers; both tell the payload's length and digest."""
    body = (row["payload"] or b"") if row["record_type"] == "response" else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    lines = ["WARC/1.1", *(f"{name}: {_clean(row[c])}" for c, name in HEADERS.items() if row[c] is not None)]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['payload_digest'])).decode()}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(body)}", "", ""]
    record = b"".join(["\r\n".join(lines).encode(), http, body, b"\r\n\r\n"])
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    data = deflate.compress(record) + deflate.flush()
    total = 10 + 2 + 12 + len(data) + 8
    extra = struct.pack("<H2sHII", 12, b"sl", 8, total, len(record) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04" + bytes(6) + extra + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


class Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path, self.run = path, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write one file, under its final name only once it is whole."""
        fs, folder = pafs.FileSystem.from_uri(self.path)
        name, out = f"{self.run}-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for i in range(len(batch)):
                out = out or fs.open_output_stream(f"{folder}/_{name}", compression=None)
                out.write(record_bytes(batch.slice(i, 1).to_pylist()[0]))
        if out is None:
            return Written(None)
        out.close()
        fs.move(f"{folder}/_{name}", f"{folder}/{name}")
        return Written(name)

    def _drop(self, keep: set[str | None]) -> None:
        """Delete the files of this run's lost or repeated tasks."""
        fs, folder = pafs.FileSystem.from_uri(self.path)
        for f in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
            if f.base_name.lstrip("_").startswith(self.run) and f.base_name not in keep:
                fs.delete_file(f.path)

    def commit(self, messages: list[Written | None]) -> None:
        self._drop({m.name for m in messages if m})

    def abort(self, messages: list[Written | None]) -> None:
        self._drop(set())


class Reader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        fs, folder = pafs.FileSystem.from_uri(self.path)
        found = fs.get_file_info(pafs.FileSelector(folder, recursive=True))
        plan, size = [Files([])], 0
        for f in sorted((f for f in found if f.is_file and re.fullmatch(r"[^_.].*\.warc(\.gz)?", f.base_name)), key=lambda f: f.path):
            if plan[-1].paths and size + f.size > PARTITION_BYTES:
                plan, size = [*plan, Files([])], 0
            plan[-1].paths.append(f.path)
            size += f.size
        return plan

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as f:
                for row in records(f, self.wanted, self.payload):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


ARROW = pa.schema([(c, {"STRING": pa.string(), "BIGINT": pa.int64(), "BINARY": pa.binary()}[t]) for c, t in (x.split() for x in SCHEMA.split(", "))])


class Member:
    """The text of one record, inflated as far as it is asked for. Plain files are one long member."""

    def __init__(self, f, head: bytes):
        self.f, self.text, self.left = f, b"", None
        self.inflate = None
        if head[:2] == b"\x1f\x8b":
            self.inflate = zlib.decompressobj(31)
            if len(head) >= 24 and head[3] == 4 and head[12:14] == b"sl":
                self.left = struct.unpack("<I", head[16:20])[0]
        self.rest = head

    def _more(self) -> bool:
        data, self.rest = self.rest, b""
        if not data:
            data = self.f.read(1 << 16 if self.left is None else min(1 << 16, self.left))
        if self.left is not None:
            data, self.rest = data[: self.left], data[self.left :]
            self.left -= len(data)
        if not data or self.inflate and self.inflate.eof:
            self.rest = data + self.rest
            return False
        if self.inflate:
            self.text += self.inflate.decompress(data)
            self.rest = self.inflate.unused_data + self.rest
        else:
            self.text += data
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The text up to ``mark``, which is dropped; None at the end of the file."""
        while (at := self.text.find(mark)) < 0:
            if not self._more():
                return None
        out, self.text = self.text[:at], self.text[at + len(mark) :]
        return out

    def take(self, n: int, keep: bool) -> bytes:
        """The next ``n`` bytes, or nothing if they are only passed over."""
        parts, got = [], 0
        while got < n:
            if not self.text and not self._more():
                break
            part, self.text = self.text[: n - got], self.text[n - got :]
            got += len(part)
            parts += [part] * keep
        return b"".join(parts)

    def skip(self) -> bytes:
        """Go to the next member; returns what was already read of it."""
        if self.left is not None:
            while self.left > 0 and (data := self.f.read(min(1 << 20, self.left))):
                self.left -= len(data)
            return self.rest
        while not self.inflate.eof and self._more():
            self.text = b""
        return self.rest


def _fields(block: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines()
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def _hex_digest(value: str | None) -> str | None:
    kind, _, digest = (value or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return digest.lower() if len(digest) == 40 else base64.b32decode(digest.upper()).hex()


def records(f, wanted: dict[str, set], payload: bool) -> Iterator[dict]:
    """The records of an open archive whose headers match ``wanted``."""
    head = f.read(24)
    member = Member(f, head)
    while head or member.text:
        block = member.until(b"\r\n\r\n")
        if block is None:
            return
        fields = _fields(block.lstrip(b"\r\n"))
        row = {c: fields.get(name.lower()) for c, name in HEADERS.items()}
        left = int(fields.get("content-length", 0))
        if all(row[c] in values for c, values in wanted.items()):
            size = left
            if fields.get("content-type", "").startswith("application/http"):
                http = member.until(b"\r\n\r\n") or b""
                left -= len(http) + 4
                size = int(_fields(http).get("content-length", left))
            body = member.take(left, payload) if payload and row["record_type"] != "revisit" else None
            left -= left if body is not None else 0
            yield row | {"payload_digest": _hex_digest(fields.get("warc-payload-digest")), "payload_bytes": size, "payload": body}
        if member.inflate:
            head = member.skip()
            head += f.read(max(0, 24 - len(head)))
            member = Member(f, head)
        else:
            member.take(left + 4, False)


class WarcSource(DataSource):
    """Options: ``path``, a folder of archives; ``payload``, false to leave payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> Reader:
        return Reader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> Writer:
        fs, folder = pafs.FileSystem.from_uri(self.options["path"])
        fs.create_dir(folder)
        return Writer(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Register the source, and let Spark hand it filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive(pages: DataFrame, path: str) -> None:
    """Append a record for every row of ``pages(id, uri, text)`` to the archives at ``path``. Of equal
    payloads of at least 1000 bytes the one with the largest id is a response and the others revisit
    it; smaller ones are all responses. A null text is an empty payload, a null uri leaves its header
    out. Ids are unique; an empty table writes no archive."""
    use_warc(pages.sparkSession)
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # Payloads are grouped by digest alone, and move once, by id, so copies don't meet in one task.
    narrow = stored(pages.select("id", F.sha1(body).alias("payload_digest"), F.octet_length(body).cast("long").alias("payload_bytes")), "digests")
    large = narrow.where(F.col("payload_bytes") >= LEAST_DUPLICATE)
    first = large.groupBy("payload_digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = stored(large.join(stored(first.drop("n"), "first"), "payload_digest").where("id != first").select("id", "first"), "revisits")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    rows = pages.select("id", "uri", body.alias("payload")).join(again, "id", "left")
    rows.select(
        urn("id").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("uri").alias("target_uri"),
        F.lit("1970-01-01T00:00:00Z").alias("date"),
        urn("first").alias("refers_to"),
        F.sha1("payload").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    ).write.format("warc").option("path", path).mode("append").save()


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All ``pages`` written as WARC archives and read back: each page's payload length and digest,
    recomputed where the payload is stored, and the page that a revisit refers to."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    path = shared_path(spark, "warc")
    path = path if "://" in path or path.startswith("/") else os.path.abspath(path)
    archive(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("text")), path)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    read = spark.read.format("warc").option("path", path).load().where(F.col("record_type").isin("response", "revisit"))
    stored_body = F.col("record_type") == "response"
    return read.select(
        page("record_id").alias("page_id"),
        F.when(stored_body, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored_body, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
