"""WARC archives as a Spark data source, and archiving of captured pages.

Writing: each task writes one archive in which every record is a gzip member of
its own; the driver gives the finished files their final names, so a failed or
repeated task leaves nothing that a reader would take for a record.

Reading: archives are cut into byte ranges.  A task looks for the gzip magic in
its range, accepts a candidate only if it inflates to a WARC header, and then
follows the members one after another.  It owns the records that start inside
its range and reads the last of them to its end, so every record is read once
wherever the cuts fall.

Defined results: a null page text is an empty payload; a null url is an empty
target; repeated rows with the largest page id of their payload all stay
responses; an empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from pressroom.llm.common import columns_of
from pressroom.session import fresh_path

#: Payloads below this size are stored again instead of referring to an equal one.
MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 64 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_VERSION = b"WARC/1."
#: Headers are inflated by so many bytes at a time.
HEAD_BYTES = 4096
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id STRING, target_uri STRING, record_type STRING, refers_to STRING, "
    "payload_digest STRING, payload_bytes BIGINT, payload BINARY"
)
_ARROW_SCHEMA = pa.schema(
    [(c, pa.string()) for c in ("record_id", "target_uri", "record_type", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def encode_record(record: dict, written_at: str) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP header of its payload and drops the payload."""
    revisit = record["record_type"] == "revisit"
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {record['payload_bytes']}\r\n\r\n"
    ).encode()
    block = http if revisit else http + record["payload"]
    header = [
        "WARC/1.1",
        f"WARC-Type: {record['record_type']}",
        f"WARC-Record-ID: <{record['record_id']}>",
        f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', record['target_uri'])}",
        f"WARC-Date: {written_at}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(record['payload_digest'])).decode()}",
    ]
    if revisit:
        header += [f"WARC-Refers-To: <{record['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    header += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    gzip = zlib.compressobj(4, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(header).encode() + block + b"\r\n\r\n") + gzip.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def decode_record(data: bytes) -> dict:
    """The record in an inflated gzip member."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    refers_to = fields.get("warc-refers-to")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "target_uri": fields.get("warc-target-uri", ""),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and refers_to.strip("<>"),
        "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
        "payload_bytes": int(_fields(http).get("content-length", len(payload))),
        "payload": payload,
    }


def _inflate(source, start: int) -> tuple[bytes, int]:
    """The gzip member at ``start``, inflated, and where the next one starts."""
    source.seek(start)
    gzip, parts, position = zlib.decompressobj(31), [], start
    while not gzip.eof:
        chunk = source.read(READ_BYTES)
        if not chunk:
            raise EOFError(f"the gzip member at byte {start} is cut off")
        parts.append(gzip.decompress(chunk))
        position += len(chunk)
    return b"".join(parts), position - len(gzip.unused_data)


def _is_record(source, start: int) -> bool:
    """Whether a member at ``start`` inflates to a WARC header, however long, with a type and a length."""
    source.seek(start)
    gzip, head, data = zlib.decompressobj(31), bytearray(), b""
    while (end := head.find(b"\r\n\r\n", max(0, len(head) - HEAD_BYTES - 3))) < 0:
        data = data or source.read(HEAD_BYTES)
        try:
            more = gzip.decompress(data, HEAD_BYTES)
        except zlib.error:
            return False
        if gzip.eof and not more or not data and not more:
            return False
        head += more
        data = gzip.unconsumed_tail
        if not head.startswith(WARC_VERSION[: len(head)]):
            return False
    return b"\r\nWARC-Type:" in head[:end] and b"\r\nContent-Length:" in head[:end]


def first_record(source, start: int, end: int) -> int | None:
    """Where the first record of the byte range starts, or None."""
    at = start
    while at < end:
        source.seek(at)
        chunk = source.read(min(READ_BYTES, end - at) + len(GZIP_MAGIC) - 1)
        found = chunk.find(GZIP_MAGIC)
        while found >= 0:
            if _is_record(source, at + found):
                return at + found
            found = chunk.find(GZIP_MAGIC, found + 1)
        at += READ_BYTES
    return None


def records_in_range(source, start: int, end: int, size: int) -> Iterator[dict]:
    """The records that start in ``[start, end)``."""
    at = first_record(source, start, min(end, size))
    while at is not None and at < min(end, size):
        data, at = _inflate(source, at)
        yield decode_record(data)


@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    end: int
    size: int


@dataclass
class ArchiveFile(WriterCommitMessage):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, split_bytes: int) -> None:
        self.path, self.split_bytes = path, split_bytes

    def partitions(self) -> list[ByteRange]:
        store, root = pafs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(pafs.FileSelector(root)) if f.base_name.endswith(".warc.gz")]
        return [
            ByteRange(f.path, start, start + self.split_bytes, f.size)
            for f in sorted(files, key=lambda f: f.path)
            if not f.base_name.startswith("_")
            for start in range(0, f.size, self.split_bytes)
        ] or [ByteRange("", 0, 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if not partition.size:
            return
        store, _ = pafs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with store.open_input_file(partition.path) as source:
            for record in records_in_range(source, partition.start, partition.end, partition.size):
                rows.append(record)
                held += len(record["payload"])
                if held >= BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path
        self.written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, root = pafs.FileSystem.from_uri(path)
        store.create_dir(root, recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveFile:
        store, root = pafs.FileSystem.from_uri(self.path)
        path = f"{root}/_writing-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 256):
                    for record in batch.slice(start, 256).to_pylist():
                        out.write(encode_record(record, self.written_at))
        return ArchiveFile(path)

    def commit(self, messages: list[ArchiveFile | None]) -> None:
        store, root = pafs.FileSystem.from_uri(self.path)
        for done in filter(None, messages):
            store.move(done.path, f"{root}/{done.path.rpartition('/_writing-')[2]}")

    def abort(self, messages: list[ArchiveFile | None]) -> None:
        store, _ = pafs.FileSystem.from_uri(self.path)
        for done in filter(None, messages):
            store.delete_file(done.path)


class WarcDataSource(DataSource):
    """``format("warc")``; option ``split_bytes`` sets the size of the byte ranges."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], int(self.options.get("split_bytes", SPLIT_BYTES)))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def write_archives(records: DataFrame, path: str) -> None:
    """Write records (columns of ``RECORD_SCHEMA``) as WARC archives into the new folder ``path``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in a folder, as ``RECORD_SCHEMA``."""
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("split_bytes", split_bytes).load(path)


def capture_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages (``page_id, url, html``) as WARC records.

    Of pages with the same payload of at least ``min_revisit_bytes``, the one
    with the largest page id is the response and the others revisit it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select(
        "page_id",
        F.coalesce("url", F.lit("")).alias("target_uri"),
        F.sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    repeated = (
        captured.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", "kept")
    )
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    revisits = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    return captured.join(repeated, "payload_digest", "left").select(
        urn("page_id").alias("record_id"),
        "target_uri",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, urn("kept")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records as read back from the archives.

    Size and digest of a response are measured on the payload that was read;
    those of a revisit are the ones its record states.
    """
    path = fresh_path(spark, "warc")
    write_archives(capture_records(columns_of(spark, folder, "pages", "page_id", "url", "html")), path)
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    response = F.col("record_type") == "response"
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
