"""Web archives (WARC 1.1): a Spark data source that writes and reads them.

    register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").schema("target_uri string, payload binary").load(folder)

Reading plans one partition for each large file or handful of small ones.
Filters on header columns are applied as soon as a record's header is parsed;
the block of a record that fails them is skipped, and so is every payload when
the schema has no payload column. In archives written here, skipped blocks
aren't even unpacked. Archives that a folder already has stay when some are added. Folders may be in any store that pyarrow
reaches by its URI.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    Not,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from quotaflow.llm.storage import stored

SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, payload_digest string, refers_to string,"
    " content_type string, payload_length long, payload binary"
)
#: Header fields by column.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_CONTENT = ("content_type", "payload_length", "payload")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "_manifest.json"
_OWN_NAME = re.compile(r"[0-9a-f]{32}\.warc\.gz")

# A gzip header's field for the sizes of its member, packed and unpacked, as the WARC standard suggests.
_SIZES = struct.Struct("<2sHII")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _header_value(value: str) -> str:
    """White space and control characters can't stand in a header, so they are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in value)


def format_record(row: dict) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header alone."""
    revisit = row["record_type"] == "revisit"
    payload = row.get("payload") or b""
    length = row.get("payload_length")
    http = "HTTP/1.1 200 OK\r\n" f"Content-Type: {_header_value(row.get('content_type') or 'text/html;charset=utf-8')}\r\n"
    http += f"Content-Length: {len(payload) if length is None else length}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{_header_value(row['record_id'])}>",
        "WARC-Date": row.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": row.get("target_uri") and _header_value(row["target_uri"]),
        "WARC-Payload-Digest": row.get("payload_digest") and f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": row.get("refers_to") and f"<{_header_value(row['refers_to'])}>",
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes, level: int) -> bytes:
    """A record as a gzip member that tells its own size, so that readers can jump over it."""
    plain = gzip.compress(record, level, mtime=0)
    head, extra = bytearray(plain[:10]), 2 + _SIZES.size
    head[3] |= 4
    sizes = _SIZES.pack(b"sl", 8, min(len(plain) + extra, 0xFFFFFFFF), len(record) & 0xFFFFFFFF)
    return bytes(head) + struct.pack("<H", _SIZES.size) + sizes + plain[10:]


def _member_size(head: bytes) -> int | None:
    """The packed size that a gzip header tells, if it does."""
    if len(head) < 12 + _SIZES.size or not head[3] & 4:
        return None
    name, _, size, _ = _SIZES.unpack_from(head, 12)
    return size if name == b"sl" and size < 0xFFFFFFFF else None


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's records to files of its own; only those a finished job lists are read."""

    def __init__(self, path: str, options: dict[str, str]):
        self.path = path
        self.file_bytes = int(options.get("maxFileBytes", 128 << 20))
        self.level = int(options.get("compressionLevel", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        files: list[str] = []
        out, size = None, 0
        try:
            for batch in iterator:
                for at in range(len(batch)):
                    row = batch.slice(at, 1).to_pylist()[0]
                    if out is None or size >= self.file_bytes:
                        if out:
                            out.close()
                        files.append(f"{uuid.uuid4().hex}.warc.gz")
                        out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                    # A gzip member for each record, so that readers can start at any of them.
                    member = gzip_member(format_record(row), self.level)
                    out.write(member)
                    size += len(member)
        finally:
            if out:
                out.close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = _store(self.path)
        listed = f"{folder}/{_MANIFEST}"
        files = _manifest(store, folder)
        if files is None:
            # Archives from elsewhere stay readable; files with names of this writer are left from jobs that failed.
            files = [name for name in _archives(store, folder) if not _OWN_NAME.fullmatch(name)]
        files += [name for message in messages if message for name in message.files]
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(listed) as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = _store(self.path)
        for message in messages:
            for name in message.files if message else []:
                store.delete_file(f"{folder}/{name}")


def _manifest(store: fs.FileSystem, folder: str) -> list[str] | None:
    if store.get_file_info(f"{folder}/{_MANIFEST}").type != fs.FileType.File:
        return None
    with store.open_input_stream(f"{folder}/{_MANIFEST}") as listed:
        return json.loads(listed.read())


def _archives(store: fs.FileSystem, folder: str) -> list[str]:
    """All archives in a folder and those below it, by their paths from there."""
    inside = store.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
    return [f.path[len(folder.rstrip("/")) + 1 :] for f in inside if f.path.endswith((".warc", ".warc.gz"))]


class _Files(InputPartition):
    def __init__(self, files: list[str]):
        self.files = files


def _passes(test: Filter, header: dict[str, str | None]) -> bool:
    if isinstance(test, Not):
        return not _passes(test.child, header)
    value = header[test.attribute[0]]
    if isinstance(test, IsNull):
        return value is None
    if value is None or isinstance(test, IsNotNull):
        return value is not None
    if isinstance(test, EqualTo):
        return value == test.value
    if isinstance(test, In):
        return value in test.value
    if isinstance(test, StringStartsWith):
        return value.startswith(test.value)
    return value.endswith(test.value) if isinstance(test, StringEndsWith) else test.value in value


def _on_header(test: Filter) -> bool:
    """Whether a record's header settles the test. Negated tests on a value don't count: SQL drops nulls there."""
    if isinstance(test, Not):
        return isinstance(test.child, (IsNull, IsNotNull)) and _on_header(test.child)
    known = (EqualTo, In, IsNull, IsNotNull, StringStartsWith, StringEndsWith, StringContains)
    return isinstance(test, known) and len(test.attribute) == 1 and test.attribute[0] in _HEADERS


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found: dict[str, str] = {}
    while line := stream.readline().strip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _columns(fields: dict[str, str]) -> dict[str, str | None]:
    header = {column: fields.get(name) for column, name in _HEADERS.items()}
    for column in ("record_id", "refers_to"):
        if header[column]:
            header[column] = header[column].removeprefix("<").removesuffix(">")
    if header["payload_digest"]:
        header["payload_digest"] = header["payload_digest"].removeprefix("sha1:")
    return header


def open_records(raw: BinaryIO, packed: bool) -> Iterator[tuple[BinaryIO, bool]]:
    """Streams of an archive's records, and whether one has a single record of which the rest needn't be read."""
    if not packed:
        yield io.BufferedReader(raw), False
        return
    at, single = 0, True
    while single and (head := raw.read(12 + _SIZES.size)):
        size = _member_size(head)
        single = size is not None
        raw.seek(at)
        yield gzip.GzipFile(fileobj=raw), single
        if single:
            at += size
            raw.seek(at)


def parse_records(stream: BinaryIO, columns: list[str], tests: list[Filter] = (), single: bool = False) -> Iterator[dict]:
    """The records of an uncompressed stream that pass the tests, with the given columns; with ``single`` only the first is looked at."""
    inner = set(_CONTENT) & set(columns)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        fields = _fields(stream)
        left = int(fields.get("content-length") or 0)
        row: dict = _columns(fields)
        if not all(_passes(test, row) for test in tests):
            if single:
                return
            stream.seek(left, 1)
            continue
        if inner:
            row |= {"content_type": fields.get("content-type"), "payload_length": left, "payload": None}
            if (row["content_type"] or "").startswith("application/http"):
                start = stream.tell()
                stream.readline()
                http = _fields(stream)
                left -= stream.tell() - start
                row |= {"content_type": http.get("content-type"), "payload_length": int(http.get("content-length") or left)}
            if "payload" in inner and row["record_type"] != "revisit":
                row["payload"] = stream.read(left)
                left = 0
        yield {name: row[name] for name in columns}
        if single:
            return
        stream.seek(left, 1)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, options: dict[str, str]):
        self.path = path
        self.columns = schema.names
        self.partition_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self.tests: list[Filter] = []
        if unknown := set(self.columns) - {*_HEADERS, *_CONTENT}:
            raise ValueError(f"a WARC record has no columns {sorted(unknown)}")

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            if _on_header(test):
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        store, folder = _store(self.path)
        if store.get_file_info(folder).type == fs.FileType.File:
            found = [store.get_file_info(folder)]
        else:
            listed = _manifest(store, folder)
            found = store.get_file_info([f"{folder}/{name}" for name in (_archives(store, folder) if listed is None else listed)])
        plan, size = [_Files([])], 0
        for file in sorted(found, key=lambda f: f.path):
            if plan[-1].files and size + file.size > self.partition_bytes:
                plan.append(_Files([]))
                size = 0
            plan[-1].files.append(file.path)
            size += file.size
        return plan

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.columns])
        store, _ = _store(self.path)
        rows, size = [], 0
        for path in partition.files:
            with store.open_input_file(path) as raw:
                for stream, single in open_records(raw, path.endswith(".gz")):
                    for row in parse_records(stream, self.columns, self.tests, single):
                        rows.append(row)
                        size += len(row.get("payload") or b"")
                        if len(rows) >= 10_000 or size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"], self.options)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32, upper case, as archives write it: 8 letters for each 40 bits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(records: DataFrame, newest: str, min_bytes: int = 0) -> DataFrame:
    """Add digest, length, record type and reference to rows with ``record_id`` and ``payload``.

    Among rows with equal payloads of at least ``min_bytes``, the one with the
    largest value of the column ``newest`` (unique, never null) is the
    response; the others become revisits of it and lose their payload. A null
    payload counts as empty. Columns that already have one of the new names are
    replaced.
    """
    records = records.drop("payload_digest", "payload_length", "record_type", "refers_to", "_copies")
    filled = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    measured = filled.withColumns(
        {"payload_digest": sha1_base32(F.col("payload")), "payload_length": F.length("payload").cast("long")}
    )
    # Written first, so that the join knows its size and can split the rows of a very common payload.
    repeated = stored(
        measured.where(F.col("payload_length") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max_by("record_id", newest).alias("refers_to"), F.count("*").alias("_copies"))
        .where(F.col("_copies") > 1)
        .drop("_copies"),
        "repeated-payloads",
    )
    revisit = F.col("refers_to").isNotNull() & (F.col("refers_to") != F.col("record_id"))
    return measured.join(repeated, "payload_digest", "left").withColumns(
        {
            "record_type": F.when(revisit, "revisit").otherwise("response"),
            "refers_to": F.when(revisit, F.col("refers_to")),
            "payload": F.when(~revisit, F.col("payload")),
        }
    )
