"""Web archives (WARC 1.1) as a Spark data source, for reading and writing.

``spark.read.format("warc")`` plans one partition for each run of files, reads
each record's headers first and goes on to its payload only when the record
passes the filters on its headers and the schema asks for the payload.  The
writer compresses each record by itself and notes the compressed length in
the gzip header's ``sl`` field, so that readers can skip a record without
inflating it; archives without that field are read too.

Paths are local ones or URIs that pyarrow can open (``file``, ``s3``, ``gs``,
``hdfs``), and must mean the same on all machines.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

# Header of each text column of the source.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
FILE_BYTES = 256 << 20
PARTITION_BYTES = 128 << 20
_CHUNK = 1 << 16
_UNKNOWN = 0xFFFFFFFF


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write to a new folder")
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", FILE_BYTES)))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality, ``in`` and prefix filters on header columns."""
        for f in filters:
            if isinstance(f, EqualTo | In | StringStartsWith) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                kind = "start" if isinstance(f, StringStartsWith) else "in"
                self.tests.append((f.attribute[0], kind, tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files in order of name, put together up to a size; a larger file is a partition of its own."""
        system, root = open_path(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        plan, size = [], PARTITION_BYTES
        for info in sorted((x for x in found if x.is_file and x.base_name[0] not in "._"), key=lambda x: x.path):
            if size + info.size > PARTITION_BYTES:
                plan.append(Files([]))
                size = 0
            plan[-1].paths.append(info.path)
            size += info.size
        return plan or [Files([])]

    def passes(self, headers: dict[str, str]) -> bool:
        for column, kind, values in self.tests:
            value = headers.get(HEADERS[column].lower())
            if value is None or not (value in values if kind == "in" else value.startswith(values)):
                return False
        return True

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = open_path(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for headers, length, payload in read_records(file, self.passes, "payload" in self.columns):
                    row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                    yield tuple((row | {"payload_bytes": length, "payload": payload})[c] for c in self.columns)


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden files, which take their names when all tasks are done; files of failed tasks are never read."""

    def __init__(self, path: str, file_bytes: int) -> None:
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = open_path(self.path)
        system.create_dir(root, recursive=True)
        names, file = [], None
        for batch in iterator:
            for row in (row for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
                if file is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{root}/_{names[-1]}", compression=None)
                file.write(record(row))
                if file.tell() >= self.file_bytes:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = open_path(self.path)
        for name in (name for m in messages if m for name in m.names):
            system.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, root = open_path(self.path)
        for name in (name for m in messages if m for name in m.names):
            system.delete_file(f"{root}/_{name}")


def record(row: dict) -> bytes:
    """A row as one compressed record; a revisit carries the HTTP headers alone."""
    payload = row.get("payload") or b""
    length = row.get("payload_bytes")
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload) if length is None else length}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row.get(column) is not None:
            lines.append(f"{header}: {re.sub(r'[\r\n]+', ' ', row[column])}")
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    head = "\r\n".join(lines).encode()
    # The headers are a deflate block of their own, so that they can be read without the payload.
    pack = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = pack.compress(head + http) + pack.flush(zlib.Z_FULL_FLUSH)
    body += pack.compress(block[len(http) :] + b"\r\n\r\n") + pack.flush()
    whole = head + block + b"\r\n\r\n"
    total = 24 + len(body) + 8
    skip = (total, len(whole)) if max(total, len(whole)) < _UNKNOWN else (_UNKNOWN, _UNKNOWN)
    start = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, *skip)
    return start + body + struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF)


class _Plain:
    """Bytes of records that aren't compressed."""

    def __init__(self, file) -> None:
        self.file, self.back = file, b""

    def read(self, size: int) -> bytes:
        return self.file.read(size)

    def take(self, size: int) -> bytes:
        """The next bytes: those that were given back first."""
        got, self.back = self.back[:size], self.back[size:]
        return got + self.read(size - len(got)) if len(got) < size else got

    def skip(self, size: int) -> None:
        size -= len(self.take(min(size, len(self.back))))
        self.file.seek(self.file.tell() + size)

    def next(self) -> None:
        """To the next record."""


class _Gzip(_Plain):
    """Inflated bytes of gzip members; a record with a noted length is left without inflating the rest of it."""

    def __init__(self, file) -> None:
        super().__init__(file)
        self.size = file.size()
        self.begin(0)

    def begin(self, at: int) -> None:
        self.inflate, self.packed, self.back, self.end = zlib.decompressobj(31), b"", b"", None
        self.file.seek(at)
        start = self.file.read(24)
        if start[3:4] == b"\x04" and start[12:14] == b"sl":
            total = struct.unpack("<I", start[16:20])[0]
            self.end = at + total if total != _UNKNOWN else None
        self.file.seek(at)

    def read(self, size: int) -> bytes:
        parts = []
        while size and not self.inflate.eof:
            self.packed = self.packed or self.file.read(4096 if size <= 1024 else _CHUNK)
            got = self.inflate.decompress(self.packed, size)
            if not (got or self.packed):
                break
            self.packed = self.inflate.unconsumed_tail
            parts.append(got)
            size -= len(got)
        return b"".join(parts)

    def skip(self, size: int) -> None:
        while size and self.end is None and (got := self.take(min(size, _CHUNK))):
            size -= len(got)

    def next(self) -> None:
        if self.end is None:
            self.back = self.take(5)[4:] + self.back  # after the record's two line ends, does the member go on?
            if self.back:
                return
            self.end = self.file.tell() - len(self.inflate.unused_data)
        self.begin(min(self.end, self.size))


def read_records(file, passes, with_payload: bool) -> Iterator[tuple[dict[str, str], int, bytes | None]]:
    """The headers, full payload length and payload (null for a revisit or if not wanted) of each record that passes."""
    packed = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    source = _Gzip(file) if packed else _Plain(file)
    while (headers := _headers(source)) is not None:
        left = int(headers.get("content-length", 0))
        if passes(headers):
            length, payload = left, None
            if headers.get("content-type", "").startswith("application/http"):
                http = b""
                while left and b"\r\n\r\n" not in http and (got := source.take(min(left, 1024))):
                    http, left = http + got, left - len(got)
                http, _, more = http.partition(b"\r\n\r\n")
                source.back, left = more + source.back, left + len(more)
                noted = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                length = int(noted[1]) if noted else left
            if with_payload and headers.get("warc-type") != "revisit":
                payload, left = source.take(left), 0
            yield headers, length, payload
        source.skip(left)
        source.next()


def _headers(source: _Plain) -> dict[str, str] | None:
    """A record's headers, by their names in lower case; none at the end of the file."""
    data = b""
    while b"\r\n\r\n" not in data:
        if not (got := source.take(1024)):
            return None
        data = (data + got).lstrip(b"\r\n")
    head, _, source.back = data.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of all archives under a folder; leave ``payload`` out of ``columns`` to skip the payloads.

    Switches on the session's filter pushdown for Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Writes each row as a record under a new folder; columns as in ``SCHEMA``, ``record_type`` is needed."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)
