"""Read and write WARC files (ISO 28500). The ``record`` column holds one record's raw bytes."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kentro import storage
from kentro.arrow import arrow_schema
from kentro.llm import task_files
from kentro.llm.corpus import rows_to_record_batch
from kentro.operators.skew import get_task_count
from kentro.sinks.files import require_path_absent

GZIP_MAGIC = b"\x1f\x8b"

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_READ_CHUNK_BYTES = 16 << 20
_RECORDS_SCHEMA = "path string, record_no bigint, record binary"


class Headers(list):
    """``(name, value)`` pairs in their original order. Duplicate names are allowed."""

    def get(self, name: str, default: str | None = None) -> str | None:
        return next(self.get_all(name), default)

    def get_all(self, name: str) -> Iterator[str]:
        name = name.lower()
        return (value for key, value in self if key.lower() == name)

    def as_json(self) -> dict[str, str | list[str]]:
        values_by_name = {}
        for name, value in self:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in values_by_name.items()
        }


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or an HTTP message into its start line, headers and body."""
    head, *body = _BLANK_LINE_RE.split(message, maxsplit=1)
    try:
        text = head.decode()
    except UnicodeDecodeError:
        text = head.decode("latin-1")
    start_line, *header_lines = _HEADER_FOLD_RE.sub(" ", text).split("\n")
    fields = (line.partition(":") for line in header_lines)
    headers = Headers(
        (name.strip(), value.strip()) for name, colon, value in fields if colon
    )
    return start_line.strip(), headers, b"".join(body)


def parse_record(record: bytes) -> tuple[Headers, bytes]:
    """Return a record's headers and content block. Raise ``ValueError`` if it is malformed."""
    version, headers, body = split_message(record)
    length = _parse_content_length(headers)
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    if length is None:
        raise ValueError("no valid Content-Length")
    if length > len(body):
        raise ValueError("truncated block")
    return headers, body[:length]


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, adding Content-Length, omitting null headers and escaping CR and LF."""
    fields = [(name, value) for name, value in headers if value is not None]
    lines = ["WARC/1.1", *map(": ".join, fields), f"Content-Length: {len(block)}"]
    head = "\r\n".join(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return b"".join([head.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def digest(data: bytes) -> str:
    """Return the ``sha1:``-prefixed Base32 digest that web archives use to identify content."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(data: bytes, declared_digest: str | None) -> bool | None:
    """Check data against a Base32 or hex digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
    return value.rstrip("=") in encoded_digests


def read_warc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or gzipped WARC files as ``path``, ``record_no`` and ``record``.

    Files are streamed, so they may be of any size. Non-WARC bytes and truncated records are
    returned as rows for ``parse_record`` to reject. If the gzip stream is corrupt, the file's
    last row has a null record.
    """
    output_schema = arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record_no, record in enumerate(_iter_file_records(path)):
                rows.append((path, record_no, record))
                buffered_bytes += len(record or b"")
                if buffered_bytes >= _READ_CHUNK_BYTES:
                    yield rows_to_record_batch(rows, output_schema)
                    rows, buffered_bytes = [], 0
        yield rows_to_record_batch(rows, output_schema)

    files = spark.read.format("binaryFile").load(paths).select("path")
    return files.repartition(get_task_count(spark), "path").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def write_warc(
    records: DataFrame, output_dir: str, target_file_bytes: int = 1 << 30
) -> DataFrame:
    """Write the ``record`` values to ``data/`` in a new directory, each as a gzip member.

    Returns the ``index`` table stored alongside them: the other input columns plus each record's
    ``file``, ``offset`` and ``length``, which replace input columns of the same name. A null
    record is indexed with length 0. No shuffle is needed. Only files listed in the index are
    valid; a failed task may leave orphan files.
    """
    spark = records.sparkSession
    require_path_absent(spark, output_dir)
    data_dir = storage.qualify_path(spark, f"{output_dir}/data")
    records = records.drop("file", "offset", "length")
    location_fields = StructType.fromDDL("file string, offset bigint, length bigint")
    schema = StructType([*records.drop("record").schema, *location_fields])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            file_name, sink = task_files.create(data_dir, ".warc.gz")
            with sink:
                for batch in chain([first_batch], batches):
                    yield _write_batch(batch, file_name, sink)
                    if sink.tell() >= target_file_bytes:
                        break

    records.mapInArrow(write_partition, schema).write.parquet(f"{output_dir}/index")
    return spark.read.schema(schema).parquet(f"{output_dir}/index")


def _write_batch(
    batch: pa.RecordBatch, file_name: str, sink: pa.NativeFile
) -> pa.RecordBatch:
    offsets, lengths = [], []
    for record in batch["record"].to_pylist():
        offsets.append(sink.tell())
        lengths.append(
            sink.write(gzip.compress(record, compresslevel=1, mtime=0)) if record else 0
        )
    return (
        batch.drop_columns("record")
        .append_column("file", pa.array([file_name] * len(batch), pa.string()))
        .append_column("offset", pa.array(offsets, pa.int64()))
        .append_column("length", pa.array(lengths, pa.int64()))
    )


def _parse_content_length(headers: Headers) -> int | None:
    value = headers.get("Content-Length", "")
    return int(value) if re.fullmatch(r"[0-9]{1,18}", value) else None


def _iter_file_records(path: str) -> Iterator[bytes | None]:
    with io.BufferedReader(task_files.open_file(path), 1 << 20) as file:
        is_gzip = file.peek(2).startswith(GZIP_MAGIC)
        try:
            yield from _iter_stream_records(
                gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _iter_stream_records(stream: BinaryIO) -> Iterator[bytes]:
    parts = []
    for line in stream:
        if line.startswith(b"WARC/") and parts:
            yield b"".join(parts)
            parts = []
        if line.strip(b"\r\n"):
            parts.append(line)
        elif parts:
            parts.append(line)
            version, headers, _ = split_message(b"".join(parts))
            remaining = (
                _parse_content_length(headers) if version.startswith("WARC/") else None
            )
            while remaining and (
                chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))
            ):
                parts.append(chunk)
                remaining -= len(chunk)
            yield b"".join([*parts, b"\r\n\r\n" if remaining == 0 else b""])
            parts = []
    if parts:
        yield b"".join(parts)
