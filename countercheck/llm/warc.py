"""Parse WARC records (ISO 28500), verify their digests, and read and write archives as DataFrames.

DataFrames store each record in the binary column `record`: its header and content block, without
the two CRLFs that terminate it in a file.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"

_RECORD_END = "\r\n\r\n"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A start line, ordered header fields and a body. WARC and HTTP share this format."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Message":
        """Parse a message and unfold its fields. Raises ValueError if no blank line ends the header."""
        separator = _BLANK_LINE.search(raw)
        if not separator:
            raise ValueError("the header has no end")
        first_line, *lines = (
            raw[: separator.start()].decode(errors="backslashreplace").split("\n")
        )
        fields = []
        for line in lines:
            if line.startswith((" ", "\t")) and fields:
                fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields.append((name.strip(), value.strip()))
        return cls(first_line.strip(), fields, raw[separator.end() :])

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def to_bytes(self) -> bytes:
        """Serialise the message, percent-encoding control characters to prevent header injection."""
        lines = [self.first_line]
        for name, value in self.fields:
            lines.append(
                f"{name}: {_CONTROL_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
            )
        return ("\r\n".join(lines) + _RECORD_END).encode() + self.body


def parse_record(raw: bytes) -> Message:
    """Parse a record and truncate its block to Content-Length. Raises ValueError if malformed."""
    if not raw.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    record = Message.parse(raw)
    length = _content_length(record)
    if length > len(record.body):
        raise ValueError("the block is cut short")
    return record._replace(body=record.body[:length])


def digest(data: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(labelled_digest: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against `data`. Returns None if it is missing or unsupported."""
    algorithm, _, expected = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )
    return expected.upper().rstrip("=") in encoded_digests


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into (archive, offset, record) rows.

    A task holds one raw file in memory and decompresses it record by record. `offset` is in
    uncompressed bytes. Each corrupt section yields one row with a null record, and reading resumes
    at the next record.
    """

    def extract_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"archive": pa.string(), "offset": pa.int64(), "record": pa.binary()}
        )
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for offset, record in _iter_records(content.as_buffer()):
                    rows.append(
                        {"archive": archive, "offset": offset, "record": record}
                    )
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(
        extract_records, "archive string, offset long, record binary"
    )


def write_archives(
    records: DataFrame, path: str, records_per_file: int = 50_000
) -> None:
    """Write the non-null records as gzipped WARC files to the new directory `path`.

    Spark's text writer passes the bytes through, so files are committed like any other output.
    """
    lines = records.filter("record IS NOT NULL").select(F.col("record").cast("string"))
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=_RECORD_END)


def _content_length(record: Message) -> int:
    value = record.by_name().get("content-length", "")
    if not (value.isascii() and value.isdigit() and len(value) < 19):
        raise ValueError("no valid Content-Length")
    return int(value)


def _iter_records(content: pa.Buffer) -> Iterator[tuple[int, bytes | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset, in_corrupt_section = 0, False
    try:
        while line := stream.readline():
            if line.strip():
                record = _read_record(line, stream)
                if record or not in_corrupt_section:
                    yield offset, record
                in_corrupt_section = record is None
            offset = stream.tell()
    except (EOFError, OSError, zlib.error):
        yield offset, None


def _read_record(first_line: bytes, stream: io.BufferedIOBase) -> bytes | None:
    if not first_line.startswith(b"WARC/"):
        return None
    chunks = [first_line]
    while chunks[-1].strip(b"\r\n"):
        chunks.append(stream.readline())
    try:
        remaining = _content_length(Message.parse(b"".join(chunks)))
    except ValueError:
        return None
    while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return None if remaining else b"".join(chunks)
