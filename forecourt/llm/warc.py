"""Read web archives (WARC, ISO 28500) into a DataFrame with one row per record.

Plain and gzip-compressed archives are streamed record by record. Corrupt input never fails the
job: a malformed or truncated record gets a message in ``error``, and parsing resumes at the next
record.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, input_file_name, lit, lower

from forecourt.llm.arrays import Batches, map_batches
from forecourt.llm.storage import resolve_file_system

# Maps output column names to WARC header fields.
_WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "fetched_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = (
    "".join(f"{name} string, " for name in _WARC_HEADER_FIELDS)
    + "status int, headers array<struct<name: string, value: string>>, payload binary, error string"
)
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 2**20
_BATCH_BYTES = 2**22


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path``. See ``parse_warc`` for the output schema."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(input_file_name().alias("uri"))
    )
    return _normalise_records(
        map_batches(
            files,
            lambda batches: _parse_archives(_open_archive_files(batches)),
            _RECORD_SCHEMA,
        )
    )


def parse_warc(archives: DataFrame, column: str = "content") -> DataFrame:
    """Parse the WARC archives in a binary column. Null and empty values yield no records.

    Output columns: ``record_id, record_type, url, fetched_at, profile, payload_digest, truncated``
    from the WARC header; ``status, headers, payload`` from the HTTP response (any other block goes
    entirely into ``payload``); and ``error``. Missing fields and unparseable dates are null.
    Payloads keep their original content and transfer encodings.
    """
    contents = archives.select(col(column).cast("binary").alias("content")).dropna()
    return _normalise_records(
        map_batches(
            contents,
            lambda batches: _parse_archives(_open_archive_buffers(batches)),
            _RECORD_SCHEMA,
        )
    )


def _normalise_records(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "record_type": lower("record_type"),
            "url": btrim("url", lit("<>")),
            "fetched_at": col("fetched_at").try_cast("timestamp_ntz"),
        }
    )


def _open_archive_files(batches: Batches) -> Iterator[BinaryIO]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        file_system, path = resolve_file_system(uri)
        with file_system.open_input_stream(path, compression=None) as stream:
            yield stream


def _open_archive_buffers(batches: Batches) -> Iterator[BinaryIO]:
    return (
        io.BytesIO(content.as_py()) for batch in batches for content in batch["content"]
    )


def _parse_archives(archives: Iterable[BinaryIO]) -> Iterator[Iterable]:
    rows, batch_bytes = [], 0
    for fields, block, error in (
        record for archive in archives for record in _iter_records(archive)
    ):
        is_response = fields.get("warc-type", "").lower() in ("response", "revisit")
        message = _parse_http_response(block) if is_response else (None, None, block)
        rows.append((*map(fields.get, _WARC_HEADER_FIELDS.values()), *message, error))
        if (batch_bytes := batch_bytes + len(block) + 1024) >= _BATCH_BYTES:
            yield zip(*rows, strict=True)
            rows, batch_bytes = [], 0
    if rows:
        yield zip(*rows, strict=True)


def _iter_records(
    archive: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    stream = io.BufferedReader(archive)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        skipping = False
        while line := stream.readline(_READ_BYTES):
            if _VERSION_LINE.fullmatch(line):
                yield (record := _read_record(stream))
                skipping = record[2] is not None
            elif line.strip() and not skipping:
                yield {}, b"", "bytes outside any record"
                skipping = True
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, b"", "the compressed stream is damaged"


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, str | None]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    fields = {name.lower(): value for name, value in _parse_headers(lines, "utf-8")}
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        return fields, b"", "no valid Content-Length"
    # Read in chunks so that a corrupt Content-Length cannot trigger a huge allocation.
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return (
        fields,
        b"".join(chunks),
        "the archive ends inside the record" if remaining else None,
    )


def _parse_http_response(block: bytes) -> tuple[int | None, list | None, bytes]:
    if not (status := _STATUS_LINE.match(block)):
        return None, None, block
    head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return (
        int(status[1]),
        _parse_headers(head.splitlines()[1:], "latin-1"),
        b"".join(payload),
    )


def _parse_headers(lines: Iterable[bytes], encoding: str) -> list[tuple[str, str]]:
    """Parse header fields in order. A leading space or tab marks a continuation line."""
    fields = []
    for line in (line.decode(encoding, "replace") for line in lines):
        name, colon, value = line.partition(":")
        if fields and line.startswith((" ", "\t")):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif colon:
            fields.append((name.strip(), value.strip()))
    return fields
