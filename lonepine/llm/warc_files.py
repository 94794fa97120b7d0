"""Executor-side I/O for the WARC source and sink: streaming archive reads and writes in chunks."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from lonepine.llm.chunks import DIGEST_STRUCT, RunningDigest

MAX_HEADER_BYTES = 1 << 24
BATCH_BYTES = 4 << 20
BUFFER_BYTES = 1 << 20
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
RECORD_END = b"\r\n\r\n"

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
READ_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "header": pa.string(),
        "http_header": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        **{field.name: field.type for field in DIGEST_STRUCT},
        "problem": pa.string(),
    }
)

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.I | re.M
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.I | re.M
)

Row = dict[str, Any]


def write_archive(
    pieces: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's (record_id, ends_early, data) rows as one gzip member per record.

    Output goes to a temporary file that is renamed once complete. A retried task writes the same
    bytes, and discards them if an earlier attempt has already committed the file.
    """
    rows = (
        row for batch in pieces for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    if (first_row := next(rows, None)) is None:
        return
    fs, path = _resolve_filesystem(folder)
    archive_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(temp_path, None, BUFFER_BYTES) as file:
        yield from _to_record_batches(
            _write_gzip_members(chain([first_row], rows), file, archive_name),
            INDEX_SCHEMA,
        )
    if fs.get_file_info(f"{path}/{archive_name}").is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, f"{path}/{archive_name}")


def read_archives(
    paths: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the chunks of all records in the files listed in a partition's ``path`` column."""
    archives = (path for batch in paths for path in batch["path"].to_pylist())
    rows = (
        row | {"archive": path}
        for path in archives
        for row in _read_file(path, chunk_bytes)
    )
    return _to_record_batches(rows, READ_CHUNK_SCHEMA)


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Row]:
    """Yield chunks from an uncompressed stream, resuming at the next version line after corruption."""
    error_reported = False
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            header = line + _read_header(stream, MAX_HEADER_BYTES)
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            if length_match:
                yield from _read_block(
                    stream, header, int(length_match[1]), chunk_bytes
                )
            else:
                yield _corrupt_record_row("no content length") | {
                    "header": header.decode(errors="replace")
                }
            error_reported = not length_match
        elif line.strip() and not error_reported:
            yield _corrupt_record_row("bytes outside any record")
            error_reported = True


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_gzip_members(
    rows: Iterable[tuple], file: pa.NativeFile, archive_name: str
) -> Iterator[Row]:
    for record_id, chunks in groupby(rows, itemgetter(0)):
        offset = file.tell()
        compressor = zlib.compressobj(wbits=GZIP_WINDOW)
        for _, ends_early, data in chunks:
            file.write(compressor.compress(data or b""))
            if ends_early:
                break
        file.write(compressor.compress(RECORD_END) + compressor.flush())
        length = file.tell() - offset
        yield {
            "record_id": record_id,
            "archive": archive_name,
            "offset": offset,
            "length": length,
        }


def _read_file(archive_path: str, chunk_bytes: int) -> Iterator[Row]:
    # Spark lists paths with their scheme but without the percent-encoding that a URI requires.
    fs, path = _resolve_filesystem(quote(archive_path, safe="/:@"))
    with io.BufferedReader(fs.open_input_stream(path, None), BUFFER_BYTES) as file:
        is_compressed = file.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        try:
            yield from read_records(
                gzip.open(file) if is_compressed else file, chunk_bytes
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield _corrupt_record_row("damaged compression")


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, limited to ``max_bytes``."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_block(
    stream: BinaryIO, header: bytes, length: int, chunk_bytes: int
) -> Iterator[Row]:
    http_header = _read_header(
        stream,
        (
            min(length, MAX_HEADER_BYTES)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else 0
        ),
    )
    headers = {"header": header, "http_header": http_header}
    headers = {name: text.decode(errors="replace") for name, text in headers.items()}
    remaining = length - len(http_header)
    digest = RunningDigest()
    for chunk_no in count():
        data = stream.read(read_size := min(remaining, chunk_bytes))
        remaining, problem = (
            (remaining - read_size, None) if len(data) == read_size else (0, "cut off")
        )
        chunk = {
            "chunk_no": chunk_no,
            "is_last": not remaining,
            "data": data,
            "problem": problem,
        }
        yield headers | chunk | digest.add(data)
        if not remaining:
            return


def _corrupt_record_row(problem: str) -> Row:
    return {"is_last": True, "problem": problem}


def _to_record_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) if isinstance(value, (str, bytes)) else 8
            for value in row.values()
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
