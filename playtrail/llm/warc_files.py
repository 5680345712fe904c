"""Convert WARC files to a seekable format and read records through their offset indexes.

A WARC file compressed as a single gzip stream is not splittable, so one task must read it
sequentially. `normalise_archives` decompresses it once, rewrites each record as a separate gzip
member, and writes a sidecar index of member offsets. Any task can then read any record directly.

Tasks stream the files through `pyarrow.fs`, which supports shared file systems, HDFS, S3 and GCS.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from playtrail.sources.filesystem import hadoop_path
from playtrail.sources.scratch import materialize

RECORD_TERMINATOR = "\r\n\r\n"

_INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, type string, id string, url string"
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "fault": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(Exception):
    """Raised when a stream contains a malformed or truncated WARC record."""


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path."""
    scheme, host, path = re.fullmatch(r"(\w+):(//[^/]*)?(.*)", location).groups("//")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{host}{quote(path)}"
    )


@contextmanager
def _atomic_write(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    fs, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase name, skipping the first line."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header and its trailing blank line, or return empty bytes at EOF."""
    header = bytearray(stream.readline(_MAX_HEADER_BYTES))
    if header and not header.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    while header and not header.endswith(b"\r\n\r\n"):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise CorruptArchiveError("a record's header does not end")
        header += line
    return bytes(header)


def _read_block(stream: BinaryIO, content_length: str) -> Iterator[bytes]:
    """Yield a record's content block and terminator in chunks to keep memory usage bounded."""
    if not re.fullmatch("[0-9]{1,18}", content_length):
        raise CorruptArchiveError("a record has no valid Content-Length")
    remaining = int(content_length)
    while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
        remaining -= len(chunk)
        yield chunk
    if (
        terminator := stream.read(len(RECORD_TERMINATOR))
    ) != RECORD_TERMINATOR.encode():
        raise CorruptArchiveError("a record does not end where its Content-Length says")
    yield terminator


def _rewrite_archive(source: str, archive: str, level: int) -> int:
    """Recompress one file record by record and return the count. The index is committed last."""
    fs, path = _resolve_filesystem(source)
    record_count = 0
    archive_name = archive.rpartition("/")[2]
    with (
        fs.open_input_stream(path, compression=None) as source_file,
        gzip.GzipFile(fileobj=source_file, mode="rb") as stream,
        _atomic_write(archive + _INDEX_SUFFIX) as index_file,
        _atomic_write(archive) as archive_file,
    ):
        while header := _read_header(stream):
            fields, offset = _fields(header), archive_file.tell()
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            archive_file.write(compressor.compress(header))
            for chunk in _read_block(stream, fields.get("content-length", "")):
                archive_file.write(compressor.compress(chunk))
            archive_file.write(compressor.flush())
            entry = {
                "archive": archive_name,
                "offset": offset,
                "length": archive_file.tell() - offset,
                "type": fields.get("warc-type"),
                "id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index_file.write(f"{json.dumps(entry)}\n".encode())
            record_count += 1
    return record_count


def _rewrite_archives(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        # Append a hash of the source path, since files in different folders may share a name.
        stem = re.sub(r"[^\w-]", "-", source.rpartition("/")[2].partition(".")[0])
        archive = f"{folder}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        try:
            result = {
                "archive": archive,
                "records": _rewrite_archive(source, archive, level),
            }
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            result = {"fault": str(error)}
        yield pa.RecordBatch.from_pylist([{"source": source, **result}], _REPORT_SCHEMA)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    path, fs = hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()


def normalise_archives(
    spark: SparkSession, sources: str, folder: str, level: int = 4
) -> DataFrame:
    """Rewrite the gzipped WARC files in a folder or glob into `folder`, one task per file.

    Record bytes and order are preserved regardless of the source's gzip member boundaries.
    Returns one row per `source` with its output `archive` and number of `records`, or an error
    message in `fault` if it was rejected. Rejected files leave no partial output. Task retries
    and reruns are idempotent.
    """
    paths = spark.read.format("binaryFile").load(sources).select("path")
    output_path, fs = hadoop_path(spark, folder)
    fs.mkdirs(output_path)
    rewrite = partial(_rewrite_archives, _qualify_path(spark, folder), level)
    partitioned = paths.repartitionByRange(max(len(paths.inputFiles()), 1), "path")
    return materialize(
        partitioned.mapInArrow(rewrite, from_arrow_schema(_REPORT_SCHEMA)), "normalised"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the indexes of a folder of normalised archives.

    Returns one row per record with `archive`, `offset`, `length`, `type`, `id` and `url`.
    """
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    prefix = lit(f"{_qualify_path(spark, folder)}/")
    return reader.json(folder).withColumn("archive", concat(prefix, "archive"))


def _fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as archive_file:
            for entry in archive_entries:
                member = archive_file.read_at(entry["length"], entry["offset"])
                stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
                fields = _fields(_read_header(stream))
                http_header, payload = b"", stream.read(int(fields["content-length"]))
                if fields.get("content-type", "").startswith("application/http"):
                    http_header, _, payload = payload.partition(b"\r\n\r\n")
                yield {
                    **entry,
                    "fields": fields,
                    "http_fields": _fields(http_header),
                    "payload": payload,
                }


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for record in _fetch_records(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        records.append(record)
        buffered_bytes += len(record["payload"]) + record["length"]
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch only the records referenced by `index`, the optionally filtered output of `read_index`.

    Each row has `archive`, `offset`, the WARC `fields` and `http_fields` keyed by lowercase name,
    and the raw `payload`: the body for HTTP records, or the whole content block otherwise.
    """
    byte_ranges = index.select("archive", "offset", "length")
    return byte_ranges.mapInArrow(
        _fetch_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
