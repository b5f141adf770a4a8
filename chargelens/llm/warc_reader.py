"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

``read_indexes`` turns the packages' central directories and CDXJ indexes into a table of byte ranges. That table
can be filtered like any other; ``read_records`` then fetches only those ranges, in evenly sized tasks regardless
of package size. Payloads are never shuffled.
"""

import functools
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from chargelens.distributed.workspace import materialize, materialize_with_metrics
from chargelens.llm import zip_directory
from chargelens.llm.warc_writer import (
    GZIP_WINDOW,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    REVISIT_MIME,
)
from chargelens.llm.zip_directory import CorruptArchiveError
from chargelens.sources.raw_store import open_file

_INDEX_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(["url", "timestamp", "mime", "digest"], pa.string())
)
_RECORD_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "refers_to": pa.int64()}
    | dict.fromkeys(
        ["record_type", "record_id", "url", "date", "stated_digest"], pa.string()
    )
    | {"payload": pa.binary()}
)
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_TASK_BYTES = 64 << 20
_RANGE_BYTES = 256 << 10
_BATCH_BYTES = 4 << 20


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``path`` (a URI) of every package in a folder, without opening any of them."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(col("_metadata.file_path").alias("path"))


def read_indexes(packages_df: DataFrame) -> DataFrame:
    """Materialize the index entries of each ``path`` as (path, start, length, url, timestamp, mime, digest).

    ``start`` is the byte offset from the beginning of the package. Null paths are skipped, duplicate paths are
    read once, and other columns are ignored. Raises ``CorruptArchiveError`` with the path if a package is corrupt,
    has WARC files but no index, or applies ZIP compression to a WARC file, which prevents range reads.
    """
    paths_df, [n_paths] = materialize_with_metrics(
        packages_df.select("path").dropna().distinct(), count("*")
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in _read_index_entries(path)
        )
        return _to_record_batches(entries, _INDEX_ENTRY_SCHEMA)

    n_partitions = max(
        1, min(n_paths, 4 * paths_df.sparkSession.sparkContext.defaultParallelism)
    )
    return materialize(
        paths_df.repartition(n_partitions).mapInArrow(
            list_entries, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
        )
    )


def read_records(entries_df: DataFrame, index_df: DataFrame | None = None) -> DataFrame:
    """Read one row per entry: (page_id, refers_to, record_type, record_id, url, date, stated_digest, payload).

    The payload is the HTTP body as stored. A revisit takes its payload from a record with the same digest in
    ``index_df`` (by default ``entries_df``), or null if there is none. ``page_id`` and ``refers_to`` are null for
    records not written by ``write_packages``.
    """
    index_df = entries_df if index_df is None else index_df
    is_revisit = col("mime").eqNullSafe(REVISIT_MIME)
    byte_range = struct("path", "start", "length")
    revisits_df = entries_df.where(is_revisit)
    referenced_df = index_df.where(~is_revisit).join(
        revisits_df.select("digest").distinct(), "digest", "left_semi"
    )
    originals_df = materialize(
        referenced_df.groupBy("digest").agg(F.min(byte_range).alias("original"))
    )
    resolved_df = revisits_df.join(originals_df, "digest", "left").select(
        byte_range.alias("own"), "original"
    )
    ranges_df, [n_bytes] = materialize_with_metrics(
        resolved_df.union(entries_df.where(~is_revisit).select(byte_range, lit(None))),
        F.sum(col("own.length") + coalesce("original.length", lit(0))),
    )

    n_partitions = max(
        entries_df.sparkSession.sparkContext.defaultParallelism,
        (n_bytes or 0) // _TASK_BYTES,
    )
    partitioned_df = ranges_df.repartition(
        n_partitions, col("own.path"), floor(col("own.start") / _RANGE_BYTES)
    )
    return partitioned_df.sortWithinPartitions("own").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _open(path: str) -> pa.NativeFile:
    folder, _, name = path.rpartition("/")
    return open_file({"location": {"store": folder, "path": unquote(name)}})


@contextmanager
def _wrap_archive_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (ValueError, KeyError, zlib.error) as error:
        raise CorruptArchiveError(f"Cannot read {path}: {error}") from error


def _read_index_entries(path: str) -> Iterator[dict]:
    with _wrap_archive_errors(path), _open(path) as file:
        members = zip_directory.read_directory(file)
        archives = [
            member for member in members if member.name.endswith((".warc", ".warc.gz"))
        ]
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if archives and not indexes:
            raise CorruptArchiveError("it has no index")
        if any(archive.method != zip_directory.STORED for archive in archives):
            raise CorruptArchiveError("a WARC file in it is not stored as it is")
        archive_offsets = {
            archive.name.rpartition("/")[2]: zip_directory.data_offset(file, archive)
            for archive in archives
        }
        for member in indexes:
            chunks = zip_directory.stream_member(file, member)
            for line in _iter_lines(
                zip_directory.inflate(chunks, GZIP_WINDOW)
                if member.name.endswith(".gz")
                else chunks
            ):
                if line.strip() and not line.startswith(b"!meta "):
                    _, timestamp, fields = line.decode().split(" ", 2)
                    entry = json.loads(fields)
                    start = archive_offsets[entry["filename"].rpartition("/")[2]] + int(
                        entry["offset"]
                    )
                    yield entry | {
                        "path": path,
                        "start": start,
                        "length": int(entry["length"]),
                        "timestamp": timestamp,
                    }


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch records with caching, so adjacent records share a range read and an often-revisited payload is read once."""
    open_cached = functools.lru_cache(16)(_open)

    @functools.lru_cache(4)
    def read_block(path: str, block_idx: int) -> bytes:
        return open_cached(path).read_at(_RANGE_BYTES, block_idx * _RANGE_BYTES)

    @functools.lru_cache(16)
    def fetch_record(path: str, start: int, length: int) -> dict:
        block_idx, offset = divmod(start, _RANGE_BYTES)
        with _wrap_archive_errors(path):
            if offset + length <= _RANGE_BYTES:
                return _parse_record(
                    read_block(path, block_idx)[offset : offset + length]
                )
            return _parse_record(open_cached(path).read_at(length, start))

    def resolve_record(own: dict, original: dict | None) -> dict:
        return fetch_record(**own) | (
            {"payload": fetch_record(**original)["payload"]} if original else {}
        )

    return _to_record_batches(
        (resolve_record(**row) for batch in batches for row in batch.to_pylist()),
        _RECORD_SCHEMA,
    )


def _parse_record(raw_record: bytes) -> dict:
    data = (
        zlib.decompress(raw_record, GZIP_WINDOW)
        if raw_record.startswith(b"\x1f\x8b")
        else raw_record
    )
    header, _, body = data.partition(b"\r\n\r\n")
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) < int(fields["content-length"]):
        raise CorruptArchiveError(
            "its index points to something that is not a whole WARC record"
        )
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    page_id = fields.get(PAGE_ID.lower())
    refers_to = fields.get(REFERS_TO_PAGE_ID.lower())
    return {
        "page_id": (
            int(page_id) if page_id and page_id.removeprefix("-").isdecimal() else None
        ),
        "refers_to": int(refers_to) if refers_to else None,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "stated_digest": fields.get("warc-payload-digest"),
        "payload": None if fields["warc-type"] == "revisit" else payload,
    }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
