"""Unpack downloaded payloads (plain, gzip or zip). They are streamed, so an unpacked file need not fit in memory.

A download's payload is stored either inline (``content``) or on shared storage (``location``).
"""

import gzip
import hashlib
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from chargelens.distributed.workspace import task_count
from chargelens.schemas import LONG, TEXT, build_schema
from chargelens.settings import MIB
from chargelens.sources.raw_store import (
    LOCATION_SCHEMA,
    create_raw_file,
    open_file,
    get_raw_location,
)

PAYLOAD_COLUMNS = ("content", "location")

_UNPACKED_FILE_SCHEMA = build_schema(file_name=TEXT, size_bytes=LONG, sha256=TEXT)

# Exceptions the archive readers raise for corrupt, encrypted or unsupported input.
_ARCHIVE_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)


class _CorruptPayloadError(Exception):
    """Raised when a payload cannot be unpacked. Write errors are not wrapped, so they fail the task."""


def get_payload_columns(downloads: DataFrame) -> list[str]:
    """Return the ``PAYLOAD_COLUMNS`` present in ``downloads``."""
    return [name for name in PAYLOAD_COLUMNS if name in downloads.columns]


def inspect_payload(downloads: DataFrame) -> Column:
    """Return the name and size of the file in the payload named by ``payload_name``, or nulls if there is none."""

    @arrow_udf(_UNPACKED_FILE_SCHEMA)
    def inspect_batch(payloads: pa.Array) -> pa.Array:
        file_infos = [
            _unpack(payload.as_py(), lambda _: nullcontext(), digest=False)
            for payload in payloads
        ]
        return pa.array(file_infos, to_arrow_type(_UNPACKED_FILE_SCHEMA))

    return inspect_batch(F.struct("payload_name", *get_payload_columns(downloads)))


def land_payloads(
    downloads: DataFrame,
    store_uri: str,
    order_by: list[Column],
    *,
    one_per_hospital: bool,
    digest: bool,
) -> DataFrame:
    """Unpack payloads into the raw store, replacing each with the file's name, size, digest and location.

    Each payload is shuffled and decompressed once. If files share a path, the first by ``order_by`` is kept. With
    ``one_per_hospital``, rows after a hospital's first unpacked file are dropped without being opened. Writes are
    idempotent: recomputing the result, as on a task retry, writes the same bytes to the same paths.
    """
    keys = ["hospital_id"] if one_per_hospital else ["hospital_id", "snapshot_date"]
    schema = build_schema(
        downloads.drop(*PAYLOAD_COLUMNS).schema,
        _UNPACKED_FILE_SCHEMA,
        location=LOCATION_SCHEMA,
    )
    arrow_schema = to_arrow_schema(schema)

    def land_group(rows: Iterator[dict]) -> Iterator[dict]:
        seen_names = set()
        for row in rows:
            location_args = (store_uri, row["hospital_id"], row["snapshot_date"])
            file_info = _unpack(
                row,
                lambda name: (
                    nullcontext()
                    if name in seen_names
                    else create_raw_file(*location_args, name)
                ),
                digest,
            )
            yield row | file_info | {
                "location": (
                    get_raw_location(*location_args, file_info["file_name"])
                    if file_info
                    else None
                )
            }
            if file_info and one_per_hospital:
                return
            seen_names.add(file_info.get("file_name"))

    def land_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for _, group in groupby(rows, itemgetter(*keys)):
            yield from (
                pa.RecordBatch.from_pylist([row], arrow_schema)
                for row in land_group(group)
            )

    partitioned = downloads.repartition(
        task_count(downloads), *keys
    ).sortWithinPartitions(*keys, *order_by)
    return partitioned.mapInArrow(land_partition, schema)


def _unpack(
    download: dict, open_target: Callable[[str], AbstractContextManager], digest: bool
) -> dict:
    """Decompress a payload into ``open_target``'s stream, if any. Return its metadata, or ``{}`` if unreadable."""
    if download.get("content") is None and not download.get("location"):
        return {}
    checksum, size = hashlib.sha256(), 0
    try:
        with open_file(download) as payload:
            with _wrap_archive_errors():
                file_name, source = _open_payload(download["payload_name"], payload)
            with open_target(file_name) as target:
                for chunk in _iter_chunks(source):
                    size += len(chunk)
                    if digest:
                        checksum.update(chunk)
                    if target is not None:
                        target.write(chunk)
    except _CorruptPayloadError:
        return {}
    return {
        "file_name": file_name,
        "size_bytes": size,
        "sha256": checksum.hexdigest() if digest else None,
    }


def _iter_chunks(source: BinaryIO) -> Iterator[bytes]:
    with _wrap_archive_errors():
        while chunk := source.read(MIB):
            yield chunk


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except _ARCHIVE_ERRORS as error:
        raise _CorruptPayloadError from error


def _open_payload(name: str, payload: BinaryIO) -> tuple[str, BinaryIO]:
    if name.endswith(".gz"):
        return name.removesuffix(".gz"), gzip.GzipFile(fileobj=payload, mode="rb")
    if not name.endswith(".zip"):
        return name, payload
    archive = zipfile.ZipFile(payload)
    for member in archive.infolist():
        if member.filename.lower().endswith((".csv", ".json")):
            return posixpath.basename(member.filename), archive.open(member)
    raise ValueError("the archive holds no price file")
