"""The raw store, partitioned by hospital and date: ``raw/<hospital_id>/<snapshot_date>/<file_name>``.

The rest of the library sees a store as a table of files with the ``FILE_LISTING_SCHEMA`` columns. A file's bytes
are stored either inline (``content``) or on shared storage (``location``), where they have no size limit.
"""

import datetime
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote_plus, unquote_plus

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, concat_ws, lit
from pyspark.sql.pandas.types import to_arrow_schema

from chargelens.distributed.storage import StoragePath
from chargelens.distributed.workspace import materialize, task_count
from chargelens.schemas import BINARY, FILE_LISTING_SCHEMA, LONG, TEXT, build_schema

RAW_FOLDER = "raw"

# A file's location: the store URI and the path relative to it.
LOCATION_SCHEMA = build_schema(store=TEXT, path=TEXT)

# IDs and file names are untrusted input. Unsafe names, such as "..", are URL-encoded and given the first prefix.
# Names too long for a filesystem are hashed and given the second, with the original saved in a sidecar file.
_ENCODED_MARK, _DIGEST_MARK = "%=", "%#"
_UNSAFE_NAME_PATTERN = rf"\A\.{{0,2}}\Z|\A{_ENCODED_MARK}|\A{_DIGEST_MARK}|[/\x00]"
_MAX_NAME_BYTES = 255
_NAMES_FOLDER = "raw_names"

_STORED_PATH_PATTERN = (
    rf"(?s){RAW_FOLDER}/([^/]+)/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/([^/]+)"
)
_LISTED_FILE_SCHEMA = build_schema(
    hospital_id=TEXT,
    day=TEXT,
    file_name=TEXT,
    size_bytes=LONG,
    location=LOCATION_SCHEMA,
)

_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}


def read_raw_store(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``<root>/raw`` without reading them. Hospital directories are listed on the executors."""
    store = StoragePath(spark, root)
    store_uri = store.uri()
    schema = to_arrow_schema(_LISTED_FILE_SCHEMA)

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hospital_dir in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            yield pa.RecordBatch.from_pylist(
                list(_list_files(store_uri, hospital_dir)), schema
            )

    hospital_dirs = spark.createDataFrame(
        [(name,) for name in (store / RAW_FOLDER).names()], "folder string"
    )
    files = hospital_dirs.mapInArrow(
        list_partition_files, _LISTED_FILE_SCHEMA
    ).withColumn("snapshot_date", col("day").try_cast("date"))
    listing = materialize(
        with_file_path(files.dropna()).select(*FILE_LISTING_SCHEMA.names, "location")
    )
    # Without repartitioning, this small table would have one partition and a single task would open every file.
    return listing.repartition(task_count(listing), "file_path")


def with_file_path(files: DataFrame) -> DataFrame:
    """Add a ``file_path`` column derived from the hospital ID, snapshot date and file name."""
    snapshot_date = col("snapshot_date").cast("string")
    return files.withColumn(
        "file_path",
        concat_ws("/", lit(RAW_FOLDER), "hospital_id", snapshot_date, "file_name"),
    )


def get_raw_location(
    store_uri: str, hospital_id: str, snapshot_date: datetime.date, file_name: str
) -> dict:
    """Return a file's location in the raw store, encoding IDs and names that are unsafe or too long."""
    return {
        "store": store_uri,
        "path": f"{RAW_FOLDER}/{_encode_name(hospital_id)}/{snapshot_date}/{_encode_name(file_name)}",
    }


def upsert_files(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, matching on ``file_path``."""
    return existing.join(updates, "file_path", "anti").unionByName(
        updates, allowMissingColumns=True
    )


def map_file_content(
    files: DataFrame, inline_value: Column, read_stream: Callable[[BinaryIO], bytes]
) -> Column:
    """Return a binary column: ``inline_value`` if the file has ``content``, else the result of ``read_stream``."""

    @arrow_udf(BINARY)
    def read_files(locations: pa.Array) -> pa.Array:
        def read_file(location: dict) -> bytes:
            with open_file({"location": location}) as stream:
                return read_stream(stream)

        return pa.array(
            [location and read_file(location) for location in locations.to_pylist()],
            pa.binary(),
        )

    values_by_source = {"content": inline_value, "location": read_files("location")}
    return coalesce(
        *[
            value
            for column, value in values_by_source.items()
            if column in files.columns
        ]
    )


def open_file(file_row: Mapping) -> BinaryIO:
    """Open a file row's inline or stored bytes as a seekable stream. Runs on executors."""
    if not (location := file_row.get("location")):
        return io.BytesIO(file_row["content"])
    filesystem, base = _get_filesystem(location["store"])
    return filesystem.open_input_file(f"{base}/{location['path']}")


@contextmanager
def create_file(location: Mapping) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and move it to ``location`` once complete. Runs on executors."""
    filesystem, base = _get_filesystem(location["store"])
    # Listings and Spark readers ignore this name, so partial output from a failed task is never read as data.
    temp_path = f"{base}/_{uuid.uuid4().hex}.partial"
    target_path = f"{base}/{location['path']}"
    filesystem.create_dir(base)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.create_dir(posixpath.dirname(target_path))
    filesystem.move(temp_path, target_path)


def create_raw_file(
    store_uri: str, hospital_id: str, snapshot_date: datetime.date, file_name: str
) -> AbstractContextManager[BinaryIO]:
    """Call ``create_file`` at ``get_raw_location``, first writing a sidecar file for any name too long for the path."""
    for name in (hospital_id, file_name):
        if (encoded := _encode_name(name)).startswith(_DIGEST_MARK):
            with create_file(
                {"store": store_uri, "path": f"{_NAMES_FOLDER}/{encoded}"}
            ) as sidecar:
                sidecar.write(name.encode())
    return create_file(
        get_raw_location(store_uri, hospital_id, snapshot_date, file_name)
    )


def _list_files(store_uri: str, hospital_dir: str) -> Iterator[dict]:
    filesystem, base = _get_filesystem(store_uri)
    if filesystem.get_file_info(
        hospital_path := f"{base}/{RAW_FOLDER}/{hospital_dir}"
    ).is_file:
        return
    for entry in filesystem.get_file_info(
        fs.FileSelector(hospital_path, recursive=True)
    ):
        if entry.is_file and (
            match := re.fullmatch(
                _STORED_PATH_PATTERN, entry.path.removeprefix(f"{base}/")
            )
        ):
            yield {
                "hospital_id": _decode_name(store_uri, match[1]),
                "day": match[2],
                "file_name": _decode_name(store_uri, match[3]),
                "size_bytes": entry.size,
                "location": {"store": store_uri, "path": match[0]},
            }


def _encode_name(name: str) -> str:
    encoded = (
        _ENCODED_MARK + quote_plus(name)
        if re.search(_UNSAFE_NAME_PATTERN, name)
        else name
    )
    is_within_limit = len(encoded.encode()) <= _MAX_NAME_BYTES
    return (
        encoded
        if is_within_limit
        else _DIGEST_MARK + hashlib.sha256(name.encode()).hexdigest()
    )


def _decode_name(store_uri: str, encoded: str) -> str:
    if encoded.startswith(_DIGEST_MARK):
        location = {"store": store_uri, "path": f"{_NAMES_FOLDER}/{encoded}"}
        with suppress(FileNotFoundError), open_file({"location": location}) as sidecar:
            return sidecar.read().decode()
    return (
        unquote_plus(encoded.removeprefix(_ENCODED_MARK))
        if encoded.startswith(_ENCODED_MARK)
        else encoded
    )


def _get_filesystem(store_uri: str) -> tuple[fs.FileSystem, str]:
    if store_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[store_uri] = fs.FileSystem.from_uri(
            store_uri.replace("s3a://", "s3://", 1)
        )
    return _FILESYSTEM_CACHE[store_uri]
