"""Write pages as WARC 1.1 records in ZIP packages with a WACZ-style layout.

A package contains one WARC file, a CDXJ index of its records, and a ``datapackage.json`` manifest that lists both.
The WARC file is stored without ZIP compression and gzipped per record, so each record can be read independently.
"""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, when

from chargelens.distributed.storage import StoragePath
from chargelens.distributed.workspace import materialize
from chargelens.llm.frames import spread
from chargelens.sources.raw_store import create_file

GZIP_WINDOW = 16 + zlib.MAX_WBITS
REVISIT_MIME = "warc/revisit"
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_PACKAGE_RECORDS = 200_000
_ROW_BATCH_SIZE = 256


def write_packages(
    pages_df: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    content: str = "html",
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row to new packages in ``folder``, and return each package's (path, n_records).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the rows with the smallest integer
    ``key`` become response records, and the others become revisit records that refer to that key and have no
    payload. Null keys are ignored when finding the smallest, null content is treated as empty, and a null URL is
    written as ``about:blank``. Whitespace and control characters in URLs are percent-encoded. Duplicate rows
    produce duplicate records, other columns are ignored, and empty input produces no packages.

    Every task attempt writes to unique file names, and the result lists only the output of successful attempts.
    Read from the returned paths, since a lost executor may leave orphaned files in the folder.
    """
    payload = coalesce(col(content).cast("binary"), lit(b"")).alias("payload")
    payloads_df = spread(pages_df).select(
        col(key).cast("long").alias("page_id"), col(url).alias("url"), payload
    )
    payloads_df = payloads_df.withColumn("digest", sha2("payload", 256))
    by_digest = payloads_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    refers_to = when(
        ~col("original").eqNullSafe(col("page_id")), col("original")
    ).alias("refers_to")
    records_df = payloads_df.join(materialize(duplicates_df), "digest", "left").select(
        *payloads_df.columns, refers_to
    )
    output_uri = StoragePath(pages_df.sparkSession, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROW_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        records = (
            record for batch_slice in slices for record in batch_slice.to_pylist()
        )
        for first_record in records:
            name = f"{uuid.uuid4().hex}.wacz"
            with create_file({"store": output_uri, "path": name}) as file:
                n_records = _write_package(
                    file,
                    chain([first_record], records),
                    captured_at.astimezone(UTC),
                    package_bytes,
                )
            yield pa.record_batch(
                {"path": [f"{output_uri}/{name}"], "n_records": [n_records]}
            )

    return materialize(
        records_df.mapInArrow(write_partition, "path string, n_records bigint")
    )


def _write_package(
    file: BinaryIO, records: Iterator[dict], captured_at: datetime, package_bytes: int
) -> int:
    """Write records until the package reaches its size or record limit, and return the number written."""
    index_lines = []
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def compress_records() -> Iterator[bytes]:
        offset = 0
        for record in records:
            uri = re.sub(
                r"[\x00-\x20\x7f]",
                lambda match: quote(match[0]),
                record["url"] or "about:blank",
            )
            compressed = zlib.compress(
                _serialize_record(record, uri, date), 1, GZIP_WINDOW
            )
            mime = "text/html" if record["refers_to"] is None else REVISIT_MIME
            entry = {
                "url": uri,
                "mime": mime,
                "status": 200,
                "digest": f"sha256:{record['digest']}",
            }
            byte_range = {
                "filename": _WARC_NAME,
                "offset": offset,
                "length": len(compressed),
            }
            index_lines.append(
                f"{_surt_key(uri)} {timestamp} {json.dumps(entry | byte_range)}\n".encode()
            )
            yield compressed
            offset += len(compressed)
            if offset >= package_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                return

    with zipfile.ZipFile(file, "w") as package:
        archive_resource = _write_member(
            package, f"archive/{_WARC_NAME}", compress_records()
        )
        index_resource = _write_member(
            package, "indexes/index.cdxj", sorted(index_lines)
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": [archive_resource, index_resource],
        }
        _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    digest = hashlib.sha256()
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = package.getinfo(name).file_size
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialize_record(record: dict, uri: str, date: str) -> bytes:
    payload = record["payload"]
    original_page_id = record["refers_to"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(record["page_id"], record["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{record['digest']}",
        PAGE_ID: record["page_id"],
    }
    if original_page_id is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_page_id, record["digest"])
        fields[REFERS_TO_PAGE_ID] = original_page_id
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so that a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _surt_key(uri: str) -> str:
    """Build the URL's SURT key, which reverses the host labels so that a site's pages sort together in the index."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path.partition('#')[0]}"
