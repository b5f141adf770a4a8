"""Distributed HTTP fetching of pointer files and price files.

This module only records responses, including failures. They are classified downstream from the stored tables.
"""

import datetime
import http.client
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_schema

from chargelens import __version__
from chargelens.distributed.storage import StoragePath
from chargelens.distributed.workspace import materialize, task_count
from chargelens.schemas import (
    BINARY,
    DATE,
    INPUT_TABLE_SCHEMAS,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from chargelens.settings import MIB
from chargelens.sources.raw_store import LOCATION_SCHEMA, create_file

# The federally mandated pointer file location: the bare domain first, with www as the fallback.
_POINTER_URL_TEMPLATES = ("https://%s/cms-hpt.txt", "https://www.%s/cms-hpt.txt")

_TIMEOUT_SECONDS = 90

# A pointer file only lists a site's locations, so a larger response cannot be one and is recorded without a body.
_MAX_POINTER_BYTES = 64 * MIB

_REQUEST_ERRORS = (OSError, ValueError, http.client.HTTPException)

_RESPONSE_SCHEMA = build_schema(
    url=TEXT,
    fetched_at=TIMESTAMP,
    snapshot_date=DATE,
    http_status=INT,
    content=BINARY,
    location=LOCATION_SCHEMA,
)

# Maps a URL to its HTTP status and open response body stream; both are None if there was no response.
HttpGetter = Callable[[str], tuple[int | None, BinaryIO | None]]


class _IncompleteResponseError(Exception):
    """The response body was truncated."""


def http_get(url: str) -> tuple[int | None, BinaryIO | None]:
    """Fetch a URL (the default ``HttpGetter``). URLs come from untrusted files, so only HTTP(S) is allowed."""
    if not url.lower().startswith(("http://", "https://")):
        return None, None
    try:
        request = urllib.request.Request(
            url, headers={"User-Agent": f"chargelens/{__version__}"}
        )
        response = urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS)
        return response.status, response
    except urllib.error.HTTPError as error:
        return error.code, None
    except _REQUEST_ERRORS:
        return None, None


def fetch_pointers(
    hospitals: DataFrame, http_getter: HttpGetter = http_get
) -> DataFrame:
    """Build ``pointer_responses`` by fetching the pointer files of hospitals with no URL in the registry."""

    def buffer_body(chunks: Iterator[bytes]) -> dict:
        content = bytearray()
        for chunk in chunks:
            content += chunk
            if len(content) > _MAX_POINTER_BYTES:
                return {}
        return {"content": bytes(content)}

    domains = (
        hospitals.where(coalesce("mrf_url", lit("")) == "")
        .select("web_domain")
        .dropna()
        .distinct()
    )
    urls = array(
        *[format_string(template, "web_domain") for template in _POINTER_URL_TEMPLATES]
    )
    requests = domains.select("web_domain", posexplode(urls).alias("host_rank", "url"))
    responses = _fetch_responses(requests, "response_id", http_getter, buffer_body)
    body = make_valid_utf8(col("content").cast("string"))
    return responses.withColumn("body", body).select(
        *INPUT_TABLE_SCHEMAS["pointer_responses"].names
    )


def fetch_price_files(
    urls: DataFrame, output_dir: str, http_getter: HttpGetter = http_get
) -> DataFrame:
    """Build the ``downloads`` table by fetching each hospital's ``mrf_url``.

    Payloads are streamed to new files under ``<output_dir>/payloads``, so they have no size limit. Rows contain the
    payload's ``location`` instead of its ``content``.
    """
    store_uri = StoragePath(urls.sparkSession, output_dir).uri()

    def write_payload(chunks: Iterator[bytes]) -> dict:
        location = {"store": store_uri, "path": f"payloads/{uuid.uuid4().hex}"}
        with create_file(location) as file:
            file.writelines(chunks)
        return {"location": location}

    requests = urls.select("hospital_id", col("mrf_url").alias("url")).dropna()
    return _fetch_responses(requests, "download_id", http_getter, write_payload).select(
        *INPUT_TABLE_SCHEMAS["downloads"].names, "location"
    )


def _fetch_responses(
    requests: DataFrame,
    id_column: str,
    http_getter: HttpGetter,
    handle_body: Callable[[Iterator[bytes]], dict],
) -> DataFrame:
    """Assign each request an ID and join it to its response. Each distinct URL is fetched once."""
    arrow_schema = to_arrow_schema(_RESPONSE_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            now = datetime.datetime.now(datetime.UTC)
            record, (status, body) = {
                "url": url,
                "fetched_at": now,
                "snapshot_date": now.date(),
            }, http_getter(url)
            with suppress(_IncompleteResponseError):
                record |= {"http_status": status} | (
                    {} if body is None else handle_body(_iter_chunks(body))
                )
            yield pa.RecordBatch.from_pylist([record], arrow_schema)

    urls = requests.select("url").distinct().repartition(task_count(requests), "url")
    responses = materialize(urls.mapInArrow(fetch_partition, _RESPONSE_SCHEMA))
    return materialize(
        requests.withColumn(id_column, monotonically_increasing_id())
    ).join(responses, "url")


def _iter_chunks(body: BinaryIO) -> Iterator[bytes]:
    try:
        with body:
            while chunk := body.read(MIB):
                yield chunk
    except _REQUEST_ERRORS as error:
        raise _IncompleteResponseError from error
    # HTTPResponse.length tracks the unread bytes of Content-Length, but read() does not raise if the body ends early.
    if getattr(body, "length", None):
        raise _IncompleteResponseError
