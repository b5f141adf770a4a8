"""Download job: fetch price files and land them in the date-partitioned raw store."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargelens.distributed.storage import StoragePath
from chargelens.distributed.workspace import materialize_if_large, store
from chargelens.operators import acquisition
from chargelens.operators.acquisition import LANDED
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import FILE_LISTING_SCHEMA
from chargelens.sources import web
from chargelens.sources.raw_store import with_file_path
from chargelens.sources.tables import get_table_path

log = logging.getLogger(__name__)


def fetch(
    hospitals: DataFrame, warehouse: Warehouse, http_get: web.HttpGetter = web.http_get
) -> list[DataFrame]:
    """Fetch from hospital websites and write the responses to the ``pointer_responses`` and ``downloads`` tables."""
    pointer_responses = store(
        web.fetch_pointers(hospitals, http_get),
        get_table_path(warehouse.fetched, "pointer_responses"),
    )
    urls = acquisition.resolve_urls(hospitals, pointer_responses)
    downloads = web.fetch_price_files(urls, warehouse.fetched, http_get)
    return [
        pointer_responses,
        store(downloads, get_table_path(warehouse.fetched, "downloads")),
    ]


def acquire(
    hospitals: DataFrame,
    pointer_responses: DataFrame,
    downloads: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Land each registered hospital's latest download and report every hospital's outcome.

    Directories for other dates are not modified, and reruns are idempotent.
    """
    urls = materialize_if_large(acquisition.resolve_urls(hospitals, pointer_responses))
    outcomes = acquisition.land_latest_downloads(
        urls, downloads, _get_store_uri(warehouse)
    )
    return _write_outcome_report(outcomes, "acquisition", warehouse).drop("location")


def unpack_downloads(downloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Land and report every download, even for unregistered hospitals. If paths collide, the later one is kept."""
    report = _write_outcome_report(
        acquisition.land_all_downloads(downloads, _get_store_uri(warehouse)),
        "downloads",
        warehouse,
    )
    return report.select(
        "download_id",
        "hospital_id",
        "snapshot_date",
        "outcome",
        "file_name",
        "size_bytes",
        "sha256",
    )


def read_landed_files(warehouse: Warehouse) -> DataFrame:
    """Return a listing of the files landed by the last ``acquire`` run, with their locations."""
    landed_files = warehouse.report("acquisition").filter(col("outcome") == LANDED)
    return with_file_path(landed_files).select(*FILE_LISTING_SCHEMA.names, "location")


def _get_store_uri(warehouse: Warehouse) -> str:
    return StoragePath(warehouse.spark, warehouse.root).uri()


def _write_outcome_report(
    outcomes: DataFrame, report_name: str, warehouse: Warehouse
) -> DataFrame:
    report = warehouse.store_report(report_name, outcomes)
    if n_failed := report.filter(col("outcome") != LANDED).count():
        log.warning(
            "%d files did not land; see %s",
            n_failed,
            warehouse.path("reports", report_name),
        )
    return report
