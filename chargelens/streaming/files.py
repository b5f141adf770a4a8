"""Streaming jobs over downloads and landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from chargelens.distributed.workspace import materialize
from chargelens.functions.dates import utc_hour
from chargelens.operators.acquisition import (
    HTTP_ERROR,
    LANDED,
    UNPACK_ERROR,
    classify_downloads,
)
from chargelens.operators.snapshots import select_latest_file
from chargelens.plans.stage import get_current_listing, replace_hospitals
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import FILE_IDENTITY_SCHEMA, LONG, TEXT, TIMESTAMP, build_schema
from chargelens.sources.load_table import LoadTable
from chargelens.streaming.sinks import merge_into

_HOURLY_HEALTH_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    n_attempts=LONG,
    n_landed=LONG,
    n_http_errors=LONG,
    n_unpack_errors=LONG,
    n_hospitals=LONG,
    bytes_landed=LONG,
)
_ATTEMPTS_SCHEMA = build_schema(
    download_id=LONG,
    hour_start=TIMESTAMP,
    hospital_id=TEXT,
    outcome=TEXT,
    size_bytes=LONG,
)


def stage_files(
    files: DataFrame, hospitals: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Keep the staged table up to date with each registered hospital's latest file.

    The table's ledger records the currently staged file, so a late-arriving file that ranks lower is never parsed.
    It also records the ``problem`` for an unreadable file.
    """

    def merge(batch: DataFrame) -> None:
        staged_files = warehouse.staged.ledger().select(*FILE_IDENTITY_SCHEMA.names)
        incoming_files = get_current_listing(hospitals, batch).select(
            *FILE_IDENTITY_SCHEMA.names
        )
        latest_files = select_latest_file(
            staged_files.union(incoming_files), ["hospital_id"]
        )
        files_to_stage = materialize(
            latest_files.join(staged_files, ["file_path", "size_bytes"], "anti")
        )
        replace_hospitals(batch, files_to_stage, warehouse)

    return merge_into(files, warehouse.staged, merge)


def get_hourly_health_table(warehouse: Warehouse) -> LoadTable:
    """Return the table maintained by ``download_health``."""
    return LoadTable(
        warehouse.spark,
        warehouse.path("streams", "download_health"),
        _HOURLY_HEALTH_SCHEMA,
        ["hour_start"],
    )


def get_download_attempts_table(warehouse: Warehouse) -> LoadTable:
    """Return the table of download attempts (without payloads) that the hourly health table is aggregated from."""
    return LoadTable(
        warehouse.spark,
        warehouse.path("streams", "download_attempts"),
        _ATTEMPTS_SCHEMA,
        ["download_id"],
    )


def download_health(downloads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain counts of download attempts, failures, hospitals and landed bytes per UTC hour.

    Attempts are upserted by ID, and the hours affected by a batch are recomputed from the stored attempts.
    """
    attempts_table = get_download_attempts_table(warehouse)
    health_table = get_hourly_health_table(warehouse)
    outcome = col("outcome")

    def merge(batch: DataFrame) -> None:
        incoming = materialize(batch, warehouse.spark)
        attempts_table.replace(incoming, incoming)
        affected_hours = materialize(incoming.select("hour_start").distinct())
        by_hour = (
            attempts_table.read()
            .join(affected_hours, "hour_start", "semi")
            .groupBy("hour_start")
        )
        hourly_metrics = by_hour.agg(
            count("*").alias("n_attempts"),
            count_if(outcome == LANDED).alias("n_landed"),
            count_if(outcome == HTTP_ERROR).alias("n_http_errors"),
            count_if(outcome == UNPACK_ERROR).alias("n_unpack_errors"),
            count_distinct("hospital_id").alias("n_hospitals"),
            zeroifnull(F.sum("size_bytes")).alias("bytes_landed"),
        )
        health_table.replace(hourly_metrics, affected_hours)

    classified = classify_downloads(downloads).withColumn(
        "hour_start", utc_hour("fetched_at")
    )
    return merge_into(classified.select(*_ATTEMPTS_SCHEMA.names), health_table, merge)
