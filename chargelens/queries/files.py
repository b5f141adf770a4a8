"""Queries that discover, parse and audit price files."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import acquisition, file_audits, snapshots
from chargelens.plans.acquire import unpack_downloads
from chargelens.plans.stage import ParsedFiles, get_current_files, ingest
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import FILE_METADATA_SCHEMA
from chargelens.sources.price_files import (
    read_csv_heads,
    read_item_codes,
    read_wide_records,
)
from chargelens.sources.tables import read_table, read_tables


def registry_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hospitals a run will read, skip because they have no file, or ignore as unregistered."""
    return snapshots.registry_scope(
        *read_tables(spark, data_dir, "hospitals", "raw_files")
    )


def resolve_mrf_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each hospital's price file URL from the registry or its site's pointer file."""
    return acquisition.resolve_urls(
        *read_tables(spark, data_dir, "hospitals", "pointer_responses")
    )


def pointer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations in each site's pointer file and flag hospitals that resolve to an affiliate's price file."""
    return acquisition.pointer_locations(
        *read_tables(spark, data_dir, "hospitals", "pointer_responses")
    )


def unpack_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and store every fetched payload, and return its outcome, name, size and digest."""
    return unpack_downloads(
        read_table(spark, data_dir, "downloads"), Warehouse.scratch(spark)
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's current price file: the largest file from its latest snapshot date."""
    latest = snapshots.list_latest_snapshots(read_table(spark, data_dir, "raw_files"))
    return latest.select(
        "hospital_id", "snapshot_date", "file_path", "file_name", "size_bytes"
    )


def detect_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each stored file is JSON or CSV, and flag file names that do not match the format."""
    return file_audits.file_formats(read_table(spark, data_dir, "raw_files"))


def csv_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, update date and version declared in each CSV price file."""
    csv_heads = read_csv_heads(read_table(spark, data_dir, "raw_files"))
    return csv_heads.select(
        "file_path", "hospital_id", "readable", *FILE_METADATA_SCHEMA.names
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized headers of each CSV price file, with their positions."""
    return file_audits.header_positions(read_table(spark, data_dir, "raw_files"))


def ingest_tall_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse each CSV price file into charge records using its own headers, and report files that are too short."""
    return ingest(
        read_table(spark, data_dir, "raw_files"),
        "csv",
        warehouse or Warehouse.scratch(spark),
    )


def ingest_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide CSV files, which name payers in their headers, into one charge record per item and plan."""
    return read_wide_records(read_table(spark, data_dir, "raw_files"))


def ingest_json(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten all JSON price files into charge records, and report unreadable files."""
    return ingest(
        read_table(spark, data_dir, "raw_files"),
        "json",
        warehouse or Warehouse.scratch(spark),
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered records from every registered hospital's current file, whether CSV or JSON."""
    return ParsedFiles(
        get_current_files(*read_tables(spark, data_dir, "hospitals", "raw_files"))
    ).records


def rank_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two highest-priority codes for each item in the JSON price files."""
    return read_item_codes(read_table(spark, data_dir, "raw_files"))


def missing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected columns missing from each CSV price file, which ingestion fills with null."""
    return file_audits.missing_headers(read_table(spark, data_dir, "raw_files"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV columns that each hospital added or removed between consecutive snapshots."""
    return file_audits.header_drift(read_table(spark, data_dir, "raw_files"))


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that are exact duplicates of an earlier file."""
    return file_audits.repeated_files(read_table(spark, data_dir, "raw_files"))


def stale_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hospital's latest file as missing, unreadable, undated, stale or current."""
    return file_audits.file_freshness(
        *read_tables(spark, data_dir, "hospitals", "raw_files")
    )
