"""Select a run's input files from the raw store using only the listing, without reading file contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, lit, when

from chargelens.distributed.groups import first_per_group
from chargelens.distributed.workspace import materialize_if_large
from chargelens.schemas import FILE_LISTING_SCHEMA
from chargelens.sources.price_files import filter_price_files


def filter_registered(df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Keep rows whose hospital is in the registry."""
    return df.join(hospitals.select("hospital_id"), "hospital_id", "semi")


def select_latest_file(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the latest file per group. Ties go to the largest file, which is the actual price list."""
    return first_per_group(
        files, keys, [desc("snapshot_date"), desc("size_bytes"), "file_path"]
    )


def list_latest_snapshots(files: DataFrame) -> DataFrame:
    """List the latest price file for each hospital."""
    return select_latest_file(
        filter_price_files(files).select(*FILE_LISTING_SCHEMA.names), ["hospital_id"]
    )


def list_dated_snapshots(files: DataFrame) -> DataFrame:
    """List one price file per hospital and snapshot date."""
    return select_latest_file(
        filter_price_files(files).select(*FILE_LISTING_SCHEMA.names),
        ["hospital_id", "snapshot_date"],
    )


def filter_files_by_listing(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Keep the files whose paths appear in ``listing``, including their contents."""
    return files.join(
        materialize_if_large(listing.select("file_path")), "file_path", "semi"
    )


def registry_scope(hospitals: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each hospital id in the registry or raw store as ``ready``, ``no_file`` or ``unregistered``."""
    file_counts = (
        filter_price_files(files)
        .groupBy("hospital_id")
        .agg(
            count("*").alias("n_price_files"),
            count_distinct("snapshot_date").alias("n_snapshots"),
        )
    )
    stored_hospitals = (
        files.select("hospital_id").distinct().join(file_counts, "hospital_id", "left")
    )
    registry = hospitals.select(
        "hospital_id", "hospital_name", lit(True).alias("is_registered")
    )
    status = when(col("is_registered").isNull(), "unregistered").when(
        col("n_price_files") > 0, "ready"
    )
    return (
        registry.join(stored_hospitals, "hospital_id", "full")
        .fillna(0, ["n_price_files", "n_snapshots"])
        .withColumn("status", status.otherwise("no_file"))
        .select(
            "hospital_id", "hospital_name", "status", "n_price_files", "n_snapshots"
        )
    )
