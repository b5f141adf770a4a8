"""File-level audits for mismatched extensions, header problems, freshness and duplicates."""

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_remove,
    col,
    concat,
    datediff,
    explode,
    lag,
    lit,
    posexplode_outer,
    sha2,
    unhex,
    when,
)

from chargelens.distributed.groups import first_per_group
from chargelens.distributed.workspace import materialize_if_large
from chargelens.functions.dates import stated_date
from chargelens.functions.filters import where_computed
from chargelens.operators.snapshots import (
    select_latest_file,
    list_latest_snapshots,
    filter_files_by_listing,
    filter_registered,
)
from chargelens.sources.file_parts import detect_format, with_leading_bytes
from chargelens.sources.price_files import (
    format_from_extension,
    read_csv_heads,
    read_metadata,
)
from chargelens.sources.raw_store import map_file_content
from chargelens.sources.tall_csv import CHARGE_HEADERS


def file_formats(files: DataFrame) -> DataFrame:
    """Detect each file's format from its content and flag mismatched extensions."""
    is_misnamed = (format_from_extension("file_name") != col("file_format")).eqNullSafe(
        True
    )
    with_format = with_leading_bytes(files).withColumn(
        "file_format", detect_format("opening")
    )
    return with_format.select(
        "file_path", "hospital_id", "file_format", is_misnamed.alias("misnamed")
    )


def header_positions(files: DataFrame) -> DataFrame:
    """Return one row per header cell in each CSV price file. For duplicate headers, the last takes effect."""
    cells = read_csv_heads(files).select(
        "file_path", posexplode_outer("headers").alias("index", "header")
    )
    is_last = col("index") == F.max("index").over(
        Window.partitionBy("file_path", "header")
    )
    return cells.filter(col("index").isNotNull()).select(
        "file_path",
        (col("index") + 1).alias("position"),
        "header",
        is_last.alias("is_effective"),
    )


def missing_headers(files: DataFrame) -> DataFrame:
    """Return the expected headers missing from each CSV price file."""
    missing = array_except(lit(list(CHARGE_HEADERS.values())), "headers")
    return read_csv_heads(files).select(
        "file_path", explode(missing).alias("header"), "hospital_id", "snapshot_date"
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Return the headers added or removed between a hospital's consecutive readable CSV snapshots."""
    file_headers = read_csv_heads(files).withColumn(
        "headers", array_remove("headers", "")
    )
    snapshots = select_latest_file(
        where_computed(file_headers, col("readable")), ["hospital_id", "snapshot_date"]
    )
    hospital_window = Window.partitionBy("hospital_id").orderBy("snapshot_date")
    with_previous = snapshots.withColumns(
        {
            "previous_date": lag("snapshot_date").over(hospital_window),
            "previous": lag("headers").over(hospital_window),
        }
    )
    changed_headers = concat(
        array_except("headers", "previous"), array_except("previous", "headers")
    )
    change_type = when(array_contains("headers", col("header")), "added").otherwise(
        "removed"
    )
    return with_previous.withColumn("header", explode(changed_headers)).select(
        "hospital_id",
        "snapshot_date",
        "header",
        "previous_date",
        change_type.alias("change"),
    )


def repeated_files(files: DataFrame) -> DataFrame:
    """Find byte-for-byte duplicates of earlier files. Shuffles SHA-256 digests rather than file contents."""
    metadata_columns = ["file_path", "hospital_id", "snapshot_date", "size_bytes"]
    digest = map_file_content(
        files,
        unhex(sha2("content", 256)),
        lambda stream: hashlib.file_digest(stream, "sha256").digest(),
    )
    digests = materialize_if_large(
        files.select(*metadata_columns, digest.alias("digest"))
    )
    originals = first_per_group(
        digests, ["digest"], ["snapshot_date", "file_path"]
    ).select(
        "digest",
        col("file_path").alias("original_path"),
        col("hospital_id").alias("original_hospital"),
    )
    duplicates = digests.join(materialize_if_large(originals), "digest").filter(
        col("file_path") != col("original_path")
    )
    same_hospital = col("hospital_id") == col("original_hospital")
    return duplicates.select(
        *metadata_columns, "original_path", same_hospital.alias("same_hospital")
    )


def file_freshness(
    hospitals: DataFrame, files: DataFrame, max_age_days: int = 365
) -> DataFrame:
    """Report the age of each registered hospital's latest file at fetch time, based on its stated update date."""
    latest_metadata = read_metadata(
        filter_files_by_listing(
            files, filter_registered(list_latest_snapshots(files), hospitals)
        )
    )
    age = col("age_days")
    status = (
        when(col("file_path").isNull(), "no_file")
        .when(col("problem").isNotNull(), "unreadable")
        .when(age.isNull(), "undated")
        .when(age < 0, "future")
        .when(age > max_age_days, "stale")
        .otherwise("current")
    )
    return (
        hospitals.select("hospital_id")
        .join(latest_metadata, "hospital_id", "left")
        .withColumn("stated_date", stated_date("last_updated_on"))
        .withColumn("age_days", datediff("snapshot_date", "stated_date"))
        .select(
            "hospital_id", "snapshot_date", "stated_date", age, status.alias("status")
        )
    )
