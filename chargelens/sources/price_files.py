"""Read CSV and JSON price files into a common schema in a single pass."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exists, when

from chargelens.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
)
from chargelens.functions import ColumnOrName, as_column
from chargelens.functions.codes import CODE_COLUMNS
from chargelens.functions.filters import where_computed
from chargelens.schemas import (
    FILE_IDENTITY_SCHEMA,
    FILE_LISTING_SCHEMA,
    STAGED_CHARGES_SCHEMA,
)
from chargelens.settings import FILE_PART_BYTES
from chargelens.sources import json_documents, tall_csv, wide_csv
from chargelens.sources.file_parts import (
    detect_format,
    split_files,
    with_content,
    with_leading_bytes,
)

_RECORD_READERS = {"csv": tall_csv.read_records, "json": json_documents.read_records}


def format_from_extension(file_name: ColumnOrName) -> Column:
    """Return ``csv`` or ``json`` based on the case-insensitive file extension, or null for any other file."""
    name = as_column(file_name)
    return when(name.rlike(r"(?i)\.csv\z"), "csv").when(
        name.rlike(r"(?i)\.json\z"), "json"
    )


def filter_price_files(files: DataFrame, file_format: str | None = None) -> DataFrame:
    """Filter to price files by extension. With ``file_format``, also add ``opening`` and filter by detected format."""
    candidates = files.filter(format_from_extension("file_name").isNotNull())
    return (
        with_leading_bytes(candidates).filter(detect_format("opening") == file_format)
        if file_format
        else candidates
    )


def read_part_records(files: DataFrame, file_format: str | None = None) -> DataFrame:
    """Read cleaned charge records from all file parts, optionally of one format, for ``materialize_file_records``.

    Every part produces at least one row: ``is_record`` is false for blank records, items without charges
    and empty parts. ``problem`` holds the error for an unreadable part and is null otherwise.
    """
    parts = split_files(files)
    formats = [file_format] if file_format else _RECORD_READERS
    return reduce(
        DataFrame.unionByName,
        [
            _RECORD_READERS[fmt](_load_parts_by_format(parts, files, fmt))
            for fmt in formats
        ],
    )


def materialize_file_records(
    part_rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize rows read from file parts, propagate errors to the file level, and aggregate the result.

    If any part of a file has a ``problem``, all of the file's rows are replaced by an error row containing
    only its identity, format and problem.
    """
    is_unreadable = col("problem").isNotNull()
    is_split = col("size_bytes") > FILE_PART_BYTES.of(part_rows.sparkSession)
    rows, (n_bad_parts, *metrics) = materialize_with_metrics(
        part_rows, count_if(is_unreadable & is_split), *aggregates
    )
    if not n_bad_parts:
        return rows, metrics
    file_errors = materialize(
        rows.filter(is_unreadable)
        .select(*FILE_IDENTITY_SCHEMA.names, "file_format", "problem")
        .distinct()
    )
    rows = rows.join(file_errors, "file_path", "anti").unionByName(
        file_errors, allowMissingColumns=True
    )
    return rows, list(rows.agg(*aggregates).first()) if aggregates else []


def read_metadata(files: DataFrame) -> DataFrame:
    """Return one row per file with its format, its declared metadata and its ``problem`` if unreadable."""
    parts = split_files(files)
    csv_metadata = tall_csv.read_heads(_load_parts_by_format(parts, files, "csv")).drop(
        "headers"
    )
    json_metadata = json_documents.read_documents(
        _load_parts_by_format(parts, files, "json")
    ).drop("items")
    return materialize_file_records(csv_metadata.unionByName(json_metadata))[
        0
    ].distinct()


def read_csv_heads(files: DataFrame) -> DataFrame:
    """Return one row per CSV price file with a ``readable`` flag, its metadata and its normalized ``headers``."""
    leading_bytes = filter_price_files(files, "csv").select(
        *FILE_LISTING_SCHEMA.names, col("opening").alias("content")
    )
    return tall_csv.read_heads(leading_bytes).withColumn(
        "readable", col("problem").isNull()
    )


def read_item_codes(files: DataFrame) -> DataFrame:
    """Return one row per item in the readable JSON price files, with its two highest-priority codes."""
    items = json_documents.read_items(
        with_content(split_files(filter_price_files(files, "json")), files)
    )
    item_cols = ["item_index", "n_codes", *CODE_COLUMNS]
    indexed_items = items.withColumn(
        "item_index", col("items_before") + col("index") + 1
    )
    rows, _ = materialize_file_records(
        indexed_items.select(
            *FILE_IDENTITY_SCHEMA.names, "file_format", "problem", *item_cols
        )
    )
    return rows.filter(col("item_index").isNotNull()).select("file_path", *item_cols)


def read_wide_records(files: DataFrame) -> DataFrame:
    """Return one cleaned row per record and priced plan from wide CSV files, which name payers in their headers."""
    wide_heads = read_csv_heads(files).filter(
        exists("headers", lambda header: header.rlike(wide_csv.PLAN_HEADER_PATTERN))
    )
    wide_files = files.join(
        materialize_if_large(wide_heads.select("file_path")), "file_path", "semi"
    )
    records = wide_csv.read_records(
        _load_parts_by_format(split_files(wide_files), files, "csv")
    )
    return where_computed(records, col("is_record")).select(
        "file_path", *STAGED_CHARGES_SCHEMA.names
    )


def _load_parts_by_format(
    parts: DataFrame, files: DataFrame, file_format: str
) -> DataFrame:
    # Prevent predicate pushdown so both readers reuse the shuffle and files are scanned and split only once.
    matching_parts = where_computed(parts, col("file_format") == file_format)
    return with_content(matching_parts, files).select(
        *FILE_IDENTITY_SCHEMA.names, "file_format", "content"
    )
