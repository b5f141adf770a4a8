"""Ingestion jobs that load the staged table from the raw store: in full, in resumable batches, or by upsert."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from chargelens.distributed.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
)
from chargelens.operators.cleaning import canonicalize, is_usable
from chargelens.operators.scorecard import quality_scorecard
from chargelens.operators.snapshots import (
    list_latest_snapshots,
    filter_files_by_listing,
    filter_registered,
)
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import FILE_IDENTITY_SCHEMA, STAGED_CHARGES_SCHEMA
from chargelens.sources.price_files import (
    filter_price_files,
    read_part_records,
    materialize_file_records,
)
from chargelens.sources.scorecard_csv import write_scorecard

log = logging.getLogger(__name__)


class StagingError(RuntimeError):
    """Raised when ingestion cannot continue. The warehouse is left unchanged."""


class ParsedFiles:
    """Parsed price files, materialized in scratch storage so that records and reports share a single pass."""

    def __init__(self, files: DataFrame, file_format: str | None = None):
        self._rows, (self.n_rows, self.n_unreadable, self.n_dropped) = (
            materialize_file_records(
                read_part_records(files, file_format),
                count("*"),
                count("problem"),
                count_if(col("is_record") & ~is_usable()),
            )
        )
        if self.n_unreadable or self.n_dropped:
            log.warning(
                "%d files are unreadable; %d records lack a description or a code",
                self.n_unreadable,
                self.n_dropped,
            )

    @property
    def records(self) -> DataFrame:
        """All cleaned charge records with their source file path, before filtering and canonicalization."""
        return self._rows.filter("is_record").select(
            "file_path", *STAGED_CHARGES_SCHEMA.names
        )

    @property
    def charges(self) -> DataFrame:
        """The usable records in the staged schema, plus their ``snapshot_date``."""
        return canonicalize(self._rows.filter(_is_usable_record())).select(
            *STAGED_CHARGES_SCHEMA.names, "snapshot_date"
        )

    @property
    def unreadable(self) -> DataFrame:
        """The files that could not be read, with the reason in ``problem``."""
        return self._rows.filter(col("problem").isNotNull()).select(
            *FILE_IDENTITY_SCHEMA.names, "file_format", "problem"
        )

    @property
    def files(self) -> DataFrame:
        """One row per file, with its format, its ``problem`` if any, and its record counts."""
        return self._rows.groupBy(
            *FILE_IDENTITY_SCHEMA.names, "file_format", "problem"
        ).agg(
            count_if("is_record").alias("parsed_rows"),
            count_if(_is_usable_record()).alias("usable_rows"),
        )


@dataclass(frozen=True)
class StagingResult:
    """The outputs of a full ingestion run, read back from storage."""

    charges: DataFrame
    scorecard: DataFrame
    report: DataFrame


def ingest(files: DataFrame, file_format: str, warehouse: Warehouse) -> DataFrame:
    """Parse all price files of one format into records. Failures are listed in the ``unreadable_files`` report."""
    parsed = ParsedFiles(filter_price_files(files, file_format), file_format)
    warehouse.store_report("unreadable_files", parsed.unreadable)
    if parsed.n_unreadable:
        log.warning(
            "Paths and reasons are in %s", warehouse.path("reports", "unreadable_files")
        )
    return parsed.records


def get_current_listing(hospitals: DataFrame, files: DataFrame) -> DataFrame:
    """Return the listing of each registered hospital's latest price file."""
    return filter_registered(list_latest_snapshots(files), hospitals)


def get_current_files(hospitals: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``files`` to each registered hospital's latest price file."""
    return filter_files_by_listing(files, get_current_listing(hospitals, files))


def filter_to_hospital(hospitals: DataFrame, hospital_id: str) -> DataFrame:
    """Filter the registry to ``hospital_id``, raising ``StagingError`` if it is not registered."""
    entry = hospitals.filter(col("hospital_id") == hospital_id)
    if entry.isEmpty():
        raise StagingError(f"Hospital {hospital_id!r} is not in the registry.")
    return entry


def stage(
    hospitals: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    hospital_id: str | None = None,
    strict: bool = False,
) -> StagingResult:
    """Overwrite the staged table and its scorecard from each registered hospital's latest file.

    With ``hospital_id``, both will contain only that hospital; use ``upsert`` to preserve the others.
    Hospitals without a readable file are reported and skipped. With ``strict``, an unreadable file
    raises ``StagingError`` instead.
    """
    if hospital_id is not None:
        hospitals = filter_to_hospital(hospitals, hospital_id)
        files = files.filter(col("hospital_id") == hospital_id)

    parsed = ParsedFiles(get_current_files(hospitals, files))
    if not parsed.n_rows:
        raise StagingError("No registered hospital has a price file.")
    if strict and parsed.n_unreadable:
        example = parsed.unreadable.orderBy("file_path").first()
        raise StagingError(
            f"{parsed.n_unreadable} files are unreadable, such as {example.file_path}: {example.problem}."
        )

    outcomes = _build_outcome_report(
        hospitals, parsed.files.withColumnRenamed("usable_rows", "staged_rows")
    )
    return StagingResult(
        *run_concurrently(
            warehouse.spark,
            lambda: warehouse.staged.overwrite(parsed.charges, parsed.files),
            lambda: write_scorecard(
                quality_scorecard(parsed.charges), warehouse.scorecard_path
            ),
            lambda: warehouse.store_report("staging", outcomes),
        )
    )


def stage_in_batches(
    hospitals: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    steps: int = 8,
    stop_after: int | None = None,
    keep_others: bool = False,
) -> None:
    """Stage the latest files that are not yet staged in up to ``steps`` batches, committing after each.

    Call this again to resume a run that failed or was ended early by ``stop_after``: the staged table's
    ledger tracks processed files, and uncommitted batches are redone. As in a full run, rows of hospitals
    that are unregistered or have no file are deleted, unless ``keep_others`` is set.
    """
    processed = warehouse.staged.ledger()
    listing = get_current_listing(hospitals, files)
    pending = listing.join(processed, ["file_path", "size_bytes"], "anti")
    pending = materialize(
        pending.withColumn("step", pmod(xxhash64("hospital_id"), lit(steps)))
    )
    pending_steps = pending.agg(sort_array(collect_set("step"))).first()[0]
    for step in pending_steps[:stop_after]:
        replace_hospitals(files, pending.filter(col("step") == step), warehouse)
    if not keep_others and pending_steps == pending_steps[:stop_after]:
        obsolete_ids = materialize(
            _read_stored_hospital_ids(warehouse).join(listing, "hospital_id", "anti")
        )
        if not obsolete_ids.isEmpty():
            warehouse.staged.replace(warehouse.staged.read().limit(0), obsolete_ids)


def compact(hospitals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rewrite the staged table as plain Parquet without superseded rows, and return the compacted table.

    Unregistered hospitals are removed and listed in the ``removed_hospitals`` report.
    """
    counts = (
        warehouse.staged.read()
        .groupBy("hospital_id")
        .agg(count("*").alias("removed_rows"))
    )
    removed = warehouse.store_report(
        "removed_hospitals", materialize(counts).join(hospitals, "hospital_id", "anti")
    )
    if n_removed := removed.count():
        log.warning(
            "%d hospitals are removed; see %s",
            n_removed,
            warehouse.path("reports", "removed_hospitals"),
        )
    return warehouse.staged.compact(hospitals)


def get_staging_outcomes(hospitals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each registered hospital's staging outcome, based on the staged table and its ledger."""
    row_counts = (
        warehouse.staged.read()
        .groupBy("hospital_id")
        .agg(count("*").alias("staged_rows"))
    )
    return _build_outcome_report(
        hospitals, warehouse.staged.ledger().join(row_counts, "hospital_id", "left")
    )


def replace_hospitals(
    files: DataFrame, listing: DataFrame, warehouse: Warehouse
) -> None:
    """Replace each listed hospital's staged rows with its file's rows. An unreadable file leaves it with none."""
    with scratch_scope(warehouse.spark):
        parsed = ParsedFiles(filter_files_by_listing(files, listing))
        warehouse.staged.replace(parsed.charges, parsed.files)


def upsert(hospitals: DataFrame, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the staged rows of each hospital whose latest file has usable records, and return the new rows.

    A hospital keeps its existing rows if its file is missing, unreadable or empty.
    """
    parsed = ParsedFiles(get_current_files(hospitals, files))
    warehouse.staged.replace(
        parsed.charges, parsed.files.filter(col("usable_rows") > 0)
    )
    return parsed.charges


def rebuild_scorecard(warehouse: Warehouse) -> DataFrame:
    """Overwrite the scorecard from the current staged table, then read it back."""
    return write_scorecard(
        quality_scorecard(warehouse.staged.read()), warehouse.scorecard_path
    )


def compute_control_totals(charges: DataFrame) -> DataFrame:
    """Compute control totals per hospital: the row count, and the count and sum of cash prices."""
    return charges.groupBy("hospital_id").agg(
        count("*").alias("staged_rows"),
        count("discounted_cash").alias("cash_rows"),
        F.sum("discounted_cash").alias("cash_total"),
    )


def summarize_upsert(
    before: DataFrame, incoming: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each hospital's upsert action (``inserted``, ``replaced`` or ``kept``) and control totals."""
    before_counts = before.groupBy("hospital_id").agg(count("*").alias("rows_before"))
    incoming_counts = incoming.groupBy("hospital_id").agg(
        count("*").alias("rows_incoming")
    )
    action = when(col("rows_before").isNull(), "inserted").when(
        col("rows_incoming").isNull(), "kept"
    )
    totals = (
        compute_control_totals(after)
        .join(before_counts, "hospital_id", "left")
        .join(incoming_counts, "hospital_id", "left")
    )
    return totals.select(
        "hospital_id",
        action.otherwise("replaced").alias("action"),
        zeroifnull("rows_before").alias("rows_before"),
        col("staged_rows").alias("rows_after"),
        "cash_rows",
        "cash_total",
    )


def _read_stored_hospital_ids(warehouse: Warehouse) -> DataFrame:
    entries_with_file = warehouse.staged.ledger().filter(col("file_path").isNotNull())
    return (
        warehouse.staged.read()
        .select("hospital_id")
        .union(entries_with_file.select("hospital_id"))
        .distinct()
    )


def _is_usable_record() -> Column:
    return col("is_record") & is_usable()


def _build_outcome_report(hospitals: DataFrame, staged_files: DataFrame) -> DataFrame:
    outcome = when(col("file_path").isNull(), "no_file").when(
        col("problem").isNotNull(), "unreadable"
    )
    hospital_files = hospitals.select("hospital_id").join(
        staged_files, "hospital_id", "left"
    )
    return hospital_files.fillna(0, ["parsed_rows", "staged_rows"]).select(
        "hospital_id",
        "file_path",
        outcome.otherwise("staged").alias("outcome"),
        "parsed_rows",
        "staged_rows",
        (col("parsed_rows") - col("staged_rows")).alias("dropped_rows"),
    )
