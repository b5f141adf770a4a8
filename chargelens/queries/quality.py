"""Data quality queries: cleaning, validation and completeness."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from chargelens.distributed.workspace import materialize, materialize_if_large
from chargelens.functions.cells import signed_price
from chargelens.functions.codes import CODE_COLUMNS
from chargelens.functions.filters import where_computed
from chargelens.operators import checks, cleaning, compliance, scorecard, star
from chargelens.plans.build import build_checked_views
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import (
    FILE_METADATA_SCHEMA,
    PRICE_COLUMNS,
    STAGED_CHARGES_SCHEMA,
    TEXT_COLUMNS,
)
from chargelens.sources.scorecard_csv import write_scorecard
from chargelens.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# Source columns for the hospital and service dimensions.
_DIMENSION_COLUMNS = (
    "hospital_id",
    *FILE_METADATA_SCHEMA.names,
    "description",
    "setting",
    *CODE_COLUMNS,
)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incoming line's prices as numbers; missing, invalid and placeholder values become null."""
    return cleaning.clean_cells(
        read_table(spark, data_dir, "charge_lines").select("line_id", *PRICE_COLUMNS)
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each incoming line's text columns and replace missing-value markers with null."""
    return cleaning.clean_cells(
        read_table(spark, data_dir, "charge_lines").select("line_id", *TEXT_COLUMNS)
    )


def canonicalize_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming lines and conform them to the staged schema, keeping unusable lines."""
    lines = read_table(spark, data_dir, "charge_lines").select(*cleaning.LINE_COLUMNS)
    return cleaning.conform(cleaning.deduplicate_lines(lines))


def usable_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated incoming lines that have a description and a code."""
    observation = Observation()
    usable = materialize(
        cleaning.usable_lines(read_table(spark, data_dir, "charge_lines"), observation)
    )
    if n_dropped := observation.get["n_dropped"]:
        log.warning("%d lines lack a description or a code", n_dropped)
    return usable


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values discarded during cleaning by hospital, price column and reason."""
    return cleaning.count_cleaning_outcomes(read_table(spark, data_dir, "charge_lines"))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price completeness scorecard per hospital and also write it as CSV."""
    scores = materialize(
        scorecard.quality_scorecard(read_table(spark, data_dir, "standard_charges"))
    )
    write_scorecard(scores, Warehouse.scratch(spark).scorecard_path)
    return scores


def scorecard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scorecard as CSV and read it back."""
    scores = scorecard.quality_scorecard(
        read_table(spark, data_dir, "standard_charges")
    )
    return write_scorecard(scores, Warehouse.scratch(spark).scorecard_path)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight warehouse checks on incoming lines, before unusable lines or negative prices are dropped."""
    lines = read_table(spark, data_dir, "charge_lines").select(
        "line_id", *_DIMENSION_COLUMNS, "gross_charge"
    )
    conformed_lines = materialize(
        cleaning.conform(cleaning.deduplicate_lines(lines), accept=signed_price)
    )
    *_, report = build_checked_views(conformed_lines.to(STAGED_CHARGES_SCHEMA))
    return report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming lines with a missing hospital ID or description."""
    return checks.find_lines_missing_values(read_table(spark, data_dir, "charge_lines"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys that would be duplicated if all snapshots were loaded together."""
    # Repeated lines do not affect which keys are duplicated, so clean each distinct row only once.
    lines = (
        read_table(spark, data_dir, "charge_lines")
        .select(*_DIMENSION_COLUMNS)
        .distinct()
    )
    charges = materialize_if_large(
        where_computed(cleaning.conform(lines), cleaning.is_usable())
    )
    duplicates = {
        checks.HOSPITALS: checks.find_duplicate_values(
            star.build_hospital_dimension(charges), "hospital_id"
        ),
        checks.SERVICES: checks.find_duplicate_values(
            star.build_service_dimension(charges), "service_key"
        ),
    }
    return checks.labelled_union(duplicates, "model").toDF(
        "model", "key_value", "n_rows"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospital IDs in charges, lines and files that are missing from the hospital registry."""
    hospitals = read_table(spark, data_dir, "hospitals")
    orphans = {
        name: checks.find_orphaned_values(
            read_table(spark, data_dir, name), hospitals, "hospital_id"
        )
        for name in ("standard_charges", "charge_lines", "raw_files")
    }
    return checks.labelled_union(orphans, "child_table")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming lines with a negative gross charge."""
    return checks.find_lines_below_minimum(read_table(spark, data_dir, "charge_lines"))


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which hospitals publish usable prices, by health system, by state and overall."""
    return compliance.compliance_rollup(
        *read_tables(spark, data_dir, "standard_charges", "hospitals")
    )


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of descriptions, services and payers, by state and overall."""
    return compliance.catalog_counts(
        *read_tables(spark, data_dir, "standard_charges", "hospitals")
    )


def price_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with inconsistent prices for each hospital."""
    return compliance.price_consistency_audit(
        read_table(spark, data_dir, "standard_charges")
    )
