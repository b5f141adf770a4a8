"""Batch pipeline runs, from ingestion to export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from chargelens.distributed.workspace import (
    materialize,
    run_concurrently,
    materialize_if_large,
)
from chargelens.operators.checks import HOSPITALS, labelled_union
from chargelens.operators.cleaning import usable_lines
from chargelens.operators.history import SNAPSHOT_KEYS
from chargelens.operators.models import Models
from chargelens.operators.scorecard import quality_scorecard
from chargelens.plans import acquire, build, export, history, publish, refresh, stage
from chargelens.plans.warehouse import (
    CASH_VS_NEGOTIATED,
    COMPARISON,
    VARIATION,
    Warehouse,
)
from chargelens.sources.tables import read_table, read_tables


def acquire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each registered hospital's downloaded price file into the raw store and report its status."""
    tables = read_tables(spark, data_dir, "hospitals", "pointer_responses", "downloads")
    return acquire.acquire(*tables, Warehouse.scratch(spark))


def stage_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every registered hospital's latest price file and return the staged table."""
    return stage.stage(
        *read_tables(spark, data_dir, "hospitals", "raw_files"),
        Warehouse.scratch(spark)
    ).charges


def stage_one_hospital(
    spark: SparkSession, data_dir: str, hospital_id: str | None = None
) -> DataFrame:
    """Stage one hospital, by default the one with the largest current file, and return its scorecard."""
    hospitals, files = read_tables(spark, data_dir, "hospitals", "raw_files")
    if hospital_id is None:
        largest_file = (
            stage.get_current_listing(hospitals, files)
            .orderBy(desc("size_bytes"), "hospital_id")
            .first()
        )
        hospital_id = largest_file and largest_file.hospital_id
    return stage.stage(
        hospitals, files, Warehouse.scratch(spark), hospital_id
    ).scorecard


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema, write the marts unless a check fails, and report each model's status and size."""
    return build.build(
        read_table(spark, data_dir, "standard_charges"), Warehouse.scratch(spark)
    ).summary()


def export_site_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the site's four JSON datasets and profile every key in the output files."""
    charges = read_table(spark, data_dir, "standard_charges")
    warehouse = Warehouse.scratch(spark)
    return export.profile_exports(_publish_unchecked(charges, warehouse), warehouse)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw store and return the comparison export (empty if a check blocked it)."""
    result = refresh.refresh(
        *read_tables(spark, data_dir, "hospitals", "raw_files"),
        Warehouse.scratch(spark)
    )
    return (
        result.exports["comparison"]
        if result.exports
        else build.build_comparison(result.build.models).limit(0)
    )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new downloads to the raw store, rebuild, and return each hospital's scores and source file."""
    tables = read_tables(
        spark, data_dir, "hospitals", "pointer_responses", "downloads", "raw_files"
    )
    _, hospitals = refresh.run_monthly_refresh(*tables, Warehouse.scratch(spark))
    return hospitals


def resume_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt staging halfway, resume it, and return the outcome for every registered hospital."""
    (hospitals, files), warehouse = read_tables(
        spark, data_dir, "hospitals", "raw_files"
    ), Warehouse.scratch(spark)
    stage.stage_in_batches(hospitals, files, warehouse, steps=2, stop_after=1)
    stage.stage_in_batches(hospitals, files, warehouse, steps=2)
    return stage.get_staging_outcomes(hospitals, warehouse)


def upsert_staged_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest files into a stored copy of the staged table and summarize the changes per hospital."""
    charges, hospitals, files = read_tables(
        spark, data_dir, "standard_charges", "hospitals", "raw_files"
    )
    warehouse = Warehouse.scratch(spark)
    before = warehouse.staged.overwrite(charges)
    incoming = stage.upsert(hospitals, files, warehouse)
    return stage.summarize_upsert(before, incoming, warehouse.staged.read())


def update_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the marts for hospitals with new files and flag each change in the variation mart."""
    charges, hospitals, files = read_tables(
        spark, data_dir, "standard_charges", "hospitals", "raw_files"
    )
    warehouse = Warehouse.scratch(spark)

    def upsert_files() -> DataFrame:
        warehouse.staged.overwrite(charges)
        return stage.upsert(hospitals, files, warehouse)

    incoming, _ = run_concurrently(
        spark,
        upsert_files,
        lambda: build.write_marts(Models(charges).comparison, warehouse),
    )
    return build.update_marts(incoming, warehouse)


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the charge history from all retained snapshots and return counts per snapshot."""
    return history.backfill(
        *read_tables(spark, data_dir, "hospitals", "raw_files"),
        Warehouse.scratch(spark)
    )


def compact_staged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest files into the staged table, compact it, and read its directory as plain Parquet."""
    charges, hospitals, files = read_tables(
        spark, data_dir, "standard_charges", "hospitals", "raw_files"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.staged.overwrite(charges)
    stage.upsert(hospitals, files, warehouse)
    return stage.compact(hospitals, warehouse)


def publish_checked_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the latest lines, then the latest files, to a live warehouse and report each load's checks."""
    tables = read_tables(
        spark, data_dir, "standard_charges", "charge_lines", "hospitals", "raw_files"
    )
    (charges, lines, hospitals, files), warehouse = tables, Warehouse.scratch(spark)
    latest_dates = materialize_if_large(
        lines.groupBy("hospital_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    *loads, _ = run_concurrently(
        spark,
        lambda: materialize(
            usable_lines(lines.join(latest_dates, SNAPSHOT_KEYS, "semi"))
        ),
        lambda: stage.ParsedFiles(stage.get_current_files(hospitals, files)).charges,
        lambda: _publish_unchecked(warehouse.staged.overwrite(charges), warehouse),
    )
    return DataFrame.union(
        *[
            _publish_and_report(load_no, load, warehouse)
            for load_no, load in enumerate(loads, start=1)
        ]
    )


def _publish_unchecked(
    charges: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    views = build.star_views(charges)
    marts, scorecard = run_concurrently(
        warehouse.spark,
        lambda: build.write_marts(build.build_comparison(views), warehouse),
        partial(materialize, quality_scorecard(charges)),
    )
    return export.export(marts, views[HOSPITALS], scorecard, warehouse)


def _publish_and_report(
    load_no: int, load: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Try to publish a load and return its check results with the row counts of the live tables.

    The report is materialized before the next load modifies those tables.
    """
    decision = publish.publish_load(load, warehouse)
    live_tables = {
        "staged_rows": warehouse.staged.read().select(),
        "comparison_rows": warehouse.mart(COMPARISON).select(),
        "variation_rows": warehouse.mart(VARIATION).select(),
        "cash_vs_negotiated_rows": warehouse.mart(CASH_VS_NEGOTIATED).select(),
    }
    row_counts = dict(
        labelled_union(live_tables, "name").groupBy("name").count().collect()
    )
    check_results = decision.report.drop("severity").select(
        lit(load_no).alias("load_no"), "*"
    )
    count_columns = {
        name: lit(row_counts.get(name, 0)).cast("long") for name in live_tables
    }
    return materialize(
        check_results.withColumn("accepted", lit(decision.accepted)).withColumns(
            count_columns
        )
    )
