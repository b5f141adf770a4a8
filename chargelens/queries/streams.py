"""Streaming jobs, each run by replaying its stored input table as a stream."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators.models import Models
from chargelens.plans.stage import compute_control_totals
from chargelens.plans.warehouse import Warehouse
from chargelens.sources.tables import read_table
from chargelens.streaming import current, files, lines
from chargelens.streaming.replay import run_replayed


def stream_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage price files as they arrive and return each hospital's final source file and control totals."""
    warehouse = Warehouse.scratch(spark)
    hospitals = read_table(spark, data_dir, "hospitals")
    run_replayed(
        spark,
        data_dir,
        "raw_files",
        lambda stream: files.stage_files(stream, hospitals, warehouse),
    )
    staged_files = warehouse.staged.ledger().select(
        "hospital_id", "file_path", "snapshot_date"
    )
    totals = staged_files.join(
        compute_control_totals(warehouse.staged.read()), "hospital_id", "left"
    )
    return totals.fillna(0, ["staged_rows", "cash_rows"])


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines as they arrive and count the stored, quarantined and late lines per snapshot."""
    warehouse = Warehouse.scratch(spark)
    run_replayed(
        spark,
        data_dir,
        "charge_lines",
        lambda stream: lines.clean_lines(stream, warehouse),
    )
    return lines.count_lines_by_snapshot(warehouse)


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the scorecard for each hospital's latest snapshot as lines arrive."""
    warehouse = Warehouse.scratch(spark)
    run_replayed(
        spark,
        data_dir,
        "charge_lines",
        lambda stream: current.maintain_current_scorecard(stream, warehouse),
    )
    return current.get_scorecard_table(warehouse).read()


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current price for each service and hospital as lines arrive."""
    warehouse = Warehouse.scratch(spark)
    run_replayed(
        spark,
        data_dir,
        "charge_lines",
        lambda stream: current.current_prices(stream, warehouse),
    )
    return current.get_price_table(warehouse).read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for incoming cash prices that deviate sharply from the benchmark price."""
    warehouse = Warehouse.scratch(spark)
    offers = Models.read(spark, data_dir).offers
    run_replayed(
        spark,
        data_dir,
        "charge_lines",
        lambda stream: lines.price_alerts(stream, offers, warehouse),
    )
    return lines.read_alerts(warehouse)


def stream_download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly download metrics: attempts, failures and bytes ingested."""
    warehouse = Warehouse.scratch(spark)
    run_replayed(
        spark,
        data_dir,
        "downloads",
        lambda stream: files.download_health(stream, warehouse),
    )
    return files.get_hourly_health_table(warehouse).read()
