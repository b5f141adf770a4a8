"""Queries that track prices and data completeness over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, unix_seconds

from chargelens.distributed.workspace import store
from chargelens.operators import history
from chargelens.plans.history import cash_periods, merge_cash_periods
from chargelens.plans.warehouse import Warehouse
from chargelens.sources.tables import read_table


def snapshot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by hospital, service and snapshot, then write and return the table."""
    prices = history.aggregate_snapshot_prices(
        read_table(spark, data_dir, "charge_lines")
    )
    return store(prices, Warehouse.scratch(spark).path("history", "prices"))


def snapshot_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the services added, removed or repriced in each new snapshot."""
    return history.detect_price_changes(read_table(spark, data_dir, "charge_lines"))


def cash_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cash price validity periods (SCD Type 2) in two incremental loads, split by arrival time."""
    lines = read_table(spark, data_dir, "charge_lines")
    warehouse = Warehouse.scratch(spark)
    arrival_time = unix_seconds("received_at")
    is_early = arrival_time <= lit(lines.agg(avg(arrival_time)).first()[0])
    for load in (lines.filter(is_early), lines.filter(~is_early)):
        merge_cash_periods(load, warehouse)
    return cash_periods(warehouse).read()


def price_variation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cash price variation across hospitals as of each quarter end."""
    return history.compute_variation_as_of(read_table(spark, data_dir, "charge_lines"))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly cash price index, comparing only prices for the same service and hospital."""
    return history.compute_monthly_trend(read_table(spark, data_dir, "charge_lines"))


def scorecard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each hospital's completeness across snapshots and flag sudden drops in cash price coverage."""
    return history.compute_scorecard_trend(read_table(spark, data_dir, "charge_lines"))
