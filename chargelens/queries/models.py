"""Queries for the star schema and the marts."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.functions.codes import CODE_COLUMNS
from chargelens.operators import marts, scorecard, star
from chargelens.operators.models import Models
from chargelens.plans.warehouse import (
    CASH_VS_NEGOTIATED,
    COMPARISON,
    VARIATION,
    Warehouse,
)
from chargelens.sources.json_export import read_json_arrays, write_json_arrays
from chargelens.sources.tables import read_table


def staging_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the charges to a scratch warehouse's staged table, then read them back."""
    staged_table = Warehouse.scratch(spark).staged
    staged_table.overwrite(read_table(spark, data_dir, "standard_charges"))
    return staged_table.read()


def resolve_billing_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charge's two source codes with the billing code, type and service key resolved from them."""
    return star.with_service_key(
        read_table(spark, data_dir, "standard_charges").select(
            "hospital_id", *CODE_COLUMNS
        )
    )


def stg_standard_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view: every charge with its billing code and parsed update date."""
    return Models.read(spark, data_dir).staging


def dim_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hospital dimension, with each hospital's latest declared update date."""
    return star.build_hospital_dimension(
        read_table(spark, data_dir, "standard_charges")
    )


def dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service dimension: each billing code and type with its most common description."""
    return star.build_service_dimension(read_table(spark, data_dir, "standard_charges"))


def fct_standard_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: every billable charge, with its hospital and service keys."""
    return Models.read(spark, data_dir).facts


def hospital_service_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices per hospital and service across settings and plans."""
    return Models.read(spark, data_dir).prices


def mart_cash_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the comparison mart: the price of each service at each hospital."""
    return Warehouse.scratch(spark).store_mart(
        COMPARISON, Models.read(spark, data_dir).comparison
    )


def mart_price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the variation mart: the spread of cash prices for each service."""
    mart = Models.read(spark, data_dir).variation.orderBy(*marts.variation_sort_order())
    return Warehouse.scratch(spark).store_mart(VARIATION, mart)


def mart_cash_vs_negotiated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart that compares cash prices with the median negotiated rate."""
    mart = Models.read(spark, data_dir).cash_vs_negotiated.orderBy(
        *marts.savings_sort_order()
    )
    return Warehouse.scratch(spark).store_mart(CASH_VS_NEGOTIATED, mart)


def comparable_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers for services that have a cash price at two or more hospitals."""
    return Models.read(spark, data_dir).comparable


def hospital_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's update date and completeness scores."""
    models = Models.read(spark, data_dir)
    return scorecard.hospital_quality(models.hospitals, models.scorecard)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comparison dataset as JSON, then read it back."""
    offers = Models.read(spark, data_dir).comparable
    path = Warehouse.scratch(spark).path("exports", "comparison")
    write_json_arrays(offers, path)
    return read_json_arrays(spark, path, offers.schema)
