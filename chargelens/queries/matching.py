"""Queries that match codes, payers and services, and estimate missing values."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.learning import (
    code_prediction,
    peer_groups,
    price_estimates,
    price_levels,
)
from chargelens.operators import crosswalks, equivalence, star
from chargelens.operators.models import Models
from chargelens.sources.tables import read_table


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk of the billing and drug codes that hospitals list together."""
    return crosswalks.code_families(read_table(spark, data_dir, "standard_charges"))


def payer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a payer's name to its canonical name."""
    return crosswalks.payer_name_groups(read_table(spark, data_dir, "standard_charges"))


def match_uncoded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a service for each item published without a billing code."""
    charges = read_table(spark, data_dir, "standard_charges")
    return crosswalks.match_uncoded_items(
        charges, star.build_service_dimension(charges)
    )


def equivalent_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equivalent services billed under different codes and compare their prices."""
    return equivalence.equivalent_services(Models.read(spark, data_dir))


def predict_billing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service for each description using a model trained on other hospitals."""
    return code_prediction.predict_billing_codes(
        read_table(spark, data_dir, "standard_charges")
    ).rows


def estimate_cash_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's cash price with its own published price held out."""
    return price_estimates.estimate_cash_prices(
        Models.read(spark, data_dir).offers
    ).rows


def estimate_negotiated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plan's negotiated rate in dollars with its own published rate held out."""
    return price_estimates.estimate_negotiated_rates(
        Models.read(spark, data_dir).facts
    ).rows


def adjusted_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's overall price level, adjusted for service mix."""
    return price_levels.adjusted_price_levels(Models.read(spark, data_dir).offers)


def hospital_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into five peer groups by their patterns of missing data."""
    return peer_groups.hospital_peer_groups(
        read_table(spark, data_dir, "standard_charges")
    )
