"""Queries that serve the price comparison site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, inline

from chargelens.operators import search, site
from chargelens.operators.models import Models
from chargelens.plans.export import export_cards
from chargelens.plans.warehouse import Warehouse
from chargelens.sources.tables import read_table


def service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each comparable service with nested offers and return it with comma-separated hospital IDs."""
    models = Models.read(spark, data_dir)
    nested_cards = site.service_cards(models.prices, models.services, models.hospitals)
    cards = Warehouse.scratch(spark).store_mart("service_cards", nested_cards)
    return cards.withColumn("hospital_ids", array_join("offers.hospital_id", ",")).drop(
        "offers"
    )


def export_service_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each comparable service's full offer records as paginated JSON and read them back, one per row."""
    pages = export_cards(
        Models.read(spark, data_dir).comparable, Warehouse.scratch(spark)
    )
    offers = pages.select("page_no", "n_pages", inline("offers"))
    leading_columns = ["service_key", "offer_no", "page_no", "n_pages"]
    return offers.select(*leading_columns, *offers.drop(*leading_columns).columns)


def offer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals by cash price for each comparable service."""
    return site.offer_ranking(Models.read(spark, data_dir).offers)


def top_spread_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six services with the widest cash price spread."""
    return site.get_top_spreads(Models.read(spark, data_dir).spreads)


def search_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twelve comparable services for each search term."""
    return search.search_services(
        Models.read(spark, data_dir).spreads,
        read_table(spark, data_dir, "search_requests"),
    )


def top_price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten services with the highest cash price variation."""
    return site.get_top_variation(Models.read(spark, data_dir).variation)


def top_cash_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest savings from paying cash."""
    return site.top_cash_wins(Models.read(spark, data_dir).cash_vs_negotiated)


def cash_win_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers with a cash price below the negotiated rate, along with the total compared."""
    return site.cash_win_summary(Models.read(spark, data_dir).cash_vs_negotiated)


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the comparison rows for display, with short hospital names and whole-dollar prices."""
    return site.report_labels(
        Models.read(spark, data_dir).comparable,
        read_table(spark, data_dir, "short_names"),
    )
