"""Price comparison queries across markets, hospitals, payers and plans."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import benchmarks, formulas, markets, price_lists, rates
from chargelens.operators.models import Models
from chargelens.sources.tables import read_table, read_tables


def market_price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash price range and the cheapest hospital for each service in each city."""
    hospitals = read_table(spark, data_dir, "hospitals")
    return markets.market_price_variation(
        Models.read(spark, data_dir).offers, hospitals
    )


def market_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices between pairs of hospitals in the same city on the services they have in common."""
    return markets.compare_hospital_pairs(
        Models.read(spark, data_dir).offers, read_table(spark, data_dir, "hospitals")
    )


def hospital_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each hospital's cash prices against benchmark prices and rank it within its state."""
    hospitals = read_table(spark, data_dir, "hospitals")
    return benchmarks.hospital_price_index(
        Models.read(spark, data_dir).offers, hospitals
    )


def shoppable_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's coverage and cost for the basket of common shoppable services."""
    tables = read_tables(spark, data_dir, "hospitals", "shoppable_services")
    return benchmarks.shoppable_basket(Models.read(spark, data_dir).offers, *tables)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cash price outliers across hospitals that are likely placeholders or data entry errors."""
    return benchmarks.price_outliers(Models.read(spark, data_dir).offers)


def setting_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between inpatient and outpatient prices for each service."""
    return benchmarks.setting_price_gap(Models.read(spark, data_dir).facts)


def similar_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals with near-duplicate price lists, which should not be treated as independent."""
    return price_lists.similar_price_lists(Models.read(spark, data_dir).offers)


def payer_rate_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each payer's rates against other payers for the same service and hospital."""
    return rates.payer_rate_benchmark(Models.read(spark, data_dir).facts)


def cash_wins_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much the cash price is below the negotiated rate, per hospital and plan."""
    return rates.cash_wins_by_plan(Models.read(spark, data_dir).facts)


def effective_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median rates before and after converting percentages of the gross charge to dollars."""
    return rates.effective_rates(read_table(spark, data_dir, "standard_charges"))


def conflicting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that a hospital lists more than once for the same service and plan."""
    return rates.find_conflicting_rates(Models.read(spark, data_dir).facts)


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each service's negotiated rates."""
    return rates.compute_rate_percentiles(Models.read(spark, data_dir).facts)


def price_contract_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dollar amounts for rates published only as free-text formulas."""
    tables = read_tables(
        spark,
        data_dir,
        "standard_charges",
        "fee_schedules",
        "purchase_costs",
        "typical_stays",
    )
    return formulas.price_formulas(*tables)
