"""Price aggregations and the three marts built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    try_divide,
)

from chargelens.distributed.groups import aggregate_groups
from chargelens.distributed.workspace import materialize_if_large
from chargelens.functions.money import round_half_away_from_zero
from chargelens.operators.star import SERVICE_COLUMNS, deduplicate_services

# An offer is one hospital's prices for one service.
OFFER_KEYS = ["service_key", "hospital_id"]
OFFER_METRICS = (
    "gross_charge",
    "cash_price",
    "min_negotiated",
    "max_negotiated",
    "median_negotiated",
    "n_payers",
)

# Minimum number of hospitals with a cash price for a service to be comparable.
MIN_HOSPITALS = 2


def list_price_aggs() -> list[Column]:
    """Return aggregates for an offer's maximum gross and cash price, the most a patient can be charged."""
    return [
        F.max("gross_charge").alias("gross_charge"),
        F.max("discounted_cash").alias("cash_price"),
    ]


def negotiated_range_aggs() -> list[Column]:
    """Return aggregates for an offer's minimum and maximum negotiated rate."""
    return [
        F.min("negotiated_dollar").alias("min_negotiated"),
        F.max("negotiated_dollar").alias("max_negotiated"),
    ]


def cash_range_aggs() -> list[Column]:
    """Return aggregates for the count, minimum and maximum of non-null cash prices in a group of offers."""
    return [
        count("cash_price").alias("n_hospitals"),
        F.min("cash_price").alias("min_cash_price"),
        F.max("cash_price").alias("max_cash_price"),
    ]


def spread() -> Column:
    """Return the max-to-min price ratio from the ``cash_range_aggs`` columns, or null if the minimum is 0."""
    return try_divide("max_cash_price", "min_cash_price")


def offers(facts: DataFrame) -> DataFrame:
    """Aggregate gross and cash prices per hospital and service, avoiding the cost of a median."""
    return facts.groupBy(*OFFER_KEYS).agg(*list_price_aggs())


def hospital_service_prices(facts: DataFrame) -> DataFrame:
    """Compute all ``OFFER_METRICS`` per hospital and service, across settings and plans."""
    return aggregate_groups(
        facts,
        OFFER_KEYS,
        *list_price_aggs(),
        *negotiated_range_aggs(),
        medians={"median_negotiated": "negotiated_dollar"},
        distinct_counts={"n_payers": "payer_name"},
    )


def build_cash_price_comparison(
    prices: DataFrame, services: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Build the core mart by joining ``hospital_service_prices`` to the service and hospital dimensions."""
    enriched_prices = prices.join(services, "service_key").join(
        hospitals, "hospital_id"
    )
    return enriched_prices.select(
        *SERVICE_COLUMNS, "hospital_name", *OFFER_METRICS, "hospital_id"
    )


def build_price_variation(
    offers: DataFrame, services: DataFrame, min_hospitals: int = MIN_HOSPITALS
) -> DataFrame:
    """Compute each service's cash price spread across hospitals."""
    price_ranges = (
        offers.groupBy("service_key")
        .agg(*cash_range_aggs())
        .filter(col("n_hospitals") >= min_hospitals)
    )
    return price_ranges.join(deduplicate_services(services), "service_key").select(
        "service_key",
        "billing_code",
        "canonical_description",
        "setting",
        "n_hospitals",
        "min_cash_price",
        "max_cash_price",
        round_half_away_from_zero(spread(), 2).alias("spread_ratio"),
        round_half_away_from_zero(
            col("max_cash_price") - col("min_cash_price"), 2
        ).alias("absolute_spread"),
    )


def variation_sort_order() -> list[Column]:
    """Return sort expressions that put the widest spread first."""
    return [desc_nulls_last("spread_ratio"), asc("service_key")]


def cash_vs_negotiated(comparison: DataFrame) -> DataFrame:
    """Compare each offer's cash price with its median negotiated rate."""
    cash_price = col("cash_price")
    median_rate = col("median_negotiated")
    return comparison.filter(cash_price.isNotNull() & median_rate.isNotNull()).select(
        "service_key",
        "billing_code",
        "canonical_description",
        "hospital_name",
        cash_price,
        median_rate,
        cash_minus_median().alias("cash_minus_median_negotiated"),
        (cash_price < median_rate).alias("cash_beats_insurance"),
    )


def cash_minus_median() -> Column:
    """Return the cash price minus the median negotiated rate, rounded to cents."""
    return round_half_away_from_zero(col("cash_price") - col("median_negotiated"), 2)


def savings_sort_order() -> list[Column]:
    """Return sort expressions that put the largest savings from paying cash first."""
    columns = (
        "cash_minus_median_negotiated",
        "service_key",
        "hospital_name",
        "cash_price",
        "median_negotiated",
    )
    return [asc_nulls_last(name) for name in columns]


def comparable(df: DataFrame, min_hospitals: int = MIN_HOSPITALS) -> DataFrame:
    """Keep offer or mart rows, priced or not, for services with a cash price at ``min_hospitals`` or more hospitals."""
    priced_by_service = df.filter(col("cash_price").isNotNull()).groupBy("service_key")
    comparable_services = priced_by_service.agg(
        count_distinct("hospital_id").alias("n_hospitals")
    ).filter(col("n_hospitals") >= min_hospitals)
    return df.join(
        materialize_if_large(comparable_services.select("service_key")),
        "service_key",
        "semi",
    )
