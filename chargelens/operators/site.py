"""Datasets for the price comparison site: service cards, rankings, top-N lists and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    nullif,
    sort_array,
    struct,
    try_divide,
)

from chargelens.distributed.groups import with_running_total, top_rows
from chargelens.distributed.workspace import materialize_if_large
from chargelens.functions.money import format_dollars
from chargelens.operators import marts
from chargelens.operators.star import deduplicate_services

# Spreads above this threshold are highlighted on the service card.
WIDE_SPREAD_THRESHOLD = 1.5

OFFERS_PER_PAGE = 25


def compute_service_spreads(
    offers: DataFrame, services: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per comparable service with its cash price range and any additional ``aggregates``."""
    service_details = deduplicate_services(services).drop("setting")
    price_ranges = _aggregate_comparable_services(
        offers, count("*").alias("n_offers"), *marts.cash_range_aggs(), *aggregates
    )
    return (
        service_details.join(
            price_ranges.withColumnRenamed("n_hospitals", "n_priced"), "service_key"
        )
        .withColumn("spread", marts.spread())
        .withColumn("is_wide", (col("spread") > WIDE_SPREAD_THRESHOLD).eqNullSafe(True))
    )


def service_cards(
    prices: DataFrame, services: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Extend ``compute_service_spreads`` with an ``offers`` array of hospital names and metrics, cheapest first."""
    hospital_names = materialize_if_large(
        hospitals.groupBy("hospital_id").agg(
            F.min("hospital_name").alias("hospital_name")
        )
    )
    sort_keys = [
        col("cash_price").isNull().alias("is_unpriced"),
        "cash_price",
        "hospital_id",
    ]
    sortable_offer = struct(
        *sort_keys,
        struct("hospital_id", "hospital_name", *marts.OFFER_METRICS).alias("offer"),
    )
    sorted_offers = sort_array(collect_list(sortable_offer))["offer"].alias("offers")
    return compute_service_spreads(
        prices.join(hospital_names, "hospital_id", "left"), services, sorted_offers
    )


def paginate_service_cards(
    comparable: DataFrame, page_size: int = OFFERS_PER_PAGE
) -> DataFrame:
    """Paginate each service's full comparison rows, cheapest first, so output row size is bounded by ``page_size``."""
    comparable = materialize_if_large(comparable)
    sort_keys = [
        asc_nulls_last(name)
        for name in ("cash_price", "hospital_id", "hospital_name", "billing_code")
    ]
    numbered_offers = with_running_total(
        comparable, ["service_key"], sort_keys, lit(1), "offer_no"
    )
    pages = numbered_offers.groupBy(
        "service_key", ceil(col("offer_no") / page_size).alias("page_no")
    ).agg(
        sort_array(collect_list(struct("offer_no", *comparable.columns))).alias(
            "offers"
        )
    )
    page_counts = comparable.groupBy("service_key").agg(
        ceil(count("*") / page_size).alias("n_pages")
    )
    return (
        materialize_if_large(pages)
        .join(materialize_if_large(page_counts), "service_key")
        .select("service_key", "page_no", "n_pages", "offers")
    )


def offer_ranking(offers: DataFrame) -> DataFrame:
    """Rank offers by cash price within each comparable service and compute their position in the price range."""
    offers = materialize_if_large(offers.select(*marts.OFFER_KEYS, "cash_price"))
    sort_keys = [asc_nulls_last("cash_price"), "hospital_id"]
    ranked_offers = with_running_total(
        offers, ["service_key"], sort_keys, lit(1), "offer_rank"
    )
    price = col("cash_price")
    min_price = col("min_cash_price")
    max_price = col("max_cash_price")
    return ranked_offers.join(
        materialize_if_large(
            _aggregate_comparable_services(offers, *marts.cash_range_aggs())
        ),
        "service_key",
    ).select(
        *ranked_offers.columns,
        price.eqNullSafe(min_price).alias("is_best"),
        try_divide(price - min_price, max_price - min_price).alias("price_position"),
    )


def get_top_spreads(spreads: DataFrame, limit: int = 6) -> DataFrame:
    """Return the services with the highest max-to-min cash price ratio."""
    summary = spreads.select(
        "service_key",
        "canonical_description",
        "n_priced",
        "min_cash_price",
        "max_cash_price",
        "spread",
    )
    return top_rows(
        summary, [coalesce("spread", lit(0.0)).desc(), "service_key"], limit
    )


def get_top_variation(variation: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top rows of the variation mart by spread ratio."""
    return top_rows(
        variation.drop("setting", "n_hospitals", "absolute_spread"),
        marts.variation_sort_order(),
        limit,
    )


def top_cash_wins(cash_vs_negotiated: DataFrame, limit: int = 10) -> DataFrame:
    """Return the offers with the largest savings from paying cash."""
    cash_wins = cash_vs_negotiated.filter("cash_beats_insurance").drop(
        "billing_code", "cash_beats_insurance"
    )
    return top_rows(cash_wins, marts.savings_sort_order(), limit)


def cash_win_summary(cash_vs_negotiated: DataFrame) -> DataFrame:
    """Return one row with the number of offers where cash is cheaper than insurance and the total compared."""
    return cash_vs_negotiated.agg(
        count_if("cash_beats_insurance").alias("n_cash_wins"),
        count("*").alias("n_pairs"),
    )


def report_labels(comparison: DataFrame, short_names: DataFrame) -> DataFrame:
    """Format display labels for each comparison row: a short hospital name and whole-dollar amounts."""
    return comparison.join(short_names, "hospital_name", "left").select(
        *marts.OFFER_KEYS,
        coalesce(nullif("short_name", lit("")), "hospital_name").alias(
            "hospital_label"
        ),
        format_dollars("cash_price").alias("cash_label"),
        format_dollars("median_negotiated").alias("median_label"),
        format_dollars(marts.cash_minus_median()).alias("difference_label"),
    )


def _aggregate_comparable_services(offers: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        offers.groupBy("service_key")
        .agg(*aggregates)
        .filter(col("n_hospitals") >= marts.MIN_HOSPITALS)
    )
