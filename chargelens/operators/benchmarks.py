"""Benchmark cash prices against other hospitals' prices for the same service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, try_divide, when

from chargelens.distributed.groups import with_running_total, aggregate_groups
from chargelens.distributed.workspace import materialize, materialize_if_large
from chargelens.functions.codes import code_key
from chargelens.operators.marts import MIN_HOSPITALS, OFFER_KEYS

# Scale factor and outlier threshold for the Iglewicz and Hoaglin modified z-score.
_MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5


def filter_positive_offers(offers_df: DataFrame) -> DataFrame:
    """Keep offers with a positive cash price, as required for computing price ratios."""
    return offers_df.filter(col("cash_price") > 0).select(*OFFER_KEYS, "cash_price")


def median_cash_prices(priced_df: DataFrame, min_hospitals: int) -> DataFrame:
    """Compute the median cash price of each service priced by at least ``min_hospitals`` hospitals."""
    medians_df = aggregate_groups(
        priced_df,
        ["service_key"],
        count("*").alias("n_hospitals"),
        medians={"typical_price": "cash_price"},
    )
    return medians_df.filter(col("n_hospitals") >= min_hospitals).drop("n_hospitals")


def hospital_price_index(offers_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Compute each hospital's median ratio of cash price to service median, and rank it by state, cheapest first."""
    priced_df = materialize_if_large(filter_positive_offers(offers_df))
    ratios_df = priced_df.join(
        materialize_if_large(median_cash_prices(priced_df, MIN_HOSPITALS)),
        "service_key",
    ).select("hospital_id", (col("cash_price") / col("typical_price")).alias("ratio"))
    price_index_df = aggregate_groups(
        ratios_df,
        ["hospital_id"],
        count("*").alias("n_services"),
        medians={"price_index": "ratio"},
    )
    with_state_df = materialize(
        price_index_df.join(
            hospitals_df.select("hospital_id", "state_code"), "hospital_id", "left"
        )
    )

    rank_keys = ["state_code", "price_index"]
    tie_counts_df = (
        with_state_df.filter(col("state_code").isNotNull())
        .groupBy(*rank_keys)
        .agg(count("*").alias("n_tied"))
    )
    running_totals_df = with_running_total(
        tie_counts_df, ["state_code"], ["price_index"], "n_tied", "n_up_to"
    )
    ranks_df = running_totals_df.select(
        *rank_keys, (col("n_up_to") - col("n_tied") + 1).alias("state_rank")
    )
    return with_state_df.join(ranks_df, rank_keys, "left").select(
        "hospital_id", "state_code", "n_services", "price_index", "state_rank"
    )


def shoppable_basket(
    offers_df: DataFrame, hospitals_df: DataFrame, shoppable_df: DataFrame
) -> DataFrame:
    """Count the basket services each registered hospital prices, and compare their total cost with median prices."""
    basket_df = shoppable_df.select(
        code_key("billing_code", "billing_code_type").alias("service_key")
    ).distinct()
    basket_offers_df = materialize_if_large(
        offers_df.join(basket_df, "service_key", "semi")
    )
    is_priced = col("cash_price") > 0
    totals_df = (
        basket_offers_df.join(
            materialize_if_large(
                median_cash_prices(
                    filter_positive_offers(basket_offers_df), min_hospitals=1
                )
            ),
            "service_key",
            "left",
        )
        .groupBy("hospital_id")
        .agg(
            count("*").alias("n_listed"),
            count_if(is_priced).alias("n_priced"),
            F.sum(when(is_priced, col("cash_price"))).alias("cash_total"),
            F.sum(when(is_priced, col("typical_price"))).alias("typical_total"),
        )
    )
    all_hospitals_df = (
        hospitals_df.select("hospital_id")
        .join(totals_df, "hospital_id", "left")
        .fillna(0, ["n_listed", "n_priced"])
    )
    return all_hospitals_df.select(
        "hospital_id",
        "n_listed",
        "n_priced",
        (basket_df.agg(count("*")).scalar() - col("n_priced")).alias("n_missing"),
        "cash_total",
        "typical_total",
        (col("cash_total") / col("typical_total")).alias("cost_ratio"),
    )


def price_outliers(
    offers_df: DataFrame, min_hospitals: int = 5, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Return offers whose log cash price has an absolute modified z-score above ``threshold`` within their service."""
    priced_df = materialize_if_large(filter_positive_offers(offers_df)).withColumn(
        "log_price", log("cash_price")
    )
    medians_df = aggregate_groups(
        priced_df,
        ["service_key"],
        count("*").alias("n_hospitals"),
        medians={"centre": "log_price"},
    )
    residual = col("log_price") - col("centre")
    with_median_df = priced_df.join(
        materialize_if_large(medians_df.filter(col("n_hospitals") >= min_hospitals)),
        "service_key",
    )
    with_median_df = materialize_if_large(
        with_median_df.withColumn("distance", F.abs(residual))
    )
    mad_df = aggregate_groups(
        with_median_df, ["service_key"], medians={"deviation": "distance"}
    )
    score = try_divide(_MAD_SCALE * residual, "deviation")
    outliers_df = with_median_df.join(
        materialize_if_large(mad_df), "service_key"
    ).filter(F.abs(score) > threshold)
    direction = when(score > 0, "high").otherwise("low")
    return outliers_df.select(
        *OFFER_KEYS,
        "cash_price",
        "n_hospitals",
        score.alias("score"),
        direction.alias("direction")
    )


def setting_price_gap(facts_df: DataFrame) -> DataFrame:
    """Compare inpatient and outpatient cash prices per service, across the hospitals that publish both."""
    settings = ("inpatient", "outpatient")
    max_prices = [
        F.max(when(col("setting") == name, col("discounted_cash"))).alias(name)
        for name in settings
    ]
    priced_df = facts_df.filter(
        col("setting").isin(*settings) & (col("discounted_cash") > 0)
    )
    pivoted_df = materialize_if_large(
        priced_df.groupBy(*OFFER_KEYS).agg(*max_prices).dropna(subset=list(settings))
    )
    inpatient, outpatient = map(col, settings)
    return aggregate_groups(
        pivoted_df.withColumn("ratio", inpatient / outpatient),
        ["service_key"],
        count("*").alias("n_hospitals"),
        count_if(inpatient > outpatient).alias("n_inpatient_higher"),
        medians={"median_ratio": "ratio"},
    )
