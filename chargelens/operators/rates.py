"""Negotiated rate analysis by payer and plan, and for rates published as percentages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    percentile_approx,
    when,
)

from chargelens.distributed.groups import aggregate_groups
from chargelens.distributed.workspace import materialize_if_large
from chargelens.operators import marts
from chargelens.operators.marts import OFFER_KEYS
from chargelens.operators.star import build_fact_table

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# The percentile sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def filter_payer_rates(facts: DataFrame) -> DataFrame:
    """Keep fact rows that have both a payer and a negotiated dollar rate."""
    return facts.filter(
        col("payer_name").isNotNull() & col("negotiated_dollar").isNotNull()
    )


def payer_rate_benchmark(facts: DataFrame) -> DataFrame:
    """Compute, per case-insensitive payer, the median ratio of its rate to the same offer's all-payer median."""
    rates = facts.select(
        *OFFER_KEYS, lower("payer_name").alias("payer"), "negotiated_dollar"
    )
    dollar_rates = materialize_if_large(rates.dropna(subset="negotiated_dollar"))
    payer_medians = aggregate_groups(
        dollar_rates.dropna(subset="payer"),
        [*OFFER_KEYS, "payer"],
        medians={"rate": "negotiated_dollar"},
    )
    offer_medians = aggregate_groups(
        dollar_rates, OFFER_KEYS, medians={"median_negotiated": "negotiated_dollar"}
    )
    ratios = payer_medians.join(
        materialize_if_large(offer_medians.filter(col("median_negotiated") > 0)),
        OFFER_KEYS,
    ).select(
        *OFFER_KEYS, "payer", (col("rate") / col("median_negotiated")).alias("ratio")
    )
    benchmark = aggregate_groups(
        materialize_if_large(ratios),
        ["payer"],
        count("*").alias("n_rates"),
        medians={"median_ratio": "ratio"},
        distinct_counts={"n_hospitals": "hospital_id", "n_services": "service_key"},
    )
    return benchmark.select(
        "payer", "n_rates", "n_hospitals", "n_services", "median_ratio"
    )


def cash_wins_by_plan(facts: DataFrame) -> DataFrame:
    """Count services where cash is below the plan's median rate, and sum the savings, per hospital and plan."""
    plan_keys = ["hospital_id", "payer_name", "plan_name"]
    rates = aggregate_groups(
        filter_payer_rates(facts),
        [*plan_keys, "service_key"],
        medians={"rate": "negotiated_dollar"},
    )
    cash_prices = marts.offers(facts.filter(col("discounted_cash").isNotNull())).drop(
        "gross_charge"
    )
    savings = greatest(col("rate") - col("cash_price"), lit(0.0))
    return (
        rates.join(materialize_if_large(cash_prices), OFFER_KEYS)
        .groupBy(*plan_keys)
        .agg(
            count("*").alias("n_services"),
            count_if(savings > 0).alias("n_cash_wins"),
            F.sum(savings).alias("total_saving"),
        )
    )


def effective_rates(charges: DataFrame) -> DataFrame:
    """Compute each offer's median dollar rate, with and without falling back to percent-of-gross-charge rates."""
    stated_rate = col("negotiated_dollar")
    effective_rate = col("effective")
    rates = build_fact_table(
        charges,
        [*OFFER_KEYS, "gross_charge", "negotiated_dollar", "negotiated_percentage"],
    )
    derived_rate = col("gross_charge") * col("negotiated_percentage") / 100
    return aggregate_groups(
        rates.withColumn("effective", coalesce(stated_rate, derived_rate)),
        OFFER_KEYS,
        count(stated_rate).alias("n_stated"),
        (count(effective_rate) - count(stated_rate)).alias("n_derived"),
        count_if(effective_rate.isNull()).alias("n_unpriced"),
        medians={"median_stated": "negotiated_dollar", "median_effective": "effective"},
    )


def find_conflicting_rates(facts: DataFrame) -> DataFrame:
    """Find service, setting and plan combinations that a hospital lists more than once."""
    rate_keys = ["hospital_id", "service_key", "setting", "payer_name", "plan_name"]
    rate_counts = (
        filter_payer_rates(facts).groupBy(*rate_keys, "negotiated_dollar").count()
    )
    rate_stats = rate_counts.groupBy(*rate_keys).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_rates"),
        F.min("negotiated_dollar").alias("min_rate"),
        F.max("negotiated_dollar").alias("max_rate"),
    )
    duplicate_kind = when(col("n_rates") == 1, "repeat").otherwise("conflict")
    return rate_stats.filter(col("n_rows") > 1).withColumn("kind", duplicate_kind)


def compute_rate_percentiles(facts: DataFrame) -> DataFrame:
    """Compute approximate ``PERCENTILES`` of each service's rates using mergeable, bounded-size sketches."""
    approx_percentiles = percentile_approx(
        "negotiated_dollar", list(PERCENTILES.values()), _SKETCH_ACCURACY
    )
    rates = facts.filter(col("negotiated_dollar").isNotNull())
    summary = rates.groupBy("service_key").agg(
        count("*").alias("n_rates"), approx_percentiles.alias("percentiles")
    )
    percentile_columns = [
        col("percentiles")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return summary.select("service_key", "n_rates", *percentile_columns)
