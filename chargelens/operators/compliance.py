"""Completeness metrics and consistency checks for published hospital prices."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
    xxhash64,
)

from chargelens.distributed.workspace import materialize_if_large
from chargelens.functions.codes import service_key

# Log2 of the number of HyperLogLog registers, giving a standard error of 0.8 percent.
_SKETCH_BITS = 14


def completeness_counts(charges: DataFrame) -> DataFrame:
    """Count each hospital's total rows and its non-null cash prices, gross charges, dollar rates and billing codes."""
    return charges.groupBy("hospital_id").agg(
        count("*").alias("total_rows"),
        count("discounted_cash").alias("cash_rows"),
        count("gross_charge").alias("gross_rows"),
        count("negotiated_dollar").alias("negotiated_rows"),
        count(service_key()).alias("billable_rows"),
    )


def compliance_rollup(charges: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Aggregate publishing metrics for registered hospitals by health system within state, by state and overall."""
    metrics = [
        count("*").alias("n_hospitals"),
        count("total_rows").alias("n_publishing"),
        count_if(col("cash_rows") > 0).alias("n_with_cash"),
        coalesce(F.sum("total_rows"), lit(0)).alias("total_rows"),
        try_divide(F.sum("cash_rows"), F.sum("total_rows")).alias("cash_share"),
        try_divide(F.sum("negotiated_rows"), F.sum("total_rows")).alias(
            "negotiated_share"
        ),
    ]
    registry = hospitals.select("hospital_id", "state_code", "health_system")
    levels = {
        "system": ["state_code", "health_system"],
        "state": ["state_code"],
        "all": [],
    }
    return _rollup_with_grand_total(
        registry.join(completeness_counts(charges), "hospital_id", "left"),
        levels,
        metrics,
    )


def catalog_counts(charges: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute approximate distinct counts of descriptions, services and payers by state and overall.

    Charges are pre-aggregated into HyperLogLog sketches per hospital to avoid joining every row to the registry.
    """
    columns = {
        "n_descriptions": col("description"),
        "n_services": service_key(),
        "n_payers": col("payer_name"),
    }
    # Hash first to keep rows narrow and to count empty strings, which the sketch would otherwise ignore.
    hashes = [
        when(value.isNotNull(), xxhash64(value)).alias(name)
        for name, value in columns.items()
    ]
    sketches = (
        charges.select("hospital_id", *hashes)
        .groupBy("hospital_id")
        .agg(
            count("*").alias("total_rows"),
            *[hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in columns],
        )
    )
    metrics = [
        coalesce(F.sum("total_rows"), lit(0)).alias("total_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns],
    ]
    sketches_with_state = sketches.join(
        hospitals.select("hospital_id", "state_code"), "hospital_id", "left"
    )
    return _rollup_with_grand_total(
        sketches_with_state, {"state": ["state_code"], "all": []}, metrics
    )


def price_consistency_audit(charges: DataFrame) -> DataFrame:
    """Count violations of each row-level price consistency rule per hospital."""
    gross = col("gross_charge")
    rate = col("negotiated_dollar")
    has_no_rate = (
        rate.isNull()
        & col("negotiated_percentage").isNull()
        & col("negotiated_algorithm").isNull()
    )
    rules = {
        "cash_above_gross": col("discounted_cash") > gross,
        "rate_above_gross": rate > gross,
        "rate_below_min": rate < col("min_charge"),
        "rate_above_max": rate > col("max_charge"),
        "min_above_max": col("min_charge") > col("max_charge"),
        "payer_without_rate": col("payer_name").isNotNull() & has_no_rate,
    }
    return charges.groupBy("hospital_id").agg(
        count("*").alias("total_rows"),
        *[count_if(is_violated).alias(name) for name, is_violated in rules.items()],
        count_if(reduce(operator.or_, rules.values())).alias("flagged_rows"),
    )


def _rollup_with_grand_total(
    per_hospital: DataFrame,
    levels: Mapping[str, Sequence[str]],
    metrics: Sequence[Column],
) -> DataFrame:
    """Aggregate at each level like ``rollup``, but return a grand total row even for empty input."""
    per_hospital = materialize_if_large(per_hospital)
    totals = [
        per_hospital.groupBy(*keys).agg(*metrics).select(lit(level).alias("level"), "*")
        for level, keys in levels.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), totals)
