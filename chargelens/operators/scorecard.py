"""Completeness metrics for each hospital's published prices.

Counts are pre-aggregated to one row per hospital and distinct description or payer. This limits skew by
spreading a large hospital over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, when

from chargelens.functions.money import percent
from chargelens.schemas import SCORECARD_SCHEMA

SCORECARD_KEYS = ("hospital_id", "hospital_name", "mrf_version")
SCORECARD_METRICS = [
    name for name in SCORECARD_SCHEMA.names if name not in SCORECARD_KEYS
]

# Procedure code systems that patients can look up.
PROCEDURE_TYPES = ("CPT", "HCPCS")


def _aggregate_counts(charges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and non-null values in each group, once by description and once by payer."""
    # Null when one type is null and the other is not a procedure type. Both coding counts exclude such rows.
    has_procedure_code = col("code_1_type").isin(*PROCEDURE_TYPES) | col(
        "code_2_type"
    ).isin(*PROCEDURE_TYPES)
    grouping_sets = [[*keys, "description"], [*keys, "payer_name"]]
    return charges.groupingSets(grouping_sets, *keys, "description", "payer_name").agg(
        (grouping("description") == 1).alias("is_payer"),
        count("*").alias("n_rows"),
        count("discounted_cash").alias("n_cash"),
        count("gross_charge").alias("n_gross"),
        count("negotiated_dollar").alias("n_negotiated"),
        count_if(has_procedure_code).alias("n_procedure_coded"),
        count(has_procedure_code).alias("n_coding_known"),
    )


def _compute_metrics(partial_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up partial counts into scorecard metrics per group. A null payer counts as one distinct payer."""

    def sum_counts(column: str) -> Column:
        return F.sum(when(col("is_payer"), col(column)))

    return partial_counts.groupBy(*keys).agg(
        sum_counts("n_rows").alias("total_rows"),
        percent(sum_counts("n_cash"), sum_counts("n_rows")).alias(
            "pct_cash_price_present"
        ),
        percent(sum_counts("n_gross"), sum_counts("n_rows")).alias("pct_gross_present"),
        percent(sum_counts("n_negotiated"), sum_counts("n_rows")).alias(
            "pct_negotiated_dollar_present"
        ),
        percent(sum_counts("n_procedure_coded"), sum_counts("n_coding_known")).alias(
            "pct_rows_with_cpt"
        ),
        count_if(~col("is_payer")).alias("distinct_services"),
        count_if("is_payer").alias("distinct_payers"),
    )


def quality_scorecard(
    charges: DataFrame, keys: Sequence[str] = SCORECARD_KEYS
) -> DataFrame:
    """Compute completeness metrics grouped by ``keys``, which default to hospital id, name and file version."""
    return _compute_metrics(_aggregate_counts(charges, keys), keys)


def hospital_quality(hospitals: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Join scorecard metrics to the hospital dimension on ``hospital_id`` only."""
    return hospitals.join(
        scorecard.select("hospital_id", *SCORECARD_METRICS), "hospital_id"
    )
