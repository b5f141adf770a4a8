"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from chargelens.functions.cells import clean_text, signed_price, parse_amount
from chargelens.functions.filters import where_computed
from chargelens.operators.cleaning import deduplicate_lines

ERROR, WARN, PASS = "error", "warn", "pass"

STAGING = "stg_standard_charges"
HOSPITALS = "dim_hospital"
SERVICES = "dim_service"
FACTS = "fct_standard_charges"


class Check(NamedTuple):
    """A check definition, identifying one row of the check report."""

    model: str
    column_name: str
    check_name: str
    severity: str = ERROR


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of ``column`` that occur more than once, with their count in ``n_rows``."""
    return _value_counts(df, column).filter(col("n_rows") > 1)


def find_orphaned_values(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the non-null values of ``column`` missing from ``parent_df``, with their ``n_rows`` in ``child_df``."""
    return _find_unmatched_values(_value_counts(child_df, column), parent_df, column)


def row_counts(staging_df: DataFrame) -> DataFrame:
    """Compute the per-hospital staging and fact row counts that the checks need, in a single scan."""
    is_fact = col("billing_code").isNotNull()
    return staging_df.groupBy("hospital_id").agg(
        count("*").alias("n_staged"),
        count_if(col("description").isNull()).alias("n_undescribed"),
        count_if(is_fact).alias("n_facts"),
        count_if(is_fact & (col("gross_charge") < 0)).alias("n_negative"),
    )


def run_checks(
    counts_df: DataFrame, hospitals_df: DataFrame, services_df: DataFrame
) -> DataFrame:
    """Run the eight warehouse checks on ``row_counts`` and both dimensions, and report failure counts and status."""
    has_id = col("hospital_id").isNotNull()
    orphans_df = _find_unmatched_values(
        counts_df.filter(has_id), hospitals_df, "hospital_id"
    )
    failure_counts = {
        Check(STAGING, "hospital_id", "not_null"): counts_df.filter(~has_id).select(
            "n_staged"
        ),
        Check(STAGING, "description", "not_null"): counts_df.select("n_undescribed"),
        Check(FACTS, "hospital_id", "relationships"): orphans_df.select("n_facts"),
        Check(FACTS, "gross_charge", "accepted_range", WARN): counts_df.select(
            "n_negative"
        ),
    }
    for model, df, key in (
        (HOSPITALS, hospitals_df, "hospital_id"),
        (SERVICES, services_df, "service_key"),
    ):
        failure_counts[Check(model, key, "not_null")] = find_null_rows(df, key).select(
            lit(1)
        )
        failure_counts[Check(model, key, "unique")] = find_duplicate_values(
            df, key
        ).select(lit(1))

    # Seed every check with a zero count, so that checks without violations still appear in the report.
    zero_counts = pa.Table.from_pylist(
        [check._asdict() | {"weight": 0} for check in failure_counts]
    )
    labelled_dfs = [
        df.select(*map(lit, check), "*") for check, df in failure_counts.items()
    ]
    combined_df = reduce(
        DataFrame.union,
        labelled_dfs,
        counts_df.sparkSession.createDataFrame(zero_counts),
    )
    report_df = combined_df.groupBy(*Check._fields).agg(
        F.sum("weight").alias("failures")
    )
    return report_df.withColumn(
        "status", when(col("failures") == 0, PASS).otherwise(col("severity"))
    )


def find_lines_missing_values(
    lines_df: DataFrame,
    required_columns: Sequence[str] = ("hospital_id", "description"),
) -> DataFrame:
    """Return one row per distinct input line and required column whose value is null, blank or a placeholder."""
    unpivoted_df = lines_df.unpivot(
        ["line_id", "hospital_id", "snapshot_date"],
        list(required_columns),
        "column_name",
        "raw_value",
    )
    missing_df = find_null_rows(
        unpivoted_df.withColumn("cleaned", expr(clean_text("raw_value"))), "cleaned"
    )
    return missing_df.select(
        "line_id", "column_name", "hospital_id", "snapshot_date", "raw_value"
    ).distinct()


def find_lines_below_minimum(
    lines_df: DataFrame, column: str = "gross_charge", minimum: float = 0
) -> DataFrame:
    """Return the distinct input lines with an amount below ``minimum``, which cleaning would mask as null."""
    raw_values_df = lines_df.select(
        "line_id", "hospital_id", "snapshot_date", col(column).alias("raw_value")
    )
    amounts_df = raw_values_df.withColumn(
        column, expr(signed_price(parse_amount("raw_value")))
    )
    return deduplicate_lines(where_computed(amounts_df, col(column) < minimum))


def labelled_union(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return reduce(
        DataFrame.union,
        [df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()],
    )


def _find_unmatched_values(
    values_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    # Avoid an anti join: Spark would push it below the aggregation and join every row instead of each distinct value.
    parent_keys_df = parent_df.select(column, lit(True).alias("is_known"))
    return (
        values_df.join(parent_keys_df, column, "left")
        .filter(col("is_known").isNull())
        .drop("is_known")
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_rows"))
    )
