"""Clean raw hospital charge data and conform it to the staged schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lower, upper, when

from chargelens.distributed.groups import first_per_group
from chargelens.functions.cells import (
    NOT_CALCULABLE_SENTINEL,
    clean_text,
    parse_amount,
    valid_price,
)
from chargelens.schemas import PRICE_COLUMNS, STAGED_CHARGES_SCHEMA, TEXT_COLUMNS

NO_DESCRIPTION = "no_description"
NO_CODE = "no_code"

LINE_COLUMNS = ["line_id", "snapshot_date", *STAGED_CHARGES_SCHEMA.names]


def clean_cells(
    lines: DataFrame, accept: Callable[[str], str] = valid_price
) -> DataFrame:
    """Clean any text and price columns present. ``accept`` builds the SQL that validates a parsed price."""

    def cleaning_expr(name: str) -> str:
        if name in PRICE_COLUMNS:
            return accept(parse_amount(name))
        return clean_text(name) if name in TEXT_COLUMNS else f"`{name}`"

    return lines.selectExpr(
        *[f"{cleaning_expr(name)} AS `{name}`" for name in lines.columns]
    )


def canonicalize(charges: DataFrame) -> DataFrame:
    """Lowercase settings and uppercase code types. Codes keep their case and leading zeros."""
    normalizers = {"setting": lower, "code_1_type": upper, "code_2_type": upper}
    return charges.withColumns(
        {
            name: func(name)
            for name, func in normalizers.items()
            if name in charges.columns
        }
    )


def conform(lines: DataFrame, accept: Callable[[str], str] = valid_price) -> DataFrame:
    """Clean and canonicalize column values without dropping any rows."""
    return canonicalize(clean_cells(lines, accept))


def rejection_reason() -> Column:
    """Return the reason a cleaned charge is rejected from staging, or null if it is valid."""
    has_no_code = col("code_1").isNull() & col("code_2").isNull()
    return when(col("description").isNull(), NO_DESCRIPTION).when(has_no_code, NO_CODE)


def is_usable() -> Column:
    """Return whether a cleaned charge has a description and a code."""
    return rejection_reason().isNull()


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``. Redelivered lines are exact copies, so any one of them can be kept."""
    return first_per_group(lines, ["line_id"], ["line_id"])


def usable_lines(
    lines: DataFrame, observation: Observation | str = "usable_lines"
) -> DataFrame:
    """Return deduplicated, cleaned lines with a description and a code, observing ``n_dropped`` in the same pass."""
    cleaned = conform(deduplicate_lines(lines.select(*LINE_COLUMNS)))
    return cleaned.observe(
        observation, count_if(~is_usable()).alias("n_dropped")
    ).filter(is_usable())


def count_cleaning_outcomes(lines: DataFrame) -> DataFrame:
    """Count valid values, and rejected values by reason, per hospital and price column."""
    deduplicated = deduplicate_lines(
        lines.select("line_id", "hospital_id", *PRICE_COLUMNS)
    )
    cells = deduplicated.unpivot("hospital_id", PRICE_COLUMNS, "price_column", "cell")
    # Most values repeat within a hospital, so classify each distinct value only once.
    value_counts = cells.groupBy("hospital_id", "price_column", "cell").count()
    outcome_conditions = {
        "n_kept": f"{valid_price('amount')} IS NOT NULL",
        "n_missing": f"amount IS NULL AND {clean_text('cell')} IS NULL",
        "n_negative": "amount < 0",
        "n_sentinel": f"amount = {NOT_CALCULABLE_SENTINEL}",
    }
    counts = {
        name: expr(f"sum(if({condition}, count, 0))")
        for name, condition in outcome_conditions.items()
    }
    counts["n_unparsable"] = F.sum("count") - sum(counts.values())
    parsed = value_counts.withColumn("amount", expr(parse_amount("cell")))
    return parsed.groupBy("hospital_id", "price_column").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
