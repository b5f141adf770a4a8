"""Reader for the wide CSV layout: the tall layout's preamble, then one record per item with columns for each payer plan.

Plan headers have the form ``standard_charge|<payer>|<plan>|<field>``. As in the tall layout, column positions are
resolved once per file and attached to its records.
"""

from pyspark.sql import DataFrame

from chargelens.functions.cells import clean_text, literal, sql_literals
from chargelens.schemas import CHARGE_SCHEMA
from chargelens.sources import tall_csv

_RATE_COLUMNS = ("negotiated_dollar", "negotiated_percentage", "negotiated_algorithm")
_PLAN_VALUE_COLUMNS = (*_RATE_COLUMNS, "methodology")
_PLAN_NAME_COLUMNS = ("payer_name", "plan_name")

PLAN_HEADER_PATTERN = (
    rf"\Astandard_charge\|[^|]*+\|[^|]*+\|(?:{'|'.join(_PLAN_VALUE_COLUMNS)})\z"
)


def read_records(files: DataFrame) -> DataFrame:
    """Read records with ``tall_csv.read_records`` and unpivot them to one row per plan that has a rate.

    A plan's values override the columns it has headers for. Records with no plan rates pass through unchanged.
    """
    records = tall_csv.read_records(files, "cells", plans=_plans_expr())
    metadata_columns = records.drop("cells", "plans", *CHARGE_SCHEMA.names).columns

    raw_fields = ", ".join(
        f"get(cells, plan.positions[{index}]) AS {name}"
        for index, name in enumerate(_PLAN_VALUE_COLUMNS)
    )
    cleaned_fields = ", ".join(
        f"{tall_csv.cleaned(name, f'typed.{name}')} AS {name}"
        for name in _PLAN_VALUE_COLUMNS
    )
    raw_offers = f"transform(plans, plan -> struct(plan AS plan, {raw_fields}))"
    offers = f"transform({raw_offers}, typed -> struct(typed.plan AS plan, {cleaned_fields}))"
    has_rate = " OR ".join(f"offer.{name} IS NOT NULL" for name in _RATE_COLUMNS)
    priced_offers = f"filter({offers}, offer -> {has_rate})"
    exploded = records.selectExpr(
        *metadata_columns,
        *CHARGE_SCHEMA.names,
        f"explode_outer({priced_offers}) AS offer",
    )

    overrides = {
        name: f"if(offer IS NULL, {name}, offer.plan.{name})"
        for name in _PLAN_NAME_COLUMNS
    }
    for index, name in enumerate(_PLAN_VALUE_COLUMNS):
        overrides[name] = (
            f"if(offer.plan.positions[{index}] IS NULL, {name}, offer.{name})"
        )
    return exploded.selectExpr(
        *metadata_columns,
        *[f"{overrides.get(name, name)} AS {name}" for name in CHARGE_SCHEMA.names],
    )


def _plans_expr() -> str:
    """Build the SQL expression for a file's plans: their column ``positions`` and names from their rightmost header."""
    plan_headers = (
        f"filter(headers, header -> header RLIKE {literal(PLAN_HEADER_PATTERN)})"
    )
    prefixes = f"array_distinct(transform({plan_headers}, header -> substring_index(header, '|', 3)))"
    expected_headers = f"transform(array({sql_literals(_PLAN_VALUE_COLUMNS)}), figure -> stem || '|' || figure)"
    plan_positions = f"transform({prefixes}, stem -> {tall_csv.last_positions_expr('headers', expected_headers)})"
    header_parts = "split(written_headers[array_max(positions)], '[|]')"
    name_fields = ", ".join(
        f"{clean_text(f'{header_parts}[{index}]')} AS {name}"
        for index, name in enumerate(_PLAN_NAME_COLUMNS, start=1)
    )
    return f"transform({plan_positions}, positions -> struct(positions AS positions, {name_fields}))"
