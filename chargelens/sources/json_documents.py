"""Parse JSON price files: a document lists items, each item has codes and charges, and each charge has payers."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit

from chargelens.functions.cells import (
    clean_text,
    decode_utf8,
    parse_json_amount,
    literal,
    sql_literals,
    trim_whitespace,
    valid_price,
)
from chargelens.functions.codes import BILLABLE_TYPES, CODE_COLUMNS
from chargelens.schemas import CHARGE_SCHEMA, PRICE_COLUMNS

MALFORMED_JSON_ERROR = "invalid or wrongly nested JSON"

# Randomized so that an input file cannot spoof the sentinel.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# JSON keys in the federal file format: the nested arrays of objects, then the column-to-key mappings.
ITEMS_KEY = "standard_charge_information"
ITEM_ARRAY_FIELDS = {
    "code_information": {},
    "standard_charges": {"payers_information": {}},
}
METADATA_KEYS = {
    "hospital_name": "hospital_name",
    "last_updated_on": "last_updated_on",
    "mrf_version": "version",
}
_CHARGE_KEYS = {
    "setting": "setting",
    "gross_charge": "gross_charge",
    "discounted_cash": "discounted_cash",
    "min_charge": "minimum",
    "max_charge": "maximum",
}
_PAYER_KEYS = {
    "payer_name": "payer_name",
    "plan_name": "plan_name",
    "negotiated_dollar": "standard_charge_dollar",
    "negotiated_percentage": "standard_charge_percentage",
    "negotiated_algorithm": "standard_charge_algorithm",
    "methodology": "methodology",
}

# Amounts are variants because the number 12e2 is a valid price but the string "12e2" is not.
DOCUMENT_SCHEMA = """struct<
    hospital_name: string, last_updated_on: string, version: string,
    standard_charge_information: array<struct<
        description: string,
        code_information: array<struct<code: string, type: string>>,
        standard_charges: array<struct<
            setting: string,
            gross_charge: variant, discounted_cash: variant, minimum: variant, maximum: variant,
            payers_information: array<struct<
                payer_name: string, plan_name: string, methodology: string,
                standard_charge_dollar: variant, standard_charge_percentage: variant,
                standard_charge_algorithm: string>>>>>>>"""


def read_documents(files: DataFrame) -> DataFrame:
    """Parse ``content``, replacing it with the file's ``problem``, metadata columns and ``items`` array."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    text = expr(
        f"if(is_valid_utf8(cast(content AS string)), {decode_utf8('content')}, NULL)"
    )
    # from_json ignores trailing content. Inside this envelope, it causes a syntax error or displaces the sentinel.
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"version":"{_SENTINEL}"}}]}}')
        ),
        f"{_SENTINEL} array<{DOCUMENT_SCHEMA}>, rejected string",
        {"columnNameOfCorruptRecord": "rejected", "allowSingleQuotes": "false"},
    )
    documents_expr = f"envelope.{_SENTINEL}"
    document_expr = f"get({documents_expr}, 0)"
    is_valid_expr = f"""envelope.rejected IS NULL AND get({documents_expr}, 1).version = '{_SENTINEL}'
        AND ({_has_null_element_expr(document_expr, {ITEMS_KEY: ITEM_ARRAY_FIELDS})}) IS NOT TRUE"""
    validated = files.select(*passthrough_cols, envelope.alias("envelope")).selectExpr(
        *passthrough_cols, f"if({is_valid_expr}, {document_expr}, NULL) AS document"
    )
    return validated.selectExpr(
        *passthrough_cols,
        f"if(document IS NULL, {literal(MALFORMED_JSON_ERROR)}, NULL) AS problem",
        *_clean_field_exprs("document", METADATA_KEYS),
        f"document.{ITEMS_KEY} AS items",
    )


def read_items(files: DataFrame) -> DataFrame:
    """Explode ``read_documents`` into one row per item, with its ``index``, description, top two codes and ``charges``.

    A file with no items produces one row with a null index.
    """
    documents = read_documents(files)
    file_cols = documents.drop("items").columns
    exploded = documents.selectExpr(
        *file_cols, "posexplode_outer(items) AS (index, item)"
    )
    ranked = exploded.selectExpr(
        "*", f"{_ranked_codes_expr('item.code_information')} AS codes"
    ).selectExpr(
        *file_cols,
        "index",
        "coalesce(array_size(codes), 0) AS n_codes",
        "item.description",
        "get(codes, 0).code AS code_1",
        "get(codes, 0).type AS code_1_type",
        "get(codes, 1).code AS code_2",
        "get(codes, 1).type AS code_2_type",
        "item.standard_charges AS charges",
    )
    return ranked.withColumns(
        {name: expr(clean_text(name)) for name in ("description", *CODE_COLUMNS)}
    )


def read_records(files: DataFrame) -> DataFrame:
    """Flatten ``content`` into one cleaned row per charge and payer, with the file's ``problem`` and metadata.

    A charge with no payers produces one row. A file or item with no charges produces one placeholder row
    where ``is_record`` is false.
    """
    items = read_items(files).drop("index", "n_codes")
    item_cols = items.drop("charges").columns
    charges = items.selectExpr(
        *item_cols, "explode_outer(charges) AS charge"
    ).selectExpr(
        *item_cols,
        "charge IS NOT NULL AS is_record",
        *_clean_field_exprs("charge", _CHARGE_KEYS),
        "charge.payers_information AS payers",
    )
    payers = charges.selectExpr("*", "explode_outer(payers) AS payer").selectExpr(
        "*", *_clean_field_exprs("payer", _PAYER_KEYS)
    )
    return payers.select(
        *[name for name in item_cols if name not in CHARGE_SCHEMA.names],
        "is_record",
        *CHARGE_SCHEMA.names,
    )


def _clean_field_exprs(parent: str, column_to_key: Mapping[str, str]) -> list[str]:
    def clean_field(name: str, value: str) -> str:
        return (
            valid_price(parse_json_amount(value))
            if name in PRICE_COLUMNS
            else clean_text(value)
        )

    return [
        f"{clean_field(name, f'{parent}.{key}')} AS {name}"
        for name, key in column_to_key.items()
    ]


def _ranked_codes_expr(codes: str) -> str:
    """Build a SQL expression that sorts an item's codes by type priority, preserving the order of ties."""
    priority_expr = f"array_position(array({sql_literals(reversed(BILLABLE_TYPES))}), upper({trim_whitespace('entry.type')}))"
    ranked_expr = f"struct(-coalesce({priority_expr}, 0) AS rank, position, entry.code AS code, entry.type AS type)"
    return f"sort_array(transform({codes}, (entry, position) -> {ranked_expr}))"


def _has_null_element_expr(parent: str, array_fields: dict) -> str:
    """Build a SQL predicate that is true if any of ``array_fields`` contains a null element, at any depth."""
    conditions = [
        f"exists({parent}.{key}, {key} -> {key} IS NULL OR {_has_null_element_expr(key, nested_fields)})"
        for key, nested_fields in array_fields.items()
    ]
    return " OR ".join(conditions) or "false"
