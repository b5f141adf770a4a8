"""Parse tall CSV price files: metadata labels, metadata values, column headers, then one charge per record.

Each file has its own headers, in the third record, and any number of columns. Spark's CSV source requires
the same header and column count across a scan, so records and cells are split with SQL expressions instead.
Each record carries its file's column positions, which avoids a join or shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.cells import (
    clean_text,
    decode_utf8,
    literal,
    sql_literals,
    trim_whitespace,
    parse_amount,
    valid_price,
)
from chargelens.schemas import CHARGE_SCHEMA, PRICE_COLUMNS

HEAD_RECORDS = 3
TOO_FEW_RECORDS_ERROR = "fewer than three CSV records"

# Maps each metadata column to its label in the first record.
METADATA_LABELS = {
    "hospital_name": "hospital_name",
    "last_updated_on": "last_updated_on",
    "mrf_version": "version",
}

# Maps each charge column to its header in the federal file format.
CHARGE_HEADERS = {
    "description": "description",
    "setting": "setting",
    "code_1": "code|1",
    "code_1_type": "code|1|type",
    "code_2": "code|2",
    "code_2_type": "code|2|type",
    "gross_charge": "standard_charge|gross",
    "discounted_cash": "standard_charge|discounted_cash",
    "payer_name": "payer_name",
    "plan_name": "plan_name",
    "negotiated_dollar": "standard_charge|negotiated_dollar",
    "negotiated_percentage": "standard_charge|negotiated_percentage",
    "negotiated_algorithm": "standard_charge|negotiated_algorithm",
    "methodology": "standard_charge|methodology",
    "min_charge": "standard_charge|min",
    "max_charge": "standard_charge|max",
}

# A quote opens a quoted cell only at the start of a cell; anywhere else it is a literal character.
# Possessive quantifiers keep matching linear and prevent stack overflows on long cells.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
RECORD_PATTERN = rf'(?:[^"\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?+|")*+'
_TERMINATED_RECORD_PATTERN = rf"(?!\z)({RECORD_PATTERN})\n?+"
_HEAD_PATTERN = rf"\A(?:{_TERMINATED_RECORD_PATTERN}){{0,{HEAD_RECORDS}}}+"
_CELL_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+)'
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
_BLANK_RECORD_PATTERN = r'(?U)\A(?:(?:"\s*+(?:"|\z))?+\s*+(?:,|\z))++\z'


def read_heads(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the file's ``problem``, metadata and ``headers``, parsing only the header records."""
    head_expr = f"regexp_extract({decode_utf8('content')}, {literal(_HEAD_PATTERN)}, 0)"
    return _parse_head(files, head_expr).drop("records", "written_headers")


def read_records(files: DataFrame, *kept: str, **per_file: str) -> DataFrame:
    """Parse ``content`` into one row per cleaned charge record, with the file's ``problem`` and metadata.

    Every file produces at least one row; ``is_record`` is false for blank records and files with no records.
    ``kept`` lists extra columns to retain, such as the record's ``cells``. ``per_file`` adds columns from SQL
    expressions over the file's normalized ``headers`` and original ``written_headers``.
    """
    parsed = _parse_head(files, decode_utf8("content")).withColumns(
        {name: F.expr(expr) for name, expr in per_file.items()}
    )
    file_cols = parsed.drop("records", "headers", "written_headers").columns
    bodies = parsed.selectExpr(
        *file_cols,
        f"{last_positions_expr('headers', _array_literal(CHARGE_HEADERS.values()))} AS positions",
        f"slice(records, {HEAD_RECORDS + 1}, size(records)) AS body",
    )
    records = bodies.selectExpr(
        *file_cols, "positions", "explode_outer(body) AS record"
    )
    raw_charges = records.selectExpr(
        "*", f"{_split_cells_expr('record')} AS cells"
    ).selectExpr(
        *file_cols,
        *kept,
        f"(record NOT RLIKE {literal(_BLANK_RECORD_PATTERN)}) IS TRUE AS is_record",
        *[
            f"get(cells, positions[{index}]) AS {name}"
            for index, name in enumerate(CHARGE_HEADERS)
        ],
    )
    charge_exprs = [f"{cleaned(name, name)} AS {name}" for name in CHARGE_SCHEMA.names]
    return raw_charges.selectExpr(*file_cols, *kept, "is_record", *charge_exprs)


def cleaned(column: str, cell: str) -> str:
    """Build a SQL expression that cleans a cell as a price or as text, depending on the charge column."""
    return (
        valid_price(parse_amount(cell)) if column in PRICE_COLUMNS else clean_text(cell)
    )


def last_positions_expr(names: str, targets: str) -> str:
    """Build a SQL expression mapping each element of ``targets`` to its last index in the array ``names``, or null."""
    reverse_position_expr = "nullif(array_position(backwards, name), 0)"
    positions_expr = f"transform({targets}, name -> cast(array_size(backwards) - {reverse_position_expr} AS int))"
    # The outer single-element transform only binds a variable, so that ``names`` is evaluated once.
    return f"transform(array(reverse({names})), backwards -> {positions_expr})[0]"


def normalize_header_expr(cell: str) -> str:
    """Build a SQL expression that normalizes a header: ``Code | 1 | Type`` becomes ``code|1|type``."""
    return f"array_join(transform(split({cell}, '[|]'), piece -> lower({trim_whitespace('piece')})), '|')"


def _parse_head(files: DataFrame, text: str) -> DataFrame:
    passthrough_cols = [name for name in files.columns if name != "content"]
    with_records = files.selectExpr(
        *passthrough_cols,
        f"regexp_extract_all({text}, {literal(_TERMINATED_RECORD_PATTERN)}, 1) AS records",
    )
    head_expr = f"transform(slice(records, 1, {HEAD_RECORDS}), record -> {_split_cells_expr('record')})"
    with_head = with_records.selectExpr(
        "*", f"if(size(records) >= {HEAD_RECORDS}, {head_expr}, NULL) AS head"
    )

    labels_expr = f"transform(slice(head[0], 1, array_size(head[1])), label -> lower({trim_whitespace('label')}))"
    metadata_expr = f"transform({last_positions_expr(labels_expr, _array_literal(METADATA_LABELS.values()))}, position -> head[1][position])"
    with_metadata = with_head.selectExpr(
        "*", f"transform({metadata_expr}, cell -> {clean_text('cell')}) AS stated"
    )
    return with_metadata.selectExpr(
        *passthrough_cols,
        f"if(head IS NULL, {literal(TOO_FEW_RECORDS_ERROR)}, NULL) AS problem",
        *[f"stated[{index}] AS {name}" for index, name in enumerate(METADATA_LABELS)],
        f"transform(head[2], cell -> {normalize_header_expr('cell')}) AS headers",
        "head[2] AS written_headers",
        "records",
    )


def _split_cells_expr(record: str) -> str:
    quoted_text, trailing_text = (
        f"regexp_extract(cell, {literal(_QUOTED_CELL_PATTERN)}, {group})"
        for group in (1, 2)
    )
    unquoted_expr = f"""if(startswith(cell, '"'), replace({quoted_text}, '""', '"') || {trailing_text}, cell)"""
    raw_cells_expr = (
        f"regexp_extract_all(',' || {record}, {literal(_CELL_AFTER_COMMA_PATTERN)}, 1)"
    )
    return f"""if(contains({record}, '"'), transform({raw_cells_expr}, cell -> {unquoted_expr}), split({record}, ','))"""


def _array_literal(values: Iterable[str]) -> str:
    return f"array({sql_literals(values)})"
