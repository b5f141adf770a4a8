"""Cell-level cleaning. Each function takes and returns a Spark SQL expression string.

These rules appear twenty times in a query plan. Building them from ``Column`` objects takes thousands of JVM
calls, which is slower than cleaning a hundred thousand rows; SQL strings need only one call per column.

Repeated subexpressions are still evaluated once. Each rule references the expression twice in its first
condition, so Spark's subexpression elimination extracts it into its own generated method. This also keeps
the methods small enough for the JVM to compile.
"""

from collections.abc import Iterable

from chargelens.functions.text import WHITE_SPACE

# Placeholders that hospitals use for missing values, matched case-insensitively.
NULL_PLACEHOLDERS = ("", "n/a", "na", "null", "none", "-")

# Sentinel amount that the federal file format specifies for "cannot be calculated".
NOT_CALCULABLE_SENTINEL = 999_999_999

# Patterns for plain numbers and for formatted numbers with a sign, dollar signs, commas or whitespace.
_BARE_NUMBER = r"\A[0-9]++(?:\.[0-9]++)?\z"
_FORMATTING_CHARS = r"[$,\s]*+"
_DIGITS = rf"(?:[0-9]++{_FORMATTING_CHARS})++"
_FORMATTED_NUMBER = rf"(?U)\A{_FORMATTING_CHARS}-?{_FORMATTING_CHARS}{_DIGITS}(?:\.{_FORMATTING_CHARS}{_DIGITS})?\z"


def literal(text: str) -> str:
    """Quote ``text`` as a raw SQL string literal, preserving backslashes. It must not contain single quotes."""
    return f"r'{text}'"


def sql_literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals."""
    return ", ".join(map(literal, values))


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences and stripping a leading byte-order mark (BOM)."""
    without_bom = f"if(substring({content}, 1, 3) = x'EFBBBF', substring({content}, 4), {content})"
    return f"make_valid_utf8(cast({without_bom} AS string))"


def trim_whitespace(cell: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({cell}, {literal(WHITE_SPACE)})"


def clean_text(cell: str) -> str:
    """Trim whitespace and convert missing-value placeholders to null."""
    # Fast path: nearly all cells start and end with a visible ASCII character, and checking is far cheaper than a trim.
    last_byte = f"substring(cast({cell} AS binary), -1)"
    is_trimmed = f"{cell} >= '!' AND {cell} <= '~' AND {last_byte} >= x'21' AND {last_byte} <= x'7E'"
    text = f"if({is_trimmed}, {cell}, {trim_whitespace(cell)})"
    is_long = f"octet_length({text}) > {max(map(len, NULL_PLACEHOLDERS))}"
    return f"if({is_long} OR find_in_set(lower({text}), {literal(','.join(NULL_PLACEHOLDERS))}) = 0, {text}, NULL)"


def parse_amount(cell: str) -> str:
    """Parse a string such as ``$-1,204.50`` as a double. Ranges, percentages and non-numeric text become null."""
    return f"""cast(CASE
        WHEN {cell} RLIKE {literal(_BARE_NUMBER)} THEN {cell}
        WHEN {cell} RLIKE {literal(_FORMATTED_NUMBER)} THEN regexp_replace({cell}, '[^-.0-9]', '')
    END AS double)"""


def parse_json_amount(value: str) -> str:
    """Parse a JSON variant as a double, casting numbers directly and passing strings to ``parse_amount``."""
    data_type = f"schema_of_variant({value})"
    return f"""CASE
        WHEN startswith({data_type}, 'DECIMAL') OR {data_type} IN ('BIGINT', 'DOUBLE') THEN cast({value} AS double)
        WHEN {data_type} = 'STRING' THEN {parse_amount(f"cast({value} AS string)")}
    END"""


def signed_price(amount: str) -> str:
    """Return the amount, or null if it is non-finite or the "cannot be calculated" sentinel."""
    return f"if(abs({amount}) < double('Infinity') AND {amount} != {NOT_CALCULABLE_SENTINEL}, {amount}, NULL)"


def valid_price(amount: str) -> str:
    """Like ``signed_price``, but also convert negative amounts to null and normalize negative zero to zero."""
    invalid_values = f"{NOT_CALCULABLE_SENTINEL}, double('Infinity'), double('NaN')"
    return (
        f"if({amount} >= 0 AND {amount} NOT IN ({invalid_values}), abs({amount}), NULL)"
    )
