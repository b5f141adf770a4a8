"""Billing codes and the service keys derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from chargelens.functions import ColumnOrName

# Code systems that identify the same service at every hospital, in order of preference.
BILLABLE_TYPES = ("CPT", "HCPCS", "MS-DRG", "DRG", "APR-DRG")

# The (code, type) column pairs for a charge's two code slots.
CODE_SLOTS = (("code_1", "code_1_type"), ("code_2", "code_2_type"))
CODE_COLUMNS = [column for slot in CODE_SLOTS for column in slot]


def _if_billable(type_column: str, value_column: str) -> Column:
    return when(col(type_column).isin(*BILLABLE_TYPES), col(value_column))


def billing_code() -> Column:
    """Return the charge's first non-null code whose slot has a billable type."""
    return coalesce(
        *[
            _if_billable(type_column, code_column)
            for code_column, type_column in CODE_SLOTS
        ]
    )


def billing_code_type() -> Column:
    """Return the charge's first billable code type, even if that slot's code is null."""
    return coalesce(
        *[_if_billable(type_column, type_column) for _, type_column in CODE_SLOTS]
    )


def code_key(code: ColumnOrName, code_type: ColumnOrName) -> Column:
    """Return the key ``<code>-<type>``, or null if either part is null."""
    return concat(code, lit("-"), code_type)


def service_key() -> Column:
    """Return the charge's service key, or null if it has no billing code."""
    return code_key(billing_code(), billing_code_type())
