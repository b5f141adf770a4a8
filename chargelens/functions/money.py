"""Rounding and formatting of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, try_divide, when

from chargelens.functions import ColumnOrName, as_column

MISSING_LABEL = "\N{EM DASH}"


def round_half_away_from_zero(value: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero after scaling in double precision.

    Spark's ``round(x, 2)`` rounds the decimal representation instead, which differs by a cent for values
    such as 1.005 whose floating-point value is just below the midpoint.
    """
    scale = 10**decimals
    return F.round(as_column(value) * scale) / scale


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage rounded to one decimal place, or null if the denominator is 0."""
    return round_half_away_from_zero(try_divide(numerator, denominator) * 100, 1)


def format_dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars, such as ``$1,235`` or ``$-9,004``. Null is shown as an em dash."""
    amount = as_column(amount)
    prefix = when(amount < 0, "$-").otherwise("$")
    return coalesce(
        concat(prefix, format_number(F.round(F.abs(amount)), 0)), lit(MISSING_LABEL)
    )
