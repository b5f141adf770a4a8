"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    floor,
    last_day,
    lit,
    pmod,
    regexp_substr,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_seconds,
)

from chargelens.functions import ColumnOrName
from chargelens.functions.text import trim_whitespace

_YEAR_FIRST_DATE = r"\A(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}(?=[ T]|\z)"

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def stated_date(text: ColumnOrName) -> Column:
    """Parse a file's year-first date string. Invalid dates and ambiguous ones such as ``4/1/2026`` become null."""
    date_part = regexp_substr(trim_whitespace(text), lit(_YEAR_FIRST_DATE))
    return translate(date_part, "/", "-").try_cast("date")


def quarter_end(date: ColumnOrName) -> Column:
    """Return the last day of the calendar quarter containing ``date``."""
    return last_day(add_months(trunc(date, "quarter"), 2))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(_HOUR_SECONDS)))


def days_after(date: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Return the number of whole days from 00:00 UTC on ``date`` to ``timestamp``."""
    return floor(unix_seconds(timestamp) / _DAY_SECONDS) - unix_date(date)
