"""Whitespace trimming and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

from chargelens.functions import ColumnOrName

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex character class for Unicode letters and decimal digits, without the enclosing brackets.
WORD_CHARACTERS = r"\p{L}\p{Nd}"

# Matches the internal catalogue numbers that hospitals append to descriptions.
_ITEM_NUMBER = r"\b(?:ref|item|cdm)[\s.:#]*+[0-9]++"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(f"[{WORD_CHARACTERS}]++"), 0)


def to_sorted_set(values: ColumnOrName) -> Column:
    """Deduplicate and sort an array so that equal sets compare equal."""
    return sort_array(array_distinct(values))


def tokenize_description(description: ColumnOrName) -> Column:
    """Return a description's token set after removing internal item numbers and collapsing repeated letters.

    Repeated letters are the most common typo, and collapsing them rarely conflates two real words.
    """
    without_number = regexp_replace(lower(description), _ITEM_NUMBER, " ")
    return to_sorted_set(words(regexp_replace(without_number, r"(\p{L})\1++", "$1")))
