"""Strict parsers for typed values in exported text.

Spark's casts are lenient: they accept exponents, signs, partial dates and any surrounding whitespace. These parsers
trim only spaces, accept exactly one format, and return null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, nullif, repeat, trim, when

# Eighteen digits always fit in a 64-bit integer.
_DIGITS = "[0-9]{1,18}"
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _if_matches(text: Column | str, pattern: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)


def customer_label(number: Column) -> Column:
    """Format a customer number with a ``CUST-`` prefix, zero-padded to at least five digits and never truncated."""
    digits = number.cast("string")
    return concat(lit("CUST-"), repeat(lit("0"), 5 - length(digits)), digits)


def read_name(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def read_customer(text: Column | str) -> Column:
    """Parse an unprefixed customer number into a customer label, ignoring leading zeros."""
    return customer_label(_if_matches(text, _DIGITS).cast("bigint"))


def read_integer(text: Column | str) -> Column:
    """Parse a bigint from ASCII digits with an optional minus sign."""
    return _if_matches(text, f"-?{_DIGITS}").cast("bigint")


def read_decimal(text: Column | str) -> Column:
    """Parse a double from ASCII digits with an optional minus sign and optional fraction after a decimal point."""
    return _if_matches(text, _DECIMAL).cast("double")


def read_day(text: Column | str) -> Column:
    """Parse a date from a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string."""
    return _if_matches(text, f"{_DAY}( {_TIME})?").try_cast("date")
