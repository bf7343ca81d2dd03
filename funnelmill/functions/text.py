"""Predicates and parsers for the feed's string fields. Unparseable input yields null instead of an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelmill.functions.conditions import all_of
from funnelmill.schema import PLACEHOLDERS

WHITESPACE_CHARS = " \t\r\n"

# Spark's casts alone would also accept "NaN", "1.5d", hexadecimal numbers and five-digit years.
_DECIMAL_PATTERN = rf"\A[{WHITESPACE_CHARS}]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[{WHITESPACE_CHARS}]*+\z"
_DATE_PATTERN = rf"\A[{WHITESPACE_CHARS}]*+(?!0000)\d{{4}}(?:(?:-\d\d?){{2}}[T ]|(?:-\d\d?){{0,2}}[{WHITESPACE_CHARS}]*+\z)"

_INVALID_ESCAPE_PATTERN = r"%(?!\p{XDigit}{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is empty or contains only spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS)) == ""


def has_known_values(*dimensions: str) -> Column:
    """Check that none of the given dimension columns is null, blank or equal to its placeholder."""
    return all_of(
        [
            F.isnotnull(name) & (F.col(name) != PLACEHOLDERS[name]) & ~is_blank(name)
            for name in dimensions
        ]
    )


def parse_number(text: Column | str) -> Column:
    """Parse ``text`` as a finite decimal number, allowing a sign, an exponent and surrounding whitespace."""
    text = _cast_to_string(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_date(text: Column | str) -> Column:
    """Parse ``text`` as a valid year-month-day date, ignoring any time component after ``T`` or a space."""
    text = _cast_to_string(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def decode_key(key: Column) -> Column:
    """URL-decode an object key once. Return null if an escape is truncated, not hexadecimal or invalid UTF-8."""
    # The decoder maps invalid bytes to U+FFFD. Mask existing occurrences so any left after decoding signal an error.
    masked = F.regexp_replace(key, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_malformed = key.rlike(_INVALID_ESCAPE_PATTERN) | F.try_url_decode(
        masked
    ).contains(_REPLACEMENT_CHARACTER)
    return F.when(~is_malformed, F.try_url_decode(key))


def _cast_to_string(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")
