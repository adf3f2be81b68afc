"""Permissive parsing of string columns: malformed values become null and never fail a job.

Each parser validates the format before casting, because Spark's casts accept values that are invalid in
the feeds (``1.5d`` as a number, ``12345`` as a year). A regex match costs more than the cast, so a fast path
skips it for common inputs on which the cast and the regex always agree.
"""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# In Java regexes, \s and \d match ASCII only, and \z matches the absolute end of the input.
DATE_PATTERN = r"(?s)\A\s*+(?!0000)\d{4}(?:-\d\d?+(?:-\d\d?+(?:[ T].*+)?)?)?\s*+\z"
NUMBER_PATTERN = r"\A\s*+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+|(?i:nan|[+-]?inf(?:inity)?))\s*+\z"
WHOLE_NUMBER_PATTERN = r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"


def read_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` (ignoring any trailing time), or ``yyyy-M`` or ``yyyy`` as the first day of the period."""
    is_fast_path = _begins_and_ends_with_digit(text) & (F.substring(text, 5, 1) == "-")
    return F.when(is_fast_path | text.rlike(DATE_PATTERN), text.try_cast("date"))


def read_number(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent, or ``NaN``, ``Inf`` or ``Infinity`` (case-insensitive)."""
    return F.when(
        _begins_and_ends_with_digit(text) | text.rlike(NUMBER_PATTERN),
        text.try_cast("double"),
    )


def read_whole_number(text: Column) -> Column:
    """Parse a signed 32-bit integer, truncating any fractional part."""
    return F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1).try_cast("int")


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null if the input is null.

    Spark orders NaN above infinity, so one comparison rules out both.
    """
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def ascii_upper(text: Column) -> Column:
    """Upper-case ASCII letters only, since Unicode case mapping can turn non-ASCII letters into ASCII."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, since Unicode case mapping can turn non-ASCII letters into ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _begins_and_ends_with_digit(text: Column) -> Column:
    """Check for a leading 1-9 and a trailing digit, which excludes padding, signs, type suffixes, hex and year 0."""
    has_valid_start = F.contains(F.lit("123456789"), F.substring(text, 1, 1))
    return has_valid_start & F.contains(F.lit(string.digits), F.substring(text, -1, 1))
