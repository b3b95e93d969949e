"""Blank tests and lenient number parsing, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.  Checks treat such values as blank.
_WS = r"[\s\x1c-\x1f]"
_ALL_BLANK = r"(?U)\A" + _WS + r"*\z"

# A finite decimal number with optional sign, fraction and exponent, allowing
# white space around it.  Group 1 is the number itself.
_DECIMAL_TEXT = (r"(?U)\A" + _WS + r"*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                 + _WS + r"*\z")


def is_blank(c: Column) -> Column:
    """True when NULL, empty or only white space (any Unicode white space)."""
    return c.isNull() | c.rlike(_ALL_BLANK)


def is_space_blank(c: Column) -> Column:
    """True when NULL or empty after trimming spaces (U+0020 only), as the reports do."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def not_space_blank(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def number_text(c: Column) -> Column:
    """The decimal number in a text value with white space removed, else NULL."""
    return F.when(c.rlike(_DECIMAL_TEXT), F.regexp_extract(c, _DECIMAL_TEXT, 1))


def lenient_double(c: Column) -> Column:
    """Text to a finite double; anything that is not a plain decimal number is NULL."""
    d = number_text(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def lenient_decimal(c: Column, precision: int = 10, scale: int = 6) -> Column:
    """Text to DECIMAL(precision, scale), rounded half away from zero from the exact text."""
    exact = number_text(c).try_cast("decimal(38,18)")
    return exact.try_cast(f"decimal({precision},{scale})")
