"""Column expressions for raw feed text: emptiness, digit checks and typed casts.

Feeds arrive as exact CSV field text. Nothing is trimmed: ``' 12'`` is not a
number and a blank-only name is not empty. All checks are built-in Column
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import PRICE_TYPE

# Whole-text anchors: Java's ``$`` would also accept a trailing line break.
_DIGITS = r"\A[0-9]+\z"
_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """Map ``''`` to null; every other text, blanks included, is kept as is."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def is_empty(c: str | Column) -> Column:
    """True for null or ``''`` (never null itself)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_digits(c: str | Column) -> Column:
    """True when the whole text is ASCII digits (never null)."""
    return F.coalesce(col_of(c).rlike(_DIGITS), F.lit(False))


def digits_to_long(c: str | Column) -> Column:
    """BIGINT of an all-digit text; null for anything else or on overflow."""
    c = col_of(c)
    return F.when(is_digits(c), c.try_cast("BIGINT"))


def digits_to_int(c: str | Column) -> Column:
    """INT of an all-digit text; null for anything else or on overflow."""
    c = col_of(c)
    return F.when(is_digits(c), c.try_cast("INT"))


def parse_price(c: str | Column) -> Column:
    """DECIMAL(10,2) of a plain decimal text, rounded half away from zero.

    Accepts ASCII digits with an optional ``.`` and more digits; signs,
    blanks, commas, exponents and ``NaN`` give null, as does a value that
    no longer fits after rounding.
    """
    c = col_of(c)
    return F.when(F.coalesce(c.rlike(_DECIMAL), F.lit(False)), c.try_cast(PRICE_TYPE))


def is_valid_long(c: str | Column) -> Column:
    return digits_to_long(c).isNotNull()


def is_valid_int(c: str | Column) -> Column:
    return digits_to_int(c).isNotNull()


def is_valid_price(c: str | Column) -> Column:
    return parse_price(c).isNotNull()
