"""Parsing of delivered nutrient text into numbers.

A value is a number when, after trimming white space, it is an optional sign,
then digits with an optional point and optional digits (or a point and
digits), then an optional exponent, and the result is finite. Everything else
(``1,5``, ``12 g``, ``n/a``, ``NaN``, ``inf``, ``1e999``, ``0x10``, ``1_000``,
``<0.5``, empty text) is missing. Spark's own cast is more lenient (it accepts
``1d``, ``NaN`` and ``Infinity``), so the pattern guards the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number pattern: optional white space, sign, mantissa, optional exponent, optional white space.
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

_MAX_DOUBLE = 1.7976931348623157e308


def is_number_text(text: Column) -> Column:
    """True when ``text`` follows the number pattern and is finite, False otherwise, null for null."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(parse_number(text).isNotNull())


def parse_number(text: Column) -> Column:
    """The double value of number text, or null when the text is not a finite number.

    The pattern is evaluated once per value; the cast (which trims the same
    white space) is cheap next to it, so it may appear twice.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN), F.when(F.abs(value) <= _MAX_DOUBLE, value))


def finite(value: Column) -> Column:
    """``value`` when it is a finite double, else null (NaN and infinities become null)."""
    return F.when(value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value)
