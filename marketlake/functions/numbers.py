"""Numeric validation, rounding and strict parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER_PART = r"\A([+-]?\d++)(?:\.\d*+)?\z"

# Scaling by slightly more than the power of ten rounds exact ties away from zero.
ROUNDING_TIE_FACTOR = 1 + 2**-51


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every other number."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return true for finite numbers greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def without_nan(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.nanvl(value, F.lit(None))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))


def relative_change(old: Column | str, new: Column | str) -> Column:
    """Return ``(new - old) / abs(old)``, or null if ``old`` is zero."""
    return F.try_divide(as_column(new) - as_column(old), F.abs(old))


def whole_sum(column: str) -> Column:
    """Sum 64-bit integers exactly. Fail the job if the final sum overflows 64 bits."""
    total = F.sum(F.col(column).cast("decimal(28,0)"))
    overflow = F.raise_error(
        F.concat(F.lit(f"the sum of {column} exceeds 64 bits: "), total)
    )
    return F.when(total.isNotNull(), F.coalesce(total.try_cast("long"), overflow))


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, using floating point where its precision is sufficient.

    ``F.round`` allocates a decimal for every value, which takes a fifth of the runtime of a pass
    over the price history. Adding zero normalises negative zero.
    """
    scale = 10.0**decimals
    rounded = F.rint(value * (scale * ROUNDING_TIE_FACTOR)) / scale + 0.0
    return F.when(F.abs(value) < 2**40 / scale, rounded).otherwise(
        F.round(value, decimals)
    )


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null for anything else.

    A plain cast would also accept "NaN", "Infinity", "1d" and hexadecimal strings.
    """
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a long, truncating toward zero.

    Return null for malformed input or 64-bit overflow. Values without an exponent bypass floating
    point, so they stay exact above 2**53.
    """
    digits = F.regexp_extract(text, _INTEGER_PART, 1)
    number = parse_number(text)
    return F.when(digits != "", digits.try_cast("long")).when(
        F.abs(number) < 2.0**63, number.try_cast("long")
    )
