"""Numeric conversions that return null instead of failing or silently truncating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when
from pyspark.sql.types import DecimalType

# Plain or scientific notation. Spark's own casts would also accept "NaN", "inf", "1d" and hexadecimal.
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})? *\z"
)
# Match numbers with at least one significant digit and with more than ten, respectively.
_NONZERO_PATTERN = r"\A[-+ 0.]*+[1-9]"
_EXCESS_PRECISION_PATTERN = rf"{_NONZERO_PATTERN}(?:\.?[0-9]){{9}}[0.]*+[1-9]"


def nan_to_null(number: Column | str) -> Column:
    return nanvl(number, lit(None))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_exact_int(number: Column) -> Column:
    """Cast a double to a 32-bit int if the cast is lossless: 5.0 becomes 5, while 4.5 and 3e9 become null."""
    truncated = number.try_cast("int")
    return when(truncated == number, truncated)


def rounds_to_whole(text: Column) -> Column:
    """Check whether a numeric string is not a 32-bit integer but could round to one when cast to double.

    This requires more significant digits than a 32-bit integer has, or a value that underflows to zero.
    """
    return text.rlike(_EXCESS_PRECISION_PATTERN) | (
        text.rlike(_NONZERO_PATTERN) & (text.try_cast("double") == 0)
    )


def to_decimal(number: Column, decimal_type: DecimalType) -> Column:
    """Cast to ``decimal_type``, rounding half away from zero; return null for NaN or on overflow."""
    return number.try_cast(decimal_type)


def numeric_text_or_null(text: Column) -> Column:
    """Return ``text`` if it is numeric, allowing surrounding spaces; otherwise return null."""
    return when(text.rlike(_NUMBER_PATTERN), text)


def or_zero(number: Column | str) -> Column:
    """Cast a count to bigint, replacing null with 0."""
    return coalesce(number, lit(0)).cast("bigint")


def row_total(*counts: Column | str) -> Column:
    """Sum count columns row-wise, treating null as 0 and using bigint to avoid 32-bit overflow."""
    first, *rest = map(or_zero, counts)
    return sum(rest, first)
