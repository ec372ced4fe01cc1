"""Numeric parsing expressions. Invalid input never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, substring_index, when

from gatehold.schemas import READING

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def whole_number(text: Column, *, point_zero: bool = False) -> Column:
    """Parse ASCII digits with an optional minus sign as a 32-bit integer; null if invalid.

    ``point_zero`` also accepts values like ``3.0``, as written by tools without nullable integers.
    """
    pattern = r"\A-?[0-9]++(?:\.0)?\z" if point_zero else r"\A-?[0-9]++\z"
    return when(text.rlike(pattern), substring_index(text, ".", 1).try_cast("int"))


def digits_only(text: Column) -> Column:
    """Extract the ASCII digits as a 32-bit integer (``L0042`` gives 42); null if the cast fails."""
    return regexp_replace(text, "[^0-9]+", "").try_cast("int")


def looks_numeric(text: Column) -> Column:
    """Check for an optional minus sign followed by digits and dots, with at least one digit."""
    return text.rlike(r"\A-?\.*+[0-9][0-9.]*+\z")


def reading_or_zero(text: Column, *, signed: bool = True) -> Column:
    """Parse a weather reading to one decimal place, rounding half away from zero.

    Non-numeric text such as ``n/a`` becomes 0. Nulls and numeric-looking text that cannot be cast
    (``1.0.13``, ``101325``) return null. If ``signed`` is false, negative values are clipped to 0.
    """
    reading = text.try_cast(READING)
    zero = lit(0).cast(READING)
    if not signed:
        reading = when(reading < 0, zero).otherwise(reading)
    return when(~looks_numeric(text), zero).otherwise(reading)


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark orders above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def rounds_to_int(value: Column) -> Column:
    """Return whether a double is finite and fits in a 32-bit integer after rounding."""
    return (value > _INT_MIN - 0.5) & (value < _INT_MAX + 0.5)


def round_minutes(value: Column) -> Column:
    """Round a double to an integer, half away from zero; null on overflow."""
    return F.round(value).try_cast("int")


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fractional part of a double. Unlike a cast, this cannot overflow."""
    return value - value % 1
