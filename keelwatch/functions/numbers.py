"""Numeric expressions whose results are independent of row order and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extra decimal places kept when pre-rounding. Anything smaller is treated as floating-point summation error.
GUARD_DIGITS = 9


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def round_half_up(value: Column, scale: int) -> Column:
    """Round half away from zero, even when summation order leaves the value just short of the midpoint."""
    return F.round(F.round(value.cast("double"), scale + GUARD_DIGITS), scale)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide an exact decimal by an integer and round once, half away from zero; null for a zero denominator.

    Dividing first would cause double rounding, which could round up a quotient just short of the midpoint.
    """
    scaled_numerator = numerator.cast("decimal(28,2)") * (2 * 10**scale)
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    scaled_quotient = F.call_function(
        "div", scaled_numerator + rounding_offset, F.nullifzero(denominator) * 2
    )
    return scaled_quotient / 10**scale


def decimal_mean(value: Column) -> Column:
    """Return the unrounded mean of a decimal column; `avg` would limit it to four extra decimal places."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the signed fractional change from `baseline` to `value`, or null for a zero baseline."""
    return F.try_divide(value, baseline) - 1
