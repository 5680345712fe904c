"""Exact integer arithmetic for bucketing and fixed-point ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, pmod, when


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def to_fixed_point(value: Column, digits: int) -> Column:
    """Convert a decimal with scale `digits` to its unscaled integer value."""
    return (value * 10**digits).cast("bigint")


def from_fixed_point(unscaled: Column, precision: int, digits: int) -> Column:
    """Convert an unscaled integer to decimal(precision, digits). Inverse of `to_fixed_point`."""
    scale_factor = lit(Decimal(1).scaleb(-digits))
    return (unscaled.cast(f"decimal({precision},0)") * scale_factor).cast(
        f"decimal({precision},{digits})"
    )


def _div_round_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding half up. Return null unless the divisor is > 0."""
    return when(divisor > 0, call_function("div", dividend * 2 + divisor, divisor * 2))


def completion_ratio(position_sec: Column, length_sec: Column, digits: int) -> Column:
    """Return position / length, clamped to [0, 1] and rounded half up to `digits` decimal places.

    The result is null if either input is null or the length is not positive. Positions have a
    resolution of 0.1 seconds.
    """
    position = to_fixed_point(position_sec.cast("decimal(11,1)"), 1)
    length = length_sec.cast("bigint") * 10
    clamped = when(position < 0, 0).when(position > length, length).otherwise(position)
    return from_fixed_point(
        _div_round_half_up(clamped * 10**digits, length), digits + 1, digits
    )


def mean_share(ratio: Column, digits: int) -> Column:
    """Average the non-null ratios in a group, rounding half up once to `digits` decimal places."""
    unscaled_mean = _div_round_half_up(
        F.sum(to_fixed_point(ratio, digits)), count(ratio)
    )
    return from_fixed_point(unscaled_mean, digits + 1, digits)


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
