"""Safe division and exact rounding.

Published metrics round half away from zero. Floating-point division can land just below a tie
(``23 / 80 * 100`` is 28.749999999999996), so ratios are rounded using integer arithmetic.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are summed as decimals: exact to nine places, for values below 10**21.
_DECIMAL = "decimal(30, 9)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Return the quotient as a double, or ``default`` if the denominator is zero or null."""
    denominator = _to_column(denominator)
    quotient = _to_column(numerator).cast("double") / denominator
    return F.when(denominator != 0, quotient).otherwise(F.lit(default))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int = 1
) -> Column:
    """Divide two integers with exact rounding, returning null if the denominator is zero."""
    numerator = _to_column(numerator)
    denominator = _to_column(denominator).cast("long")
    scale = 10**decimals
    divisor = F.abs(denominator)
    scaled_ratio = F.call_function(
        "div", F.abs(numerator) * (2 * scale) + divisor, divisor * 2
    )
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return F.when(denominator != 0, scaled_ratio * sign / scale)


def percentage(count: Column | str, total: Column | str, decimals: int = 1) -> Column:
    """Return ``count`` as a rounded percentage of ``total``, or null if ``total`` is zero or null."""
    return rounded_ratio(_to_column(count).cast("long") * 100, total, decimals)


def meets_min_ratio(
    count: Column | str, total: Column | str, min_ratio: float
) -> Column:
    """Check ``count >= min_ratio * total`` in exact arithmetic, so 7 out of 10 meets 0.7."""
    threshold = Fraction(min_ratio).limit_denominator(1_000_000)
    return (
        _to_column(count) * threshold.denominator
        >= _to_column(total) * threshold.numerator
    )


def decimal_sum(measure: Column | str) -> Column:
    """Sum a measure using decimal arithmetic, so that 0.1 + 0.2 equals 0.3.

    Values that overflow the decimal type are considered invalid and treated as null.
    """
    return F.sum(_to_column(measure).try_cast(_DECIMAL)).cast("double")


def decimal_mean(measure: Column | str, decimals: int = 1) -> Column:
    """Return a measure's rounded mean using decimal arithmetic, or null if all values are null."""
    return F.round(F.avg(_to_column(measure).try_cast(_DECIMAL)), decimals).cast(
        "double"
    )


def clamp(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the given bounds. ``lower`` takes precedence if it exceeds ``upper``."""
    return F.greatest(F.least(_to_column(value), F.lit(upper)), F.lit(lower))
