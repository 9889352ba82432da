"""Numeric expressions: unit conversion, exact rounding and safe division.

Reports round half away from zero.  Spark's ``round`` does that on the decimal
form of a double; where a value is a ratio of integers (an average of whole
numbers) the helpers below round the exact ratio instead, so that a mean of
exactly 1.005 becomes 1.01 whatever its binary approximation is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def tenths_celsius_to_fahrenheit(tenths: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit: t * 0.1 * 1.8 + 32."""
    return tenths.cast("double") * 0.1 * 1.8 + 32.0


def fahrenheit_2dp(tenths: Column) -> Column:
    """Fahrenheit rounded half away from zero to two decimals."""
    return F.round(tenths_celsius_to_fahrenheit(tenths), 2)


def to_money(amount: Column) -> Column:
    """An amount rounded half away from zero to cents, as an exact decimal."""
    return F.round(amount.cast("double"), 2).cast(MONEY)


def quotient_toward_zero(total: Column, count: Column) -> Column:
    """Whole-number quotient of two integers, truncated toward zero; null for a zero count.

    ``total % count`` has the sign of ``total`` (as in Java), so
    ``total - total % count`` is an exact multiple of ``count`` and the decimal
    division below is exact.
    """
    a = total.cast("long")
    b = count.cast("long")
    exact_multiple = (a - a % b).cast("decimal(38,0)")
    return F.when(b != 0, (exact_multiple / b.cast("decimal(38,0)")).cast("long"))


def ratio_rounded(total: Column, count: Column, digits: int) -> Column:
    """total / count rounded half away from zero to ``digits`` decimals, exactly.

    Both arguments are integers and count is positive.  With s = 10^digits the
    rounded magnitude is floor((2 * s * |total| + count) / (2 * count)), all in
    integer arithmetic; only the final value becomes a double.
    """
    scale = 10**digits
    c = count.cast("long")
    magnitude = quotient_toward_zero(F.abs(total.cast("long")) * (2 * scale) + c, c * 2)
    return F.when(c != 0, (F.signum(total) * magnitude).cast("double") / scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """The quotient, or null when the denominator is zero or null."""
    return F.when(denominator != 0, numerator / denominator)
