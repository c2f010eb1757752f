"""Ratio and rounding expressions for published metrics. Division by zero returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this many decimals, a floating-point result reflects the order of summation, not the data.
_STABLE_DECIMALS = 12


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round ``value`` to ``digits`` decimals, with ties away from zero, independently of partitioning."""
    return F.round(F.round(as_column(value), _STABLE_DECIMALS), digits)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def percent(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """Return the ratio as a percentage rounded to ``digits`` decimals, or null if ``denominator`` is zero."""
    return round_half_up(safe_divide(as_column(numerator) * 100, denominator), digits)
