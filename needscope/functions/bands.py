"""Bucket ages, rates and gaps into labelled bands. Null values get a null label."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from needscope.functions.arithmetic import as_column
from needscope.schema import MAX_AGE

# Life-stage bands with their inclusive age bounds.
AGE_BANDS = {
    "0-5": (0, 5),
    "6-12": (6, 12),
    "13-17": (13, 17),
    "18-28": (18, 28),
    "29-59": (29, 59),
    "60+": (60, MAX_AGE),
}

# Label -> exclusive lower threshold in percent, most severe first.
RATE_LEVELS = {"critical": 80, "medium": 50}
SEVERITIES = {"critical": 50, "high": 20, "medium": 10}
GAP_BANDS = {"wide": 20, "medium": 10}

RATE_BANDS = ("high", "medium", "low")


def _classify_by_threshold(
    value: Column | str, thresholds: Mapping[str, float], default_label: str
) -> Column:
    value = as_column(value)
    cases = [
        F.when(value > threshold, label) for label, threshold in thresholds.items()
    ]
    return F.coalesce(*cases, F.when(value.isNotNull(), default_label))


def age_band(age: Column | str = "age") -> Column:
    """Return the life-stage band for an age, or null if it is out of range."""
    age = as_column(age)
    return F.coalesce(
        *(F.when(age.between(*bounds), label) for label, bounds in AGE_BANDS.items())
    )


def poverty_status(is_poor: Column | str = "is_poor") -> Column:
    """Map a poverty flag to 'poor' (1) or 'not poor' (0)."""
    is_poor = as_column(is_poor)
    return F.when(is_poor == 1, "poor").when(is_poor == 0, "not poor")


def rate_level(rate: Column | str) -> Column:
    """Return the badge label for a poverty rate. Exactly 50 is 'low'."""
    return _classify_by_threshold(rate, RATE_LEVELS, "low")


def rate_band(rate: Column | str) -> Column:
    """Return the explorer's filter band for a poverty rate. Unlike ``rate_level``, exactly 50 is 'medium'."""
    rate = as_column(rate)
    high, medium, low = RATE_BANDS
    return F.when(rate > 80, high).when(rate >= 50, medium).when(rate < 50, low)


def severity(prevalence: Column | str) -> Column:
    """Classify a deprivation's prevalence by severity."""
    return _classify_by_threshold(prevalence, SEVERITIES, "low")


def gap_band(gap: Column | str) -> Column:
    """Classify a percentage-point gap by its absolute value."""
    return _classify_by_threshold(F.abs(as_column(gap)), GAP_BANDS, "narrow")


def bin_start(value: Column | str, width: int) -> Column:
    """Return the lower edge of the histogram bin containing ``value``. Bins start at multiples of ``width``."""
    return F.floor(as_column(value) / width) * width
