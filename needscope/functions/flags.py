"""Expressions over the fifteen deprivation flags and their bitmask encoding.

A *pattern* is an integer bitmask of all the flags of a record. Its low 15 bits mark the flags that are 1,
with ``i1`` most significant so that patterns sort like their profile strings; the next 15 bits mark the flags
that are null. Shuffles carry one column instead of fifteen, and records with identical flags share
one grouping key. Flags must be 0, 1 or null.

These expressions run once per fact row, so they use bitwise operations, which unlike sums need no overflow check.
"""

from collections.abc import Sequence
from math import lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

from needscope.schema import DOMAINS, FLAGS

# The number of patterns with no null flags, and also their exclusive upper bound.
NUM_FLAG_PATTERNS = 1 << len(FLAGS)

# Scale factor that makes every flag's weight an integer when domains are weighted equally.
WEIGHT_SCALE = len(DOMAINS) * lcm(*(len(flags) for flags in DOMAINS.values()))

_SHIFTS = {flag: len(FLAGS) - number for number, flag in enumerate(FLAGS, 1)}


def all_flags_not_null(flags: Sequence[str] = FLAGS) -> Column:
    """Return whether all ``flags`` are non-null."""
    return F.expr(" AND ".join(f"{flag} IS NOT NULL" for flag in flags))


def deprivation_count(flags: Sequence[str] = FLAGS) -> Column:
    """Count the ``flags`` that are 1. Returns null if any flag is null."""
    bitmask_sql = " | ".join(f"shiftleft({flag}, {_SHIFTS[flag]})" for flag in flags)
    return F.expr(f"bit_count({bitmask_sql})")


def known_deprivation_count() -> Column:
    """Count the flags that are 1, treating nulls as 0."""
    bitmask_sql = " | ".join(
        f"shiftleft(coalesce({flag}, 0), {shift})" for flag, shift in _SHIFTS.items()
    )
    return F.expr(f"bit_count({bitmask_sql})")


def scaled_weighted_score() -> Column:
    """Return the domain-weighted score of ``pattern``, multiplied by ``WEIGHT_SCALE``.

    The result is an integer, so comparisons with cutoffs are exact.
    """
    domain_weight = WEIGHT_SCALE // len(DOMAINS)
    terms = [
        f"bit_count(pattern & {flag_bitmask(*flags)}) * {domain_weight // len(flags)}"
        for flags in DOMAINS.values()
    ]
    return F.expr(" + ".join(terms))


def pattern() -> Column:
    """Pack the flag columns into the bitmask column ``pattern``."""
    bit_exprs = [
        f"shiftleft(coalesce({flag}, {NUM_FLAG_PATTERNS}), {shift})"
        for flag, shift in _SHIFTS.items()
    ]
    return F.expr(f"{' | '.join(bit_exprs)} AS pattern")


def flag_bit_sql(flag: str) -> str:
    """Return a SQL expression that is 1 if ``flag`` is set in ``pattern`` and 0 otherwise."""
    return f"(shiftright(pattern, {_SHIFTS[flag]}) & 1)"


def unpack_flags() -> dict[str, Column]:
    """Decode ``pattern`` into flag columns, keyed by name."""
    return {
        flag: F.expr(
            f"IF(pattern & {NUM_FLAG_PATTERNS << shift} = 0, {flag_bit_sql(flag)}, NULL)"
        )
        for flag, shift in _SHIFTS.items()
    }


def flag_bitmask(*flags: str) -> int:
    """Return the bitmask with only ``flags`` set."""
    return sum(1 << _SHIFTS[flag] for flag in flags)


def profile() -> Column:
    """Format a ``pattern`` with no null flags as a 15-character binary string, from ``i1`` to ``i15``."""
    return F.lpad(F.bin("pattern"), len(FLAGS), "0")


def flag_names() -> Column:
    """Return the comma-separated names of the flags set in ``pattern``."""
    names_sql = ", ".join(
        f"IF(pattern & {flag_bitmask(flag)} > 0, '{flag}', NULL)" for flag in FLAGS
    )
    return F.expr(f"concat_ws(',', {names_sql})")


def linear_predictor(weights: Sequence[float], intercept: float = 0.0) -> Column:
    """Return ``intercept`` plus the weights of the flags set in ``pattern``."""
    terms = [
        f"IF(pattern & {flag_bitmask(flag)} > 0, {float(weight)!r}D, 0D)"
        for flag, weight in zip(FLAGS, weights, strict=True)
    ]
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))
