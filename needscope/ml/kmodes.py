"""K-modes segmentation (Huang, 1998), using flag patterns as cluster centres and Hamming distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.ml.features import flag_totals
from needscope.runtime import collect_small, typed_literal
from needscope.schema import FLAGS


def assign(patterns: DataFrame, modes: Sequence[int]) -> DataFrame:
    """Add the nearest ``mode`` with its ``segment`` and ``distance``, breaking ties by order in ``modes``."""
    nearest_sql = """array_min(transform(modes,
        (mode, segment) -> named_struct('distance', bit_count(pattern ^ mode), 'segment', segment, 'mode', mode)))"""
    return (
        patterns.withColumn("modes", typed_literal(modes, "array<int>"))
        .selectExpr("pattern", "people", f"{nearest_sql} AS nearest")
        .select("pattern", "people", "nearest.*")
    )


def fit_modes(patterns: DataFrame, num_segments: int) -> list[int]:
    """Run k-modes until each mode is the majority pattern of its segment and no segment is empty.

    The modes are initialised to the most frequent patterns. Every update lowers the total distance, which
    is an integer, so the loop terminates without an iteration limit.
    """
    modes = [
        row.pattern
        for row in patterns.orderBy(F.desc("people"), "pattern").take(num_segments)
    ]
    while True:
        assigned_df = assign(patterns, modes)
        totals = {
            row.segment: row
            for row in collect_small(assigned_df.groupBy("segment").agg(*flag_totals()))
        }
        empty_segment = next(
            (segment for segment in range(len(modes)) if segment not in totals), None
        )
        if empty_segment is None:
            new_modes = [
                _majority_pattern(totals[segment], mode)
                for segment, mode in enumerate(modes)
            ]
        else:
            highest_cost_pattern = (
                assigned_df.orderBy(F.expr("people * distance").desc(), "pattern")
                .first()
                .pattern
            )
            new_modes = [
                *modes[:empty_segment],
                highest_cost_pattern,
                *modes[empty_segment + 1 :],
            ]
        if new_modes == modes:
            return modes
        modes = new_modes


def _majority_pattern(totals: Row, current_mode: int) -> int:
    """Return the pattern of each flag's majority value in a segment. A tie keeps the current value."""
    return flags.flag_bitmask(
        *(
            flag
            for flag, count in zip(FLAGS, totals.affected, strict=True)
            if 2 * count + bool(current_mode & flags.flag_bitmask(flag)) > totals.people
        )
    )
