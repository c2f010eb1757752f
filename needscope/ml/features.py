"""The weighted pattern table that the flag models are fitted on, and its standardised features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import add
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.chance import held_out_copies, is_held_out
from needscope.operators.indicators import count_patterns
from needscope.runtime import checkpoint_to_shared_dir, typed_literal, staged
from needscope.schema import FLAGS

_FIT_PARTITIONS = 4
_FLAGS_PER_LOOKUP = 5


def weighted_patterns(df: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``people`` per group and ``pattern`` over rows with no null flags, and checkpoint the result."""
    return checkpoint_to_shared_dir(
        count_patterns(df.filter(flags.all_flags_not_null()), *by)
    )


def assign_train_test_split(facts: DataFrame, label_col: str) -> DataFrame:
    """Split the rows with non-null flags and label into train and test sets.

    Returns ``pattern``, ``label_col``, ``held_out`` and the weight column ``people``.

    Rows are split by record. Where a duplicated record needs rebalancing, two adjustment rows, one with a
    negative weight, move copies between the sets. Only finding the duplicates needs a shuffle. It runs once
    here, so every later aggregation is a plain scan whose result does not depend on the file layout.
    """
    valid_df = facts.filter(flags.all_flags_not_null((*FLAGS, label_col))).select(
        "record_id", flags.pattern(), label_col
    )
    duplicates = staged(
        valid_df.groupBy(*valid_df.columns)
        .agg(F.expr("count(*) AS copies"))
        .filter("copies > 1"),
        "repeats",
    )
    held_out_delta = held_out_copies(F.col("copies")) - F.col(
        "copies"
    ) * is_held_out().cast("int")
    adjustments = duplicates.withColumn("moved", held_out_delta).filter("moved <> 0")
    return valid_df.select(
        "pattern", label_col, is_held_out().alias("held_out"), F.expr("1L AS people")
    ).union(
        adjustments.selectExpr(
            "pattern", label_col, "stack(2, true, moved, false, -moved)"
        )
    )


def generate_all_patterns(spark: SparkSession) -> DataFrame:
    """Generate all 32,768 complete patterns. Scoring them turns a model into a fixed-size lookup table."""
    return spark.range(
        flags.NUM_FLAG_PATTERNS, numPartitions=_FIT_PARTITIONS
    ).selectExpr("int(id) AS pattern")


def repartition_for_fit(patterns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Repartition and sort a pattern table deterministically.

    MLlib seeds its random sampling per partition, so a seeded fit is reproducible only on the same layout.
    """
    return patterns.repartition(_FIT_PARTITIONS, "pattern").sortWithinPartitions(
        "pattern", *tie_breakers
    )


def flag_totals() -> list[Column]:
    """Return aggregates for a pattern table: total ``people`` and ``affected``, an array of per-flag counts."""
    counts_sql = ", ".join(
        f"sum(IF(pattern & {flags.flag_bitmask(flag)} > 0, people, 0L))"
        for flag in FLAGS
    )
    return [F.expr("sum(people) AS people"), F.expr(f"array({counts_sql}) AS affected")]


def flag_sums(terms: Sequence[tuple[np.ndarray, np.ndarray]]) -> Column:
    """Build an array of sums over the flags of ``pattern``. Each pair in ``terms`` defines one sum by giving
    every flag's contribution when unset and when set.

    Partial sums are precomputed for five flags at a time, so a sum takes three lookups instead of fifteen bit tests.
    """
    shifts = range(len(FLAGS) - _FLAGS_PER_LOOKUP, -1, -_FLAGS_PER_LOOKUP)
    lookup_tables = [
        [
            [sum(values) for values in product(*chunk)]
            for chunk in np.split(np.column_stack(pair), len(shifts))
        ]
        for pair in terms
    ]
    lookup_keys = [
        F.expr(f"shiftright(pattern, {shift}) & {(1 << _FLAGS_PER_LOOKUP) - 1}")
        for shift in shifts
    ]
    return F.transform(
        typed_literal(lookup_tables, "array<array<array<double>>>"),
        lambda table: reduce(
            add, (table[chunk][key] for chunk, key in enumerate(lookup_keys))
        ),
    )


def raw_features() -> Column:
    """Return the flags of ``pattern`` as an array of 0.0 and 1.0."""
    return F.expr(
        f"array({', '.join(f'double({flags.flag_bit_sql(flag)})' for flag in FLAGS)})"
    )


@dataclass(frozen=True, eq=False)
class FlagScaler:
    """Centres each flag on its mean and divides it by its sample standard deviation.

    Attributes:
        people: The number of rows the scaler was fitted on.
        means: The fraction of those rows with each flag set.
        scales: The reciprocal of each standard deviation, or 0 for a constant flag, which then standardises to 0.
    """

    people: int
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def fit(cls, patterns: DataFrame) -> Self:
        """Fit on a pattern table."""
        return cls.from_counts(*patterns.agg(*flag_totals()).first())

    @classmethod
    def from_counts(cls, total: int, flag_counts: Sequence[int]) -> Self:
        """Fit from the total and per-flag counts, which determine each flag's mean and variance."""
        if not total:
            return cls(0, np.zeros(len(FLAGS)), np.zeros(len(FLAGS)))
        scales = [
            (
                (total * (total - 1) / (count * (total - count))) ** 0.5
                if 0 < count < total
                else 0.0
            )
            for count in flag_counts
        ]
        return cls(total, np.array(flag_counts) / total, np.array(scales))

    @property
    def deviations(self) -> np.ndarray:
        """Each flag's sample standard deviation."""
        return np.divide(
            1, self.scales, out=np.zeros(len(FLAGS)), where=self.scales > 0
        )

    def standardise(self, values: np.ndarray | float) -> np.ndarray:
        """Standardise raw flag values or proportions."""
        return np.where(self.scales > 0, (values - self.means) * self.scales, 0.0)

    def features(self) -> Column:
        """Return the standardised flags of ``pattern`` as an array."""
        values = zip(
            FLAGS,
            self.standardise(1).tolist(),
            self.standardise(0).tolist(),
            strict=True,
        )
        elements = [
            f"IF(pattern & {flags.flag_bitmask(flag)} > 0, {if_set!r}D, {if_unset!r}D)"
            for flag, if_set, if_unset in values
        ]
        return F.expr(f"array({', '.join(elements)})")

    def projection(self, axis: np.ndarray) -> Column:
        """Return the dot product of ``axis`` with the standardised flags of ``pattern``."""
        return flags.linear_predictor(axis * self.scales, axis @ self.standardise(0))
