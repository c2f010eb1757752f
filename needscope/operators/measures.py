"""Poverty measures aggregated by group.

Groups are first reduced to additive *base aggregates* (counts and sums), which can be rolled up, cubed or
merged with a later batch without rescanning the facts. Rates and means are derived last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.functions.arithmetic import round_half_up, percent, safe_divide
from needscope.functions.text import concat_matching_names

# Fact columns required to compute the base aggregates.
MEASURE_INPUT_COLUMNS = ("is_poor", "score")

_BASE_AGGREGATES = {
    "people": "count(*)",
    "poor": "count_if(is_poor = 1)",
    "verdicts": "count(is_poor)",
    "scores": "count(score)",
    "score_total": "sum(score)",
}


def base_aggregates() -> list[Column]:
    """Return the expressions that compute base aggregates from person-level rows."""
    return [
        F.expr(f"{agg_sql} AS {name}") for name, agg_sql in _BASE_AGGREGATES.items()
    ]


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll base aggregates up to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in _BASE_AGGREGATES]


def tally(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Compute base aggregates per group from person-level or pre-aggregated rows. Null keys form a group."""
    return rows.groupBy(*by).agg(*get_aggregates(rows))


def get_aggregates(rows: DataFrame) -> list[Column]:
    """Return the rollup aggregates if ``rows`` is pre-aggregated, otherwise the base aggregates."""
    return rollup_aggregates() if "people" in rows.columns else base_aggregates()


def get_weight_sql(rows: DataFrame) -> str:
    """Return SQL for the row weight: ``people`` if ``rows`` is pre-aggregated, otherwise 1."""
    return "people" if "people" in rows.columns else "1L"


def poverty_rate(digits: int = 2) -> Column:
    """Return the percentage of people who are poor. The denominator includes those with a null ``is_poor``."""
    return percent("poor", "people", digits)


def verdict_rate(digits: int = 2) -> Column:
    """Return the percentage of people who are poor among those with a non-null ``is_poor``."""
    return percent("poor", "verdicts", digits)


def mean_score() -> Column:
    """Return the unrounded mean of the non-null scores."""
    return safe_divide("score_total", "scores")


def avg_score() -> Column:
    """Return the mean of the non-null scores, rounded to two decimals for reporting."""
    return round_half_up(mean_score(), 2)


def build_poverty_cube(rows: DataFrame, dimension_cols: Sequence[str]) -> DataFrame:
    """Compute poverty measures for every subset of ``dimension_cols``; ``sliced_by`` names the grouping set.

    The cube expands each input row once per grouping set, so the input is first aggregated at the finest grain.
    """
    sliced_by = concat_matching_names(
        {name: F.grouping(name) == 0 for name in dimension_cols}
    )
    return (
        tally(rows, *dimension_cols)
        .cube(*dimension_cols)
        .agg(sliced_by.alias("sliced_by"), *rollup_aggregates())
        .select(
            "sliced_by",
            *dimension_cols,
            "people",
            "poor",
            poverty_rate().alias("rate"),
            avg_score().alias("avg_score"),
        )
    )
