"""Deprivation flag statistics: prevalence, pairwise correlation and frequent itemsets.

Each operator aggregates the facts before exploding flags into rows, to avoid multiplying fact-scale
data. ``unpivot_flags`` is the exception, because its output is the long-format table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.arithmetic import round_half_up, percent, safe_divide
from needscope.operators.listing import window_aggregate
from needscope.operators.measures import get_weight_sql
from needscope.runtime import typed_literal
from needscope.schema import FLAGS

_FLAGS_PER_PASS = 5


def build_flag_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table with the ``flag_no`` and ``indicator_code`` of each flag."""
    values = ", ".join(
        f"({flag_no}, '{flag}')" for flag_no, flag in enumerate(FLAGS, 1)
    )
    return spark.sql(f"VALUES {values} AS flags(flag_no, indicator_code)")


def flag_counts_agg(weighted: bool = False) -> Column:
    """Return the ``flags`` aggregate: each flag's number, code, and ``affected`` and ``known`` (non-null) counts.

    Each row counts as one person, or as its ``people`` value if ``weighted`` is true.
    """
    affected_sql, known_sql = (
        ("sum({} * people)", "sum(nvl2({}, people, 0L))")
        if weighted
        else ("sum({})", "count({})")
    )
    flag_structs = [
        f"struct({flag_no} AS flag_no, '{flag}' AS indicator_code, "
        f"coalesce({affected_sql.format(flag)}, 0L) AS affected, coalesce({known_sql.format(flag)}, 0L) AS known)"
        for flag_no, flag in enumerate(FLAGS, 1)
    ]
    return F.expr(f"array({', '.join(flag_structs)}) AS flags")


def most_common_flag() -> Column:
    """Return the ``flags`` element with the highest ``affected`` count, breaking ties by lowest flag number."""
    return F.expr(
        "element_at(flags, int(array_position(flags.affected, array_max(flags.affected))))"
    )


def count_flags(df: DataFrame, *by: str) -> DataFrame:
    """Compute ``flag_counts_agg`` as one row per group and flag. Ungrouped output always has fifteen rows."""
    return (
        df.groupBy(*by)
        .agg(flag_counts_agg("people" in df.columns))
        .select(*by, F.inline("flags"))
    )


def compute_prevalence(
    df: DataFrame, pivot_col: str, pivot_values: dict[str, str]
) -> DataFrame:
    """Compute each flag's overall ``affected`` and ``pct``, and its percentage for given values of ``pivot_col``.

    ``pivot_values`` maps output column names to those values. Percentages exclude rows where the flag is null.
    """

    def percent_for_value(value: str) -> Column:
        is_match = F.col(pivot_col) == value
        return percent(
            F.sum(F.when(is_match, F.col("affected"))),
            F.sum(F.when(is_match, F.col("known"))),
            1,
        )

    return (
        count_flags(df, pivot_col)
        .unionByName(build_flag_lookup(df.sparkSession), allowMissingColumns=True)
        .groupBy("flag_no", "indicator_code")
        .agg(
            percent("sum(affected)", "sum(known)", 1).alias("pct"),
            *(
                percent_for_value(value).alias(name)
                for name, value in pivot_values.items()
            ),
            F.expr("coalesce(sum(affected), 0) AS affected"),
        )
    )


def with_indicator_labels(df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Left join the catalog's label and domain on ``indicator_code``. Unmatched codes get nulls."""
    return df.join(catalog_df, "indicator_code", "left")


def unpivot_flags(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the flags into rows of ``id_cols``, ``indicator_code`` and ``deprived``, dropping null flags."""
    return df.unpivot(list(id_cols), list(FLAGS), "indicator_code", "deprived").filter(
        "deprived IS NOT NULL"
    )


def count_patterns(df: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``people`` per group and flag bitmask (``pattern``)."""
    return df.groupBy(*by, flags.pattern()).agg(
        F.expr(f"sum({get_weight_sql(df)}) AS people")
    )


def count_flag_pairs(
    patterns_df: DataFrame, pairs: Sequence[tuple[str, str]], *by: str
) -> DataFrame:
    """Count co-occurrences per group and flag pair from the output of ``count_patterns``.

    Returns ``known_rows``, ``with_a``, ``with_b`` and ``with_both``, counting only people for whom both
    flags are non-null. Ungrouped output has a row for every pair, even if the input is empty.
    """
    if not by:
        zero_count_df = patterns_df.sparkSession.sql(
            "SELECT 0 AS pattern, 0L AS people"
        )
        patterns_df = patterns_df.select("pattern", "people").unionByName(zero_count_df)
    masks = typed_literal(
        [
            {
                "indicator_a": a,
                "indicator_b": b,
                "a": flags.flag_bitmask(a),
                "b": flags.flag_bitmask(b),
            }
            for a, b in pairs
        ],
        "array<struct<indicator_a: string, indicator_b: string, a: int, b: int>>",
    )
    known_sql = f"IF(pattern & shiftleft(a | b, {len(FLAGS)}) = 0, people, 0L)"
    return (
        patterns_df.select("*", F.inline(masks))
        .groupBy(*by, "indicator_a", "indicator_b")
        .agg(
            F.expr(f"sum({known_sql}) AS known_rows"),
            F.expr(f"sum(IF(pattern & a = a, {known_sql}, 0L)) AS with_a"),
            F.expr(f"sum(IF(pattern & b = b, {known_sql}, 0L)) AS with_b"),
            F.expr("sum(IF(pattern & (a | b) = (a | b), people, 0L)) AS with_both"),
        )
    )


def correlation(digits: int = 3) -> Column:
    """Return the Pearson correlation from ``count_flag_pairs`` output, or null if either flag is constant."""
    numerator = "double(known_rows) * with_both - double(with_a) * with_b"
    denominator = "sqrt(double(with_a) * (known_rows - with_a) * (double(with_b) * (known_rows - with_b)))"
    return round_half_up(safe_divide(numerator, denominator), digits)


def find_frequent_itemsets(df: DataFrame, one_in: int) -> DataFrame:
    """Find all flag itemsets with support of at least ``1 / one_in`` among rows with no null flags.

    Returns each itemset as ``pattern``, with ``people``, ``poor``, ``support`` and ``lift``. There is no
    candidate generation and the facts are scanned once: an itemset's count is the sum over its superset
    patterns, accumulated a few flags per pass. No pass outputs more rows than there are possible patterns.
    """
    counts_df = (
        df.filter(flags.all_flags_not_null())
        .groupBy(flags.pattern())
        .agg(F.expr("count(*) AS people"), F.expr("count_if(is_poor = 1) AS poor"))
    )
    for shift in range(0, len(FLAGS), _FLAGS_PER_PASS):
        step = 1 << shift
        omitted_masks_sql = f"explode(sequence(0, {((1 << _FLAGS_PER_PASS) - 1) * step}, {step})) AS omitted"
        counts_df = (
            counts_df.selectExpr("*", omitted_masks_sql)
            .filter("pattern & omitted = omitted")
            .groupBy(F.expr("pattern - omitted AS pattern"))
            .agg(F.expr("sum(people) AS people"), F.expr("sum(poor) AS poor"))
        )

    # The empty itemset holds the total count, and every singleton of a frequent itemset is also frequent.
    frequent_df = (
        counts_df.withColumn("everyone", window_aggregate(F.max("people")))
        .filter(f"people * {one_in} >= everyone AND pattern > 0")
        .withColumn("support", safe_divide("people", "everyone"))
    )
    singletons = window_aggregate(
        F.expr(
            "collect_list(IF(bit_count(pattern) = 1, struct(pattern, support), NULL))"
        )
    )
    expected_support_sql = """aggregate(sort_array(singles), 1D,
        (product, one) -> IF(pattern & one.pattern > 0, product * one.support, product))"""
    return frequent_df.withColumn("singles", singletons).select(
        "pattern",
        "people",
        "poor",
        "support",
        safe_divide("support", expected_support_sql).alias("lift"),
    )
