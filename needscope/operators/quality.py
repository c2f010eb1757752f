"""Data quality checks. Each returns ``column_name``, ``check_name``, ``violations`` and ``table_rows``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_rows(
    df: DataFrame,
    required_cols: Sequence[str] = (),
    ranges: Mapping[str, tuple[float, float]] | None = None,
    parent_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count violations of the 'null', 'range' and 'orphan' checks in a single scan.

    ``ranges`` maps columns to inclusive bounds, and ``parent_tables`` maps foreign keys to the tables
    they reference. A null value can only violate the 'null' check.
    """
    violation_exprs = {
        (name, "null"): f"count(*) - count({name})" for name in required_cols
    }
    for name, (low, high) in (ranges or {}).items():
        violation_exprs[name, "range"] = f"count_if({name} < {low} OR {name} > {high})"
    for key, parent_df in (parent_tables or {}).items():
        df = df.join(
            parent_df.selectExpr(key, f"true AS {key}_found").distinct(), key, "left"
        )
        violation_exprs[key, "orphan"] = f"count({key}) - count({key}_found)"
    return _count_violations(df, violation_exprs, "count(*)")


def check_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Count duplicate rows by non-null ``key``, excluding the first occurrence of each value."""
    return _count_violations(
        df, {(key, "duplicate"): f"count({key}) - count(DISTINCT {key})"}, "count(*)"
    )


def check_orphans(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Run the 'orphan' (referential integrity) check against a parent table that scales with ``df``.

    Only partially aggregated key counts are shuffled, so a hot key costs one row per task.
    """
    combined_df = df.selectExpr(key, "1L AS uses", "false AS found").unionByName(
        parent_df.selectExpr(key, "0L AS uses", "true AS found")
    )
    key_counts_df = combined_df.groupBy(key).agg(
        F.expr("sum(uses) AS uses"), F.expr("bool_or(found) AS found")
    )
    orphan_count_sql = (
        f"coalesce(sum(uses) FILTER (WHERE {key} IS NOT NULL AND NOT found), 0)"
    )
    return _count_violations(
        key_counts_df, {(key, "orphan"): orphan_count_sql}, "coalesce(sum(uses), 0)"
    )


def _count_violations(
    df: DataFrame, violation_exprs: Mapping[tuple[str, str], str], row_count_sql: str
) -> DataFrame:
    results_sql = ", ".join(
        f"struct('{column}' AS column_name, '{check}' AS check_name, {count_sql} AS violations)"
        for (column, check), count_sql in violation_exprs.items()
    )
    results_df = df.agg(
        F.expr(f"array({results_sql}) AS findings"),
        F.expr(f"{row_count_sql} AS table_rows"),
    )
    return results_df.selectExpr("inline(findings)", "table_rows")
