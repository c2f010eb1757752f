"""Search, filter, rank and paginate report tables.

Ranking uses an unpartitioned window, so it is intended for tables already aggregated to one row per
location, category or flag. Use ``needscope.operators.ranking`` for person-level rows.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_by_selection(df: DataFrame, selection: Mapping[str, Any]) -> DataFrame:
    """Apply an equality filter for each column in ``selection``, skipping ``None`` values."""
    for name, value in selection.items():
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def filter_by_name(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows whose ``column`` contains ``text``, ignoring case but not accents. Empty text keeps all rows."""
    return df.filter(F.lower(column).contains(text.lower())) if text else df


def row_number_by(*order_by: Column | str) -> Column:
    """Return a unique, 1-based row number ordered by ``order_by``."""
    return F.row_number().over(Window.orderBy(*order_by))


def window_aggregate(aggregate: Column, *partition_by: Column | str) -> Column:
    """Evaluate ``aggregate`` over a window partitioned by ``partition_by``, or over the whole table if omitted."""
    return aggregate.over(Window.partitionBy(*partition_by))


def with_row_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``row_rank``, the row number ordered by ``order_by``."""
    return df.withColumn("row_rank", row_number_by(*order_by))


def top(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with ``row_rank``. Only those rows are ranked in a single task."""
    return with_row_rank(df.orderBy(*order_by).limit(n), *order_by)


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per ``group_col``, with ``row_rank``."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("row_rank", row_number).filter(F.col("row_rank") <= n)


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], page: int, page_size: int
) -> DataFrame:
    """Return one page of rows, with a global ``row_rank``, ``page_no``, ``page_count`` and ``matches``.

    Falls back to the first page if ``page`` is past the end, such as when a filter has shortened the results.
    """
    if page < 1 or page_size < 1:
        raise ValueError(
            f"Pages and their size count from 1, not {page} and {page_size}"
        )
    return (
        with_row_rank(df, *order_by)
        .withColumn("matches", window_aggregate(F.count("*")).cast("int"))
        .withColumn("page_count", F.expr(f"int(ceil(matches / {page_size}))"))
        .withColumn("page_no", F.expr(f"IF(page_count < {page}, 1, {page})"))
        .filter(f"ceil(row_rank / {page_size}) = page_no")
    )
