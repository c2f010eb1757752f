"""Serialize an aggregated table as a compact JSON payload for a chart library.

``aggregate_entries`` collects the table into one sorted array; the other functions build expressions over it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.functions.arithmetic import as_column
from needscope.runtime import MAX_COLLECTED_ROWS


def aggregate_entries(
    df: DataFrame, order_by: Sequence[Column | str], limit: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Aggregate ``df`` into one row with an ``entries`` array, sorted by ``order_by`` ascending, nulls first.

    More than ``limit`` rows is too many to chart, so the query fails instead of truncating the data.
    """
    sort_keys = [
        as_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct(*df.columns).alias("entry")))
    )
    limit_error_sql = f"raise_error('A chart payload holds at most {limit} rows')"
    return (
        df.limit(limit + 1)
        .agg(sorted_entries["entry"].alias("entries"))
        .selectExpr(
            f"IF(size(entries) > {limit}, {limit_error_sql}, entries) AS entries"
        )
    )


def records_json() -> Column:
    """Serialize ``entries`` as a JSON array with one object per row."""
    return _to_json_with_nulls(F.col("entries"))


def lists_json(columns: Sequence[str]) -> Column:
    """Serialize ``entries`` as a JSON object with one array per column."""
    return _to_json_with_nulls(
        F.struct(*(F.col(f"entries.{name}").alias(name) for name in columns))
    )


def matrix_json(
    row_field: str,
    column_field: str,
    value_field: str,
    keys: tuple[str, str],
    sparse: bool = False,
) -> Column:
    """Serialize ``entries`` as a JSON matrix: row and column labels under ``keys``, one array per row in ``values``.

    Labels preserve entry order. For a ``sparse`` table of counts, missing cells are filled with 0 and
    the column labels are sorted, since no single row is guaranteed to contain every column.
    """
    row_labels = F.array_distinct(f"entries.{row_field}")
    column_labels = F.array_distinct(f"entries.{column_field}")
    if sparse:
        column_labels = F.sort_array(column_labels)

    def build_row(row_label: Column) -> Column:
        row_entries = F.filter(
            "entries", lambda entry: entry[row_field].eqNullSafe(row_label)
        )

        def get_cell(column_label: Column) -> Column:
            matches = F.filter(
                row_entries, lambda entry: entry[column_field].eqNullSafe(column_label)
            )
            return F.coalesce(
                F.get(matches, 0)[value_field], F.lit(0 if sparse else None)
            )

        return F.transform(column_labels, get_cell)

    values = F.transform(row_labels, build_row)
    return _to_json_with_nulls(
        F.struct(
            row_labels.alias(keys[0]),
            column_labels.alias(keys[1]),
            values.alias("values"),
        )
    )


def _to_json_with_nulls(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})
