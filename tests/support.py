"""Test helpers for comparing results, running SQL definitions and simulating job crashes."""

import itertools
import math
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from needscope.definitions import prepend_shared_views
from needscope.schema import FACT_TABLE, FLAGS, TABLE_SCHEMAS
from needscope.sources.store import TableStore


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(prepend_shared_views(statement)).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    if isinstance(result, DataFrame):
        rows = map(tuple, result.collect())
    else:
        rows = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error in doubles."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_match(*pair), (
                    name,
                    actual.slice(index, 1).to_pylist(),
                    expected.slice(index, 1).to_pylist(),
                )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def load_complete_facts(data_dir: str) -> pd.DataFrame:
    """Load the fact rows that have no null flags, keeping duplicates."""
    return (
        pd.read_parquet(f"{data_dir}/{FACT_TABLE}.parquet")
        .dropna(subset=list(FLAGS))
        .reset_index(drop=True)
    )


def standardised(facts: pd.DataFrame) -> np.ndarray:
    """Return z-scores of the flag columns, one row per fact, using the sample standard deviation."""
    flags = facts[list(FLAGS)].astype(float)
    return ((flags - flags.mean()) / flags.std()).fillna(0).to_numpy()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (row) to each centroid (column)."""
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in np.asarray(centroids)],
        axis=1,
    )


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_at_commit(number: int, committed: bool = False, marker: str | None = None):
    """Simulate a crash just before ``TableStore`` commit ``number`` (1-based), or just after it if ``committed``.

    If ``marker`` is set, only commits that record that progress key are counted.
    """
    original_commit = TableStore.commit
    commit_counter = itertools.count(1)

    def commit_or_crash(store: TableStore, **progress) -> None:
        should_crash = (marker is None or marker in progress) and next(
            commit_counter
        ) == number
        if committed or not should_crash:
            original_commit(store, **progress)
        if should_crash:
            raise SimulatedCrash

    with patch.object(TableStore, "commit", commit_or_crash):
        yield
