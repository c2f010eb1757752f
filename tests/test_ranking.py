"""Tests that block-based ranks and quartiles match the results of a full sort."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from needscope.operators import ranking
from needscope.runtime import create_small_dataframe
from tests.support import to_sorted_rows


@pytest.mark.parametrize(("blocks", "one_in"), [(1, 10), (7, 3), (64, 1)])
def test_top_fraction_per_group_matches_full_sort(spark, blocks, one_in):
    rng = random.Random(blocks)
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), rng.choice([0.5, 0.5, rng.random()]), key)
        for key in range(2000)
    ]
    rows.append((3, 9.0, -1))
    df = create_small_dataframe(spark, rows, "place int, need double, key int")
    sort_cols = ["need", "key"]
    blocked_df = ranking.with_range_block(df, sort_cols, blocks)

    expected = set()
    for place in (None, 1, 2, 3):
        group_rows = sorted(
            (row for row in rows if row[0] == place), key=lambda row: row[1:]
        )
        top_rows = group_rows[: -(-len(group_rows) // one_in)]
        expected |= {
            (*row, rank, len(group_rows)) for rank, row in enumerate(top_rows, 1)
        }
    actual = to_sorted_rows(
        ranking.top_fraction_per_group(blocked_df, ["place"], sort_cols, one_in).select(
            *df.columns, "row_rank", "group_size"
        )
    )
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_range_blocks_are_balanced_when_all_scores_tie(spark):
    df = spark.range(40_000).selectExpr("3.0D AS need", "id * id AS key")
    block_sizes = dict(
        ranking.with_range_block(df, ["need", "key"], 40)
        .groupBy("block")
        .count()
        .collect()
    )
    assert len(block_sizes) > 30
    assert max(block_sizes.values()) < 2500


def test_ranking_handles_large_block_count(spark):
    df = spark.range(150_000).selectExpr("id % 2 AS place", "-id AS key")
    blocked_df = ranking.with_range_block(
        df, ["key"], ranking.choose_block_count(df, one_in=10**6)
    )
    top_df = ranking.top_fraction_per_group(blocked_df, ["place"], ["key"], 75_000)
    assert to_sorted_rows(top_df) == [
        (0, -149_998, 75_000, 1),
        (1, -149_999, 75_000, 1),
    ]


def test_hash_blocks_preserve_hash_order(spark):
    hashes_df = spark.range(5000).selectExpr("xxhash64(id) AS draw")
    blocks = [
        block
        for _, block in to_sorted_rows(
            hashes_df.select("draw", ranking.hash_block("draw", 16))
        )
    ]
    assert blocks == sorted(blocks)
    assert len(set(blocks)) == 16


def test_quartile_candidates_are_pruned_for_narrow_value_range(spark):
    histogram = spark.range(200_001).selectExpr(
        "'a' AS label", "3 + id * 1e-13 AS value", "1L AS weight"
    )
    assert ranking.find_quartile_candidates(histogram, "label").count() < 100
    [actual] = (
        ranking.compute_exact_quartiles(histogram, "label", ["a"], "value")
        .select(*ranking.QUARTILES)
        .collect()
    )
    assert list(actual) == [3 + index * 1e-13 for index in (50_000, 100_000, 150_000)]


VALUES = st.one_of(
    st.floats(-1e12, 1e12), st.floats(3, 3.0001), st.integers(0, 3).map(float)
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(VALUES, min_size=1, max_size=40), min_size=12, max_size=12))
def test_exact_quartiles_match_numpy(spark, samples):
    rows = [
        (str(label), value)
        for label, values in enumerate(samples)
        for value in [*values, None]
    ]
    df = create_small_dataframe(
        spark, [*rows, ("unlisted", 1.0), (None, 1.0)], "label string, score double"
    )
    actual = ranking.compute_exact_quartiles(
        df, "label", [str(label) for label in range(13)], "score"
    ).collect()
    assert len(actual) == len(samples)
    for label, *quantiles, mean in actual:
        values = samples[int(label)]
        tolerance = 1e-14 * max(map(abs, values))
        assert quantiles == pytest.approx(
            np.percentile(values, [0, 25, 50, 75, 100]), abs=tolerance
        )
        assert mean == pytest.approx(np.mean(values), abs=tolerance)
