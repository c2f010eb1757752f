"""Exact ranks and quantiles within groups of any size.

A window partitioned by group sorts each group in one task, which fails under skew, when one municipality
or tier holds a large share of the registry. This module splits each group into *blocks*: contiguous ranges
of its sort order. Only block sizes are summed per group; rows are sorted within each block, and a row's
rank is its row number in the block plus the block's offset. Ranks are independent of the block
boundaries, provided block numbers follow the sort order.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needscope.functions.chance import SEED
from needscope.runtime import (
    collect_small,
    typed_literal,
    get_shuffle_partitions,
    staged,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_SAMPLES_PER_BLOCK = 16
_MAX_BLOCKS = 1 << 14
_BLOCKS_PER_LOG_UNIT = 4096


def choose_block_count(df: DataFrame, one_in: int = 1) -> int:
    """Choose enough blocks for the first ``1 / one_in`` to fill every shuffle partition, up to ``_MAX_BLOCKS``."""
    return min(_MAX_BLOCKS, one_in * get_shuffle_partitions(df.sparkSession))


def hash_block(hash_col: str, num_blocks: int) -> Column:
    """Return the block number for rows ordered by the 64-bit ``hash_col``, taken from its most significant bits."""
    return F.shiftright(hash_col, 64 - max(1, (num_blocks - 1).bit_length()))


def estimate_block_boundaries(
    df: DataFrame, sort_cols: Sequence[str], num_blocks: int, min_rows: int
) -> list[dict]:
    """Estimate boundaries that split ``df`` into about ``num_blocks`` equal blocks of at least ``min_rows`` rows.

    Boundaries are values of ``sort_cols``, which must be non-null, taken from a fixed-size sample.
    Sampling only affects how the work is partitioned, never the ranks.
    """
    rows_per_block = max(df.count() / num_blocks, min_rows, _SAMPLES_PER_BLOCK)
    sample_df = (
        df.select(*sort_cols)
        .sample(_SAMPLES_PER_BLOCK / rows_per_block, SEED)
        .distinct()
    )
    sorted_samples = sorted(
        collect_small(sample_df, 4 * _MAX_BLOCKS * _SAMPLES_PER_BLOCK)
    )
    return [
        row.asDict() for row in sorted_samples[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]


def with_range_block(
    df: DataFrame, sort_cols: Sequence[str], num_blocks: int, min_rows: int = 1
) -> DataFrame:
    """Add ``block`` for rows ordered by ``sort_cols``, using binary search over ``estimate_block_boundaries``."""
    boundaries = estimate_block_boundaries(df, sort_cols, num_blocks, min_rows)
    boundary_array = typed_literal(
        boundaries, f"array<{df.select(*sort_cols).schema.simpleString()}>"
    )
    search_df = df.withColumns({"sought": F.struct(*sort_cols), "passed": F.lit(0)})
    for power in reversed(range(len(boundaries).bit_length())):
        stride = 1 << power
        reaches_boundary = F.get(
            boundary_array, F.expr(f"passed | {stride - 1}")
        ) <= F.col("sought")
        search_df = search_df.withColumn(
            "passed",
            F.col("passed").bitwiseOR(F.when(reaches_boundary, stride).otherwise(0)),
        )
    # The optimizer traces a join key through every step, doubling the expression each time. explode() acts as a barrier.
    return search_df.selectExpr(*df.columns, "explode(array(passed)) AS block")


def top_fraction_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], one_in: int
) -> DataFrame:
    """Return the top ``ceil(n / one_in)`` rows of each group of ``n`` rows.

    ``df`` must have a ``block`` column that is non-decreasing in ``order_by``. Adds ``row_rank`` and
    ``group_size``. Blocks that start past the cutoff are pruned before any rows are sorted.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    block_keys = [*group_cols, "block"]
    blocks_df = df.groupBy(*block_keys).agg(F.expr("count(*) AS block_size"))
    offsets_df = staged(
        _with_block_offsets(blocks_df, group_cols).filter(
            f"block_start * {one_in} < group_size"
        ),
        "blocks",
    )
    # With one row per group, this table is small enough to filter the rows before they are shuffled.
    cutoffs_df = staged(
        offsets_df.groupBy(F.struct(*group_cols).alias("group")).agg(
            F.max("block").alias("last")
        ),
        "last-blocks",
    )
    candidates_df = df.join(
        cutoffs_df,
        (F.struct(*group_cols) == F.col("group")) & (F.col("block") <= F.col("last")),
        "left_semi",
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(*order_by)
    )
    return (
        _join_blocks(candidates_df, offsets_df, block_keys)
        .withColumn("row_rank", F.col("block_start") + rank_in_block)
        .filter(f"(row_rank - 1) * {one_in} < group_size")
        .drop("block", "block_start", "block_size")
    )


def compute_exact_quartiles(
    df: DataFrame, group_col: str, labels: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``minimum``, ``q1``, ``median``, ``q3``, ``maximum`` and ``mean`` for each group in ``labels``.

    Quartiles are linearly interpolated at position ``(n - 1) * p`` of the sorted non-null values.
    Equal values are counted before the shuffle. Candidates are narrowed in two stages: first to log-scale
    blocks of equal width, which bounds the block count for any finite values, then to equal-width
    sub-blocks of each block's actual value range, however narrow. Only those sub-blocks are sorted.
    """
    histogram_df = (
        df.filter(f"{group_col} IS NOT NULL AND {value_col} IS NOT NULL")
        .filter(F.col(group_col).isin(*labels))
        .groupBy(group_col, F.expr(f"double({value_col}) AS value"))
        .agg(F.expr("count(*) AS weight"))
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(group_col, "block", "part").orderBy("value")
    )
    return (
        find_quartile_candidates(histogram_df, group_col)
        .withColumn("up_to_here", F.col("block_start") + cumulative_weight)
        .groupBy(group_col)
        .agg(
            F.expr("min(minimum) AS minimum"),
            *(_quantile(share).alias(name) for name, share in QUARTILES.items()),
            F.expr("max(maximum) AS maximum"),
            F.expr("max(total) / max(group_size) AS mean"),
        )
    )


def find_quartile_candidates(histogram_df: DataFrame, group_col: str) -> DataFrame:
    """Return the ``value`` and ``weight`` rows of each ``block`` and sub-block (``part``) containing a quartile.

    Assumes a low-cardinality ``group_col``. ``block_start`` is the cumulative weight before the sub-block.
    Each row also includes its group's ``group_size``, ``minimum``, ``maximum`` and ``total``.
    """
    block_keys = [group_col, "block"]
    group_window = Window.partitionBy(group_col)
    values_df = histogram_df.withColumn(
        "block",
        F.expr(f"floor(signum(value) * log1p(abs(value)) * {_BLOCKS_PER_LOG_UNIT})"),
    )
    blocks_df = values_df.groupBy(*block_keys).agg(
        F.expr("sum(weight) AS block_size"),
        F.expr("min(value) AS lowest"),
        F.expr("max(value) AS highest"),
        F.expr("sum(value * weight) AS total"),
    )
    blocks_df = _with_block_offsets(blocks_df, [group_col]).withColumns(
        {
            "minimum": F.min("lowest").over(group_window),
            "maximum": F.max("highest").over(group_window),
            "total": F.sum("total").over(group_window),
        }
    )
    sub_block = F.expr(
        f"coalesce(floor(try_divide(value - lowest, highest - lowest) * {_MAX_BLOCKS}), 0)"
    )
    candidates_df = _join_blocks(
        values_df, _filter_quartile_blocks(blocks_df), block_keys
    ).withColumn("part", sub_block)

    sub_blocks_df = candidates_df.groupBy(
        *block_keys, "part", "block_start", "group_size"
    ).agg(F.expr("sum(weight) AS block_size"))
    sub_block_offset = F.sum("block_size").over(
        Window.partitionBy(*block_keys).orderBy("part")
    ) - F.col("block_size")
    sub_blocks_df = sub_blocks_df.withColumn(
        "block_start", F.col("block_start") + sub_block_offset
    )
    return _join_blocks(
        candidates_df.drop("block_start", "group_size"),
        _filter_quartile_blocks(sub_blocks_df),
        [*block_keys, "part"],
    )


def with_fences(quartiles_df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Add Tukey's ``low_fence`` and ``high_fence``, ``iqr_multiplier`` interquartile ranges beyond Q1 and Q3."""
    margin = F.expr("q3 - q1") * iqr_multiplier
    return quartiles_df.withColumns(
        {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
    )


def _quantile_position_sql(share: float) -> str:
    return f"(group_size - 1) * {share}D"


def _filter_quartile_blocks(blocks_df: DataFrame) -> DataFrame:
    """Broadcast the blocks needed for quartiles: at most six per group, as each quartile lies between two values."""
    contains_quartile = " OR ".join(
        f"ceil({position_sql}) >= block_start AND floor({position_sql}) < block_start + block_size"
        for position_sql in map(_quantile_position_sql, QUARTILES.values())
    )
    return F.broadcast(blocks_df.filter(contains_quartile).drop("block_size"))


def _quantile(share: float) -> Column:
    position_sql = _quantile_position_sql(share)
    lower_sql = f"min(IF(up_to_here > floor({position_sql}), value, NULL))"
    upper_sql = f"min(IF(up_to_here > ceil({position_sql}), value, NULL))"
    return F.expr(
        f"{lower_sql} + ({upper_sql} - {lower_sql}) * max({position_sql} - floor({position_sql}))"
    )


def _with_block_offsets(blocks_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``block_size`` to add ``block_start`` (the row count of preceding blocks) and ``group_size``."""
    group_window = Window.partitionBy(*group_cols)
    size_sum = F.sum("block_size")
    return blocks_df.withColumns(
        {
            "block_start": size_sum.over(group_window.orderBy("block"))
            - F.col("block_size"),
            "group_size": size_sum.over(group_window),
        }
    )


def _join_blocks(
    df: DataFrame, blocks_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join on group and block to spread skewed groups across tasks. Null-safe equality preserves null groups."""
    key_aliases = {key: f"block_{key}" for key in join_keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(blocks_df.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )
