"""Hot key detection and salting for skewed joins between facts and a large dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needscope.functions.chance import SEED
from needscope.operators.listing import window_aggregate
from needscope.runtime import collect_small, get_shuffle_partitions

# Sampling targets in uncompressed bytes: total size of the files opened, and of the rows sampled from them.
_OPENED_BYTES = 256 * 1024**3
_SAMPLE_BYTES = 4 * 1024**2

_MAX_HOT_KEYS = 1000
_MAX_SALTS = 4096


def detect_hot_keys(scan_df: DataFrame, key: str, table_bytes: int) -> list:
    """Return the values of ``key``, possibly null, that would each fill at least half a shuffle partition.

    Frequencies are sampled from a subset of the files, so the sample does not grow with the table.
    A missed key leaves skew, which adaptive query execution can still handle, but never changes results.
    """
    stride = max(1, table_bytes // _OPENED_BYTES)
    sample_df = (
        scan_df.filter(f"pmod(hash(_metadata.file_path), {stride}) = 0")
        .select(key)
        .sample(min(1.0, stride * _SAMPLE_BYTES / max(table_bytes, 1)), SEED)
    )
    max_hot_keys = min(2 * get_shuffle_partitions(scan_df.sparkSession), _MAX_HOT_KEYS)
    counts_df = (
        sample_df.groupBy(key)
        .count()
        .withColumn("probed", window_aggregate(F.sum("count")))
    )
    return [
        row[key]
        for row in collect_small(
            counts_df.filter(f"count > 1 AND count * {max_hot_keys} > probed"),
            max_hot_keys,
        )
    ]


def salted_join(
    df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    how: str,
    hot_keys: Sequence,
    salt_source_col: str,
) -> DataFrame:
    """Run an inner or left join on ``key``, salting ``hot_keys`` to distribute their rows across all tasks.

    The salt is derived from the integer column ``salt_source_col``, and the matching dimension rows are
    replicated once per salt value. All other rows join as they would without salting.
    """
    if not hot_keys:
        return df.join(dimension_df, key, how)
    num_salts = min(16 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    is_hot = F.col(key).isin([value for value in hot_keys if value is not None])
    salt = F.when(
        F.isnull(key) | is_hot, F.pmod(salt_source_col, F.lit(num_salts))
    ).otherwise(0)
    salt_values = F.when(is_hot, F.expr(f"sequence(0, {num_salts - 1})")).otherwise(
        F.expr("array(0)")
    )
    salted_dimension_df = dimension_df.withColumn("salt", F.explode(salt_values)).hint(
        "merge"
    )
    return (
        df.withColumn("salt", salt)
        .join(salted_dimension_df, [key, "salt"], how)
        .drop("salt")
    )
