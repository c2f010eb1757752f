"""Semi-join rows against a large dimension without shuffling them.

Surrogate keys are generated from sequences, so even a very large key set usually fits in a range or bitmap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate size limit of a broadcast bitmap, in 64-bit words: enough for 128 million consecutive keys.
BITMAP_WORDS = 2_000_000


def filter_by_dimension_keys(
    df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame | None:
    """Keep exactly the rows whose integer ``key`` exists in ``dimension_df``, whose keys must be unique.

    Uses a range filter for contiguous keys and a broadcast bitmap otherwise. Returns ``None`` if the
    bitmap would be too large, so the caller can fall back to a join.
    """
    word_sql = f"shiftright({key}, 6)"
    bit_sql = f"shiftleft(1L, int({key} & 63))"
    min_key, max_key, key_count = dimension_df.selectExpr(
        f"min({key})", f"max({key})", f"count({key})"
    ).first()
    key_span = max_key - min_key + 1 if key_count else 0
    if key_count == key_span:
        return df.filter(F.col(key).between(min_key, max_key))
    # An approximate count is enough to choose a strategy and avoids holding the distinct words in memory.
    if (
        key_span // 64 >= BITMAP_WORDS
        and dimension_df.selectExpr(f"approx_count_distinct({word_sql})").first()[0]
        > BITMAP_WORDS
    ):
        return None
    bitmap_df = dimension_df.groupBy(F.expr(f"{word_sql} AS word")).agg(
        F.expr(f"bit_or({bit_sql}) AS bits")
    )
    return df.join(
        F.broadcast(bitmap_df), F.expr(f"{word_sql} = word AND bits & {bit_sql} <> 0")
    ).drop("word", "bits")
