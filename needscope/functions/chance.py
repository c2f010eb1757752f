"""Deterministic hash-based sampling and train/test splits.

Random values come from hashing a record's key with a seed, not from a stateful generator. They are stable
across runs, row orders, partitionings and task retries, and identical for duplicates of a record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from needscope.functions.arithmetic import as_column

# The seed used for all published metrics, and the fraction of the data held out to test models.
SEED = 42
TEST_FRACTION = 0.2

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_HASH_BUCKETS = 1_000_000


def draw(key: Column | str, seed: int, purpose: str) -> Column:
    """Hash ``key`` to a uniform 64-bit integer. ``purpose`` salts the hash so different uses are independent."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), as_column(key))


def is_held_out(
    key: Column | str = "record_id", share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return whether ``key`` is in the test set. Each key is selected with probability ``share``."""
    if not 0 <= share <= 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {share}")
    return (
        F.pmod(draw(key, seed, purpose="split"), F.lit(_HASH_BUCKETS))
        < share * _HASH_BUCKETS
    )


def held_out_copies(
    copies: Column,
    key: str = "record_id",
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Return how many of a record's ``copies`` are in the test set, for metrics that count duplicates.

    The result is ``copies * share``, rounded up or down based on the key's hash. Each row is therefore held out
    with probability ``share`` even if one record makes up a third of the rows, and a record without duplicates
    gets the same split as in ``is_held_out``.
    """
    hash_bucket = F.pmod(draw(key, seed, purpose="split"), F.lit(_HASH_BUCKETS))
    return F.ceil((copies * round(share * _HASH_BUCKETS) - hash_bucket) / _HASH_BUCKETS)


def split_name(is_test: Column, label_col: str | None = None) -> Column:
    """Return 'test' or 'train', or 'unlabelled' for rows where ``label_col`` is null."""
    split = F.when(is_test, TEST).otherwise(TRAIN)
    return (
        split
        if label_col is None
        else F.when(F.isnull(label_col), UNLABELLED).otherwise(split)
    )
