"""Pack document pieces into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently. Each pool has the
same length distribution as the full corpus. When most pieces are short, partitioning costs about one extra
sequence per pool. When half are longer than half a sequence, the overhead grows to about the square root of the
pool size.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from needscope.llm.scratch import materialize
from needscope.llm.tasks import Groups, Rows, map_groups, row_struct

POOL_SIZE = 100_000


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Pack (``doc_id``, ``piece``, ``length``) rows into sequences of at most ``capacity`` tokens.

    Adds or replaces ``sequence_id`` and ``offset``. Sequence ids are not consecutive; within a sequence, pieces
    are contiguous from offset 0. All other columns pass through, and the packing step itself shuffles only
    lengths. Every row is packed, including duplicates and rows with a null id. Ties are broken by a hash of the
    ids. A null length is treated as 0, and a length that is negative or exceeds ``capacity`` raises an error.
    Empty input returns no rows.
    """
    payload = pieces.drop("sequence_id", "offset")
    indexed = payload.select(
        F.monotonically_increasing_id().alias("row"), row_struct(payload).alias("item")
    )
    indexed = materialize(indexed, "pieces")
    pools = indexed.count() // pool_size + 1

    # Duplicates of a piece get different hashes so that they do not cluster in one sequence. They are numbered
    # within their input partition, so that no single task has to process all of them.
    duplicate_window = Window.partitionBy(
        "doc_id", "piece", F.shiftright("row", 33)
    ).orderBy("row")
    lengths = indexed.select(
        "row",
        "item.doc_id",
        "item.piece",
        F.coalesce("item.length", F.lit(0)).alias("length"),
    )
    hashed = lengths.select(
        F.xxhash64("doc_id", "piece", F.row_number().over(duplicate_window)).alias(
            "lot"
        ),
        "length",
        "row",
    )
    pooled = hashed.withColumn("pool", F.pmod("lot", F.lit(pools)))
    pack_fn = partial(_pack_pools, capacity=capacity, pools=pools)
    assignments = map_groups(
        pooled, ["pool"], pack_fn, "row long, sequence_id long, offset long"
    )
    return indexed.join(assignments, "row").select("item.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, document ids and start offsets."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Fill bins one at a time and yield each as a list of indices into ``lengths``.

    The longest item that fits is added until none fits. The bin's smallest item is then swapped for the two
    unpacked items that best fill the available space, repeating as long as this makes the bin fuller.
    """
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have from 0 to {capacity} tokens")
    unpacked = _ItemsByLength(lengths, capacity)
    while unpacked.lengths:
        items, free_space = [], capacity
        while (length := unpacked.longest_within(free_space)) is not None:
            items.append(unpacked.take(length))
            free_space -= length
        while free_space and (
            pair := unpacked.best_pair(
                lengths[items[-1]], lengths[items[-1]] + free_space
            )
        ):
            smallest = items.pop()
            items += map(unpacked.take, pair)
            unpacked.put(smallest, lengths[smallest])
            free_space -= sum(pair) - lengths[smallest]
        yield items


class _ItemsByLength:
    """Unpacked items, indexed by length."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int32)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)
        self._counts[length] += 1

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def longest_within(self, max_length: int) -> int | None:
        idx = bisect_right(self.lengths, max_length)
        return self.lengths[idx - 1] if idx else None

    def best_pair(self, lower_bound: int, upper_bound: int) -> tuple[int, int] | None:
        """Return the two lengths, longer first, with the largest sum in ``(lower_bound, upper_bound]``, or None.

        Ties go to the most balanced pair, which saves short items for later gaps.
        """
        available = np.flatnonzero(self._counts[: upper_bound + 1])
        shorter = available[available * 2 <= upper_bound][::-1]
        longer = available[
            np.searchsorted(available, upper_bound - shorter, "right") - 1
        ]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), longer + shorter, 0
        )
        if not len(sums) or sums[best_idx := sums.argmax()] <= lower_bound:
            return None
        return int(longer[best_idx]), int(shorter[best_idx])


def _pack_pools(groups: Groups, capacity: int, pools: int) -> Rows:
    for (pool,), rows in groups:
        _, lengths, row_ids = zip(*sorted(rows))
        for bin_idx, items in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for item in items:
                yield row_ids[item], bin_idx * pools + pool, offset
                offset += lengths[item]
