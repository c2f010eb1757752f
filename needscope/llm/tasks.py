"""Helpers for processing partitions in Python as streams of size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Rows = Iterable[tuple]
Groups = Iterable[tuple[tuple, list[tuple]]]

_BATCH_BYTES = 4 * 1024 * 1024
_ROW_BATCH_SIZE = 256


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(df["*"])


def iter_arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                )
            )


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], target_weight: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total weight reaches or exceeds ``target_weight``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``transform``, which must yield tuples matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(
            transform(iter_arrow_rows(batches)), _estimate_row_bytes, _BATCH_BYTES
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema, strict=True)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], transform: Callable[[Groups], Rows], schema: str
) -> DataFrame:
    """Stream ``(key, rows)`` groups through ``transform``. The rows contain only the non-key columns.

    Many groups share a batch, so small groups are much cheaper than with ``applyInArrow``. One group at a time
    is held in memory, and the caller must bound its size.
    """
    num_keys = len(keys)
    value_columns = [name for name in df.columns if name not in keys]

    def transform_groups(rows: Rows) -> Rows:
        groups = groupby(rows, lambda row: row[:num_keys])
        return transform(
            (key, [row[num_keys:] for row in group]) for key, group in groups
        )

    return map_rows(
        df.select(*keys, *value_columns).repartition(*keys).sortWithinPartitions(*keys),
        transform_groups,
        schema,
    )


def _estimate_row_bytes(row: tuple) -> int:
    return sum(32 + len(value) if hasattr(value, "__len__") else 32 for value in row)
