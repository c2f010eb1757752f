"""Backfill a streaming job from an existing table."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from needscope.runtime import (
    collect_small,
    session_settings,
    get_shuffle_partitions,
    create_small_dataframe,
    new_work_dir,
)
from needscope.schema import TABLE_SCHEMAS
from needscope.sources.files import FileSystemClient
from needscope.sources.store import TableStore
from needscope.sources.tables import TableCatalog
from needscope.streaming.arrivals import BATCH_BYTES, arrivals

BATCHES = 3

_PARTITION_BYTES = 128 * 1024 * 1024
_MAX_NEW_FILES = 2_000_000
_LANDED_FILES_TABLE = "landed_files"
_FILE_IDENTITY_COLUMNS = [
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
]


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    output_dir: str | None = None,
) -> TableStore:
    """Stream all of ``table`` through the job started by ``start_query``, and return the job's store.

    Rerunning with the same ``output_dir`` resumes from the checkpoint and picks up new files.
    """
    output_dir = output_dir or new_work_dir(spark, f"{table}-stream")
    stream = replay_as_stream(spark, data_dir, table, f"{output_dir}/landing")
    # Every state store partition is committed after each micro-batch, and Spark never coalesces small ones.
    target_partitions = (
        TableCatalog(spark, data_dir).plain_bytes(table) // _PARTITION_BYTES
    )
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(target_partitions, spark.sparkContext.defaultParallelism),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        query = start_query(stream, output_dir)
    query.awaitTermination()
    return TableStore(spark, output_dir)


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: str, landing_dir: str
) -> DataFrame:
    """Replay a stored table of any size and layout as a stream of several micro-batches.

    Rows from new or rewritten source files are split, without a shuffle, into ``BATCHES`` partitions in
    ``landing_dir``, and the files are then recorded as landed. If the job stops between these two steps,
    the rows are landed again and the streaming jobs deduplicate them.
    """
    catalog = TableCatalog(spark, data_dir)
    store = TableStore(spark, landing_dir)
    stream_dir = f"{landing_dir}/{table}"
    store.create(_LANDED_FILES_TABLE, "mark bigint")
    # Merged rows have no single source file, so a table with uncompacted upserts is landed in full whenever it changes.
    identity_columns = (
        [F.lit(catalog.paths(table))]
        if catalog.has_changes(table)
        else _FILE_IDENTITY_COLUMNS
    )
    source_df = catalog.read(table).select(
        *TABLE_SCHEMAS[table].names, F.xxhash64(*identity_columns).alias("mark")
    )
    new_hashes_df = (
        source_df.select("mark")
        .distinct()
        .join(store.read(_LANDED_FILES_TABLE), "mark", "left_anti")
    )
    new_hashes = collect_small(new_hashes_df, _MAX_NEW_FILES)

    new_rows_df = source_df.filter(
        F.col("mark").isin([row.mark for row in new_hashes])
    ).drop("mark")
    new_rows_df = new_rows_df.withColumn(
        "slice", F.monotonically_increasing_id() % BATCHES
    )
    new_rows_df.write.partitionBy("slice").parquet(f"{stream_dir}/{uuid.uuid4().hex}")
    if new_hashes:
        store.append(
            _LANDED_FILES_TABLE,
            create_small_dataframe(spark, list(map(tuple, new_hashes)), "mark bigint"),
        )
        store.commit()
    return arrivals(
        spark,
        stream_dir,
        table,
        min(BATCH_BYTES, FileSystemClient(spark).size(stream_dir) // BATCHES + 1),
        nested=True,
    )
