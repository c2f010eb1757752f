"""Spark runtime utilities: shared scratch space, reliable checkpoints, task sizing and bounded collects."""

import json
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_COLLECTED_ROWS = 100_000
MAX_CONCURRENT_ACTIONS = 8

# Approximate number of full-width rows a task holds in memory, and the config key that overrides it.
ROWS_PER_TASK = 250_000
ROWS_PER_TASK_SETTING = "spark.needscope.rowsPerTask"

_SETTINGS_LOCK = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="needscope-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/needscope/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir = get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if shared_dir not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def staged(df: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a large intermediate result to the shared directory as Parquet and read it back.

    Unlike a checkpoint, this allows column and partition pruning downstream.
    """
    staging_dir = new_work_dir(df.sparkSession, prefix)
    df.write.partitionBy(*partition_by).parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, holding a lock so that only one thread does so at a time."""

    def apply_settings(settings: Mapping[str, str | None]) -> None:
        for name, value in settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    with _SETTINGS_LOCK:
        original_values = {name: spark.conf.get(name, None) for name in values}
        try:
            apply_settings(values)
            yield
        finally:
            apply_settings(original_values)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


@contextmanager
def tasks_sized_for(table: DataFrame, *joined: DataFrame) -> Iterator[None]:
    """Temporarily set scan and shuffle partition counts based on the row count of the largest table.

    Use for operations that buffer all of a task's rows, such as ``distinct`` and sort-merge joins. Spark sizes
    tasks by compressed bytes, but a fact row is about 20 times larger in memory. A scan cannot split a row
    group, so pass externally written files through ``read_in_bounded_splits``.
    """
    spark = table.sparkSession
    max_row_count = max(df.count() for df in (table, *joined))
    num_partitions = str(
        max(
            math.ceil(max_row_count / _get_rows_per_task(spark)),
            spark.sparkContext.defaultParallelism,
        )
    )
    partition_settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, partition_settings):
        yield


def limit_rows_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps each output file at the configured rows per task."""
    return session_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(_get_rows_per_task(spark))}
    )


def read_in_bounded_splits(table: DataFrame) -> DataFrame:
    """Return ``table`` with input splits that fit in a task's memory. Use within ``tasks_sized_for``.

    A Parquet row group or gzip file is read by a single task, even if it has millions of rows. A table with an
    oversized split is staged as smaller files in the shared directory; otherwise it is returned unchanged.
    """
    spark = table.sparkSession
    max_partition_rows = (
        table.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        or 0
    )
    if max_partition_rows <= 2 * _get_rows_per_task(spark):
        return table
    with limit_rows_per_file(spark):
        return staged(table, "splits")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few partitions to use them.

    Use before expensive per-row operations. A large input already has enough partitions and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    # A row's position in its split is stable across retries, and avoids the sort a round-robin repartition needs.
    return df.repartition(parallelism, F.monotonically_increasing_id())


def collect_small(df: DataFrame, limit: int = MAX_COLLECTED_ROWS) -> list[Row]:
    """Collect an aggregated result, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit} rows of {', '.join(df.columns)}; write it as a table"
        )
    return rows


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a single typed literal from nested lists and dicts of any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_small_dataframe(
    spark: SparkSession, records: Sequence[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as model metrics. Missing keys become null.

    Passing the records as Arrow embeds them in the plan, so Spark knows their size and needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
