"""Maintain the latest version of each record from a stream with late, duplicate and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from needscope.operators import cleaning
from needscope.schema import EXTRACT_TABLE
from needscope.sources.store import TableStore, UpsertSpec
from needscope.streaming.arrivals import deduplicate_stream
from needscope.streaming.backfill import backfill
from needscope.streaming.sink import start_store_sink

LATEST_RECORDS = "latest_records"

_VERSION_COLUMNS = ("change_id", "updated_at", "municipality_code", "subtier")
_SCHEMA = (
    "record_id bigint, change_id bigint, updated_at timestamp_ntz, municipality_code string, subtier string, "
    "versions bigint, first_received_at timestamp_ntz"
)
_UPSERT_SPEC = UpsertSpec(
    "record_id",
    cleaning.VERSION_ORDER,
    {"versions": "sum(versions)", "first_received_at": "min(first_received_at)"},
)


def track_latest_records(
    changes: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start upserting a stream of registry changes into the ``latest_records`` table."""
    TableStore(changes.sparkSession, output_dir).create(LATEST_RECORDS, _SCHEMA)
    versions = changes.filter("record_id IS NOT NULL").select(
        "record_id", *_VERSION_COLUMNS, "received_at"
    )
    return start_store_sink(
        deduplicate_stream(versions), output_dir, _upsert_batch, interval
    )


def stream_latest_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill from the raw extract and return the latest version of each record."""
    return backfill(
        spark, data_dir, EXTRACT_TABLE, track_latest_records, output_dir
    ).read(LATEST_RECORDS)


def _upsert_batch(store: TableStore, batch: DataFrame) -> None:
    updates = batch.selectExpr(
        "record_id",
        *_VERSION_COLUMNS,
        "1L AS versions",
        "received_at AS first_received_at"
    )
    store.merge(LATEST_RECORDS, updates, _UPSERT_SPEC)
