"""Coverage and late-arrival metrics by fieldwork month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from needscope.schema import EXTRACT_TABLE
from needscope.sources.store import TableStore
from needscope.streaming.arrivals import deduplicate_stream
from needscope.streaming.backfill import backfill
from needscope.streaming.sink import start_store_sink

MONTHLY_INTAKE = "monthly_intake"
LATE_AFTER_DAYS = 30

_SCHEMA = "month_start date, changes bigint, unidentified bigint, late bigint, max_delay_seconds bigint"


def track_monthly_intake(
    changes: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start aggregating deduplicated registry changes into the ``monthly_intake`` table.

    Months are never finalized, because the purpose of this table is to report late-arriving changes.
    """
    TableStore(changes.sparkSession, output_dir).create(MONTHLY_INTAKE, _SCHEMA)
    # Subtract the wall-clock timestamps directly so the result is independent of the session time zone.
    delay_expr = "(received_at - updated_at)"
    change_metrics = changes.selectExpr(
        "change_id",
        "trunc(date(updated_at), 'month') AS month_start",
        "bigint(record_id IS NULL) AS unidentified",
        f"IF({delay_expr} > INTERVAL {LATE_AFTER_DAYS} DAYS, 1L, 0L) AS late",
        f"bigint(floor(CAST({delay_expr} AS DECIMAL(19, 6)))) AS max_delay_seconds",
    )
    return start_store_sink(
        deduplicate_stream(change_metrics), output_dir, _merge_batch, interval
    )


def stream_monthly_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill from the raw extract and return monthly counts of total, unidentified and late changes."""
    return backfill(
        spark, data_dir, EXTRACT_TABLE, track_monthly_intake, output_dir
    ).read(MONTHLY_INTAKE)


def _merge_batch(store: TableStore, batch: DataFrame) -> None:
    monthly_metrics = (
        batch.drop("change_id")
        .withColumn("changes", F.lit(1))
        .unionByName(store.read(MONTHLY_INTAKE))
        .groupBy("month_start")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("changes", "unidentified", "late")
            ),
            F.expr("max(max_delay_seconds) AS max_delay_seconds"),
        )
    )
    store.replace(MONTHLY_INTAKE, monthly_metrics.coalesce(1))
