"""Apply each micro-batch of a stream to a table store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from needscope.runtime import session_settings
from needscope.sources.store import TableStore

# State grows with the registry, so keep it on disk in RocksDB rather than on the heap, unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_store_sink(
    stream: DataFrame,
    store_dir: str,
    update: Callable[[TableStore, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``update`` with the store in ``store_dir`` and each micro-batch, then commits.

    The batch ID is committed with the tables, making writes idempotent. If the query stops between that
    commit and Spark's own, the batch is replayed on restart without modifying the tables.

    With an ``interval`` such as '5 minutes', the query keeps running. Otherwise it stops after
    processing all available data.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, store_dir)
        if batch_id <= store.progress.get("batch", -1):
            # Already committed, but the batch must still be consumed for the streaming state to advance.
            batch.write.format("noop").mode("append").save()
        else:
            update(store, batch)
            store.commit(batch=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A streaming query keeps the settings that it was started with.
    with session_settings(
        spark,
        {key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()},
    ):
        return writer.start(checkpointLocation=f"{store_dir}/checkpoint")
