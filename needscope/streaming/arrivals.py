"""Streaming file source for registry tables, and stream deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.schema import TABLE_SCHEMAS

BATCH_BYTES = 64 * 1024**3


def arrivals(
    spark: SparkSession,
    folder: str,
    table: str,
    batch_bytes: int = BATCH_BYTES,
    nested: bool = False,
) -> DataFrame:
    """Stream ``table`` from Parquet files landing in ``folder``, up to roughly ``batch_bytes`` per micro-batch.

    With ``nested``, files are discovered recursively and partition columns are not inferred from directory names.
    """
    # By default Spark would skip a file that is moved in more than a week after it was written.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d", recursiveFileLookup=nested
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(folder)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the 'update' output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them before the shuffle. All rows in a micro-batch share its timestamp, even on replay, so a row is
    new if and only if its first-seen and last-seen timestamps are equal. There is no watermark because
    a duplicate may arrive years later, so the state store holds one entry per distinct row.
    """
    return (
        stream.withColumn("seen_at", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
