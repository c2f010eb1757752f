"""Assign registry records to the existing vulnerability segments as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from needscope.functions import flags
from needscope.ml import kmeans
from needscope.ml.features import generate_all_patterns, weighted_patterns
from needscope.operators import cleaning
from needscope.operators.star import StarSchema
from needscope.schema import EXTRACT_TABLE, FLAGS
from needscope.sources.store import TableStore
from needscope.streaming.arrivals import deduplicate_stream
from needscope.streaming.backfill import backfill
from needscope.streaming.sink import start_store_sink

ASSIGNMENTS = "assignments"
PATTERN_SEGMENTS = "pattern_segments"

_SCHEMA = "change_id bigint, record_id bigint, segment int, distance double"


def track_segments(
    changes: DataFrame, output_dir: str, star: StarSchema, interval: str | None = None
) -> StreamingQuery:
    """Start appending each change's nearest stored cluster to the ``assignments`` table.

    On the first run, the segment for every possible flag pattern is precomputed from the fact table
    and stored. This keeps the centroids fixed across restarts and reduces assignment to a lookup.
    """
    spark = changes.sparkSession
    store = TableStore(spark, output_dir)
    if PATTERN_SEGMENTS not in store:
        cluster_patterns = weighted_patterns(
            star.facts.filter("stored_cluster IS NOT NULL"), "stored_cluster"
        )
        pattern_segments = kmeans.compute_stored_centroids(cluster_patterns).assign(
            generate_all_patterns(spark)
        )
        store.replace(
            PATTERN_SEGMENTS, pattern_segments.select("pattern", "segment", "distance")
        )
        store.create(ASSIGNMENTS, _SCHEMA)

    parsed = changes.withColumns(cleaning.parse_numeric_fields(FLAGS)).select(
        "change_id", "record_id", flags.pattern()
    )
    return start_store_sink(
        deduplicate_stream(parsed), output_dir, _append_batch, interval
    )


def stream_segment_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill from the raw extract, assigning each change to its nearest stored cluster if all its flags are valid."""
    start_query = partial(track_segments, star=StarSchema(spark, data_dir))
    return backfill(spark, data_dir, EXTRACT_TABLE, start_query, output_dir).read(
        ASSIGNMENTS
    )


def _append_batch(store: TableStore, batch: DataFrame) -> None:
    # The lookup table has one row per complete pattern (32,768 rows); patterns with unknown flags have no match.
    store.append(
        ASSIGNMENTS,
        batch.join(F.broadcast(store.read(PATTERN_SEGMENTS)), "pattern", "left").drop(
            "pattern"
        ),
    )
