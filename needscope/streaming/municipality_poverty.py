"""Incrementally maintain yearly poverty metrics per municipality from a stream of facts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from needscope.operators import measures
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.star import StarSchema
from needscope.schema import FACT_TABLE
from needscope.sources.store import TableStore
from needscope.streaming.arrivals import deduplicate_stream
from needscope.streaming.backfill import backfill
from needscope.streaming.sink import start_store_sink

MUNICIPALITY_POVERTY = "municipality_poverty"

_GRAIN = ("municipality_code", "survey_year")
_SCHEMA = (
    "municipality_code string, survey_year int, people bigint, poor bigint, verdicts bigint, scores bigint, "
    "score_total double, rate double, avg_score double"
)


def track_municipality_poverty(
    facts: DataFrame, output_dir: str, star: StarSchema, interval: str | None = None
) -> StreamingQuery:
    """Start aggregating deduplicated facts into the ``municipality_poverty`` table.

    The table stores the counts and sums behind its metrics, so earlier facts never need to be reprocessed.
    """
    municipalities = star.dimension("municipality", "municipality_code")
    periods = star.dimension("period", "survey_year")

    def merge_batch(store: TableStore, batch: DataFrame) -> None:
        enriched = batch.join(municipalities, "municipality_sk", "left").join(
            periods, "period_sk", "left"
        )
        metrics = (
            measures.tally(enriched, *_GRAIN)
            .unionByName(store.read(MUNICIPALITY_POVERTY).drop("rate", "avg_score"))
            .groupBy(*_GRAIN)
            .agg(*measures.rollup_aggregates())
            .withColumns(
                {"rate": measures.poverty_rate(), "avg_score": measures.avg_score()}
            )
        )
        store.replace(MUNICIPALITY_POVERTY, metrics.coalesce(1))

    TableStore(facts.sparkSession, output_dir).create(MUNICIPALITY_POVERTY, _SCHEMA)
    records = deduplicate_stream(
        facts.select(
            "record_id", "municipality_sk", "period_sk", *MEASURE_INPUT_COLUMNS
        )
    )
    return start_store_sink(records, output_dir, merge_batch, interval)


def stream_municipality_poverty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill from the fact table and return yearly poverty metrics per municipality."""
    start_query = partial(track_municipality_poverty, star=StarSchema(spark, data_dir))
    metrics = backfill(spark, data_dir, FACT_TABLE, start_query, output_dir).read(
        MUNICIPALITY_POVERTY
    )
    return metrics.select(*_GRAIN, "people", "poor", "rate", "avg_score")
