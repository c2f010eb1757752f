"""Clustering workflow: fit k-means, evaluate the clusters, relabel the fact table and publish charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.jobs.chart_feed import build_cluster_feeds, publish_feeds
from needscope.ml import kmeans
from needscope.operators import indicators, measures
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.star import StarSchema
from needscope.runtime import (
    checkpoint_to_shared_dir,
    read_in_bounded_splits,
    limit_rows_per_file,
    create_small_dataframe,
    staged,
    tasks_sized_for,
    new_work_dir,
)
from needscope.schema import FACT_TABLE, FLAGS, TABLE_SCHEMAS
from needscope.sources.store import TableStore

VALIDATION = "validation"
SEGMENT_TIERS = "segment_tiers"
SEGMENT_CHARTS_FILE = "segments.json"

# The labels are persisted, so allow enough iterations for k-means to converge.
_MAX_ITERATIONS = 100

_SEGMENT_SCHEMA = (
    "segment int, centre array<double>, records bigint, people bigint, avg_score double, poor_pct double, "
    "flag_means array<double>, tiers array<string>, tier_people array<bigint>"
)


def mine_segments(
    star: StarSchema, store: TableStore, segments: int
) -> tuple[kmeans.Centroids, dict[int, kmeans.SegmentStats]]:
    """Deduplicate and cluster the facts, commit them, and return the centroids and segment statistics.

    Segments are numbered by descending size. The new segment is written to ``stored_cluster``, and the old
    value moves to ``previous_cluster``. The store extends the star schema's directory, so any report can
    read from it to use the new segments.
    """
    facts_df = star.facts.select(*TABLE_SCHEMAS[FACT_TABLE].names)
    with tasks_sized_for(facts_df):
        deduped_df = staged(read_in_bounded_splits(facts_df).distinct(), "records")
    with_tier_df = deduped_df.filter(flags.all_flags_not_null()).join(
        star.dimension("tier", "tier"), "tier_sk", "left"
    )
    patterns_df = checkpoint_to_shared_dir(
        indicators.count_patterns(with_tier_df, "tier")
    )

    model = kmeans.fit_centroids(
        patterns_df, [segments], max_iterations=_MAX_ITERATIONS
    )[segments]
    segment_stats = kmeans.collect_segment_stats(model.assign(patterns_df))
    ids_by_size = sorted(
        segment_stats,
        key=lambda segment_id: (-segment_stats[segment_id].people, segment_id),
    )
    centroids = kmeans.Centroids(
        model.scaler,
        {rank: model.points[segment_id] for rank, segment_id in enumerate(ids_by_size)},
    )
    assigned_df = centroids.assign(patterns_df)
    segment_stats = kmeans.collect_segment_stats(assigned_df)
    scored_df = checkpoint_to_shared_dir(
        kmeans.with_silhouette(assigned_df, centroids.scaler, segment_stats)
    )

    # Safe to broadcast: one label per pattern gives at most 32,768 rows.
    labels_df = F.broadcast(
        scored_df.selectExpr(
            "pattern", "segment AS stored_cluster", "distance"
        ).distinct()
    )
    keyed_df = deduped_df.withColumnRenamed(
        "stored_cluster", "previous_cluster"
    ).select("*", flags.pattern())
    with limit_rows_per_file(deduped_df.sparkSession):
        store.replace_all(
            {
                FACT_TABLE: keyed_df.join(labels_df, "pattern", "left").drop("pattern"),
                VALIDATION: scored_df.agg(
                    F.expr("coalesce(sum(people), 0) AS records"),
                    kmeans.total_cost(),
                    kmeans.mean_silhouette(),
                ),
                SEGMENT_TIERS: scored_df.groupBy("segment", "tier").agg(
                    F.expr("sum(people) AS records")
                ),
            }
        )
    store.commit(extends=star.tables.location)
    return centroids, segment_stats


def cluster_mining_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = kmeans.NUM_SEGMENTS,
) -> DataFrame:
    """Write the fact table with new k-means segments, along with their cost, silhouette and tier distribution.

    Records are deduplicated. Those with a null flag are kept but get no segment.
    """
    store = TableStore(spark, output_dir or new_work_dir(spark, "segments"))
    mine_segments(StarSchema(spark, data_dir), store, segments)
    return store.read(FACT_TABLE).selectExpr(
        "record_id",
        "previous_cluster AS stored_cluster",
        "stored_cluster AS segment",
        "distance",
    )


def segment_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = kmeans.NUM_SEGMENTS,
) -> DataFrame:
    """Fit and store new segments, then publish their statistics, radar and tier charts from the stored facts.

    Returns one row per segment. ``records`` counts all records in the segment, while the other metrics cover
    only those shown on the dashboard.
    """
    output_dir = output_dir or new_work_dir(spark, "segments")
    centroids, segment_stats = mine_segments(
        StarSchema(spark, data_dir), TableStore(spark, output_dir), segments
    )

    output_star = StarSchema(spark, output_dir)
    with tasks_sized_for(output_star.facts, output_star.tables.read("dim_person")):
        facts_df = output_star.matched(
            "stored_cluster", "tier", *MEASURE_INPUT_COLUMNS, *FLAGS
        ).filter("stored_cluster IS NOT NULL")
        agg_df = measures.tally(facts_df, "stored_cluster", "tier", flags.pattern())
        # The aggregates do not grow with the fact table, so one partition per core is enough for the charts.
        chart_df = checkpoint_to_shared_dir(
            agg_df.repartition(spark.sparkContext.defaultParallelism, "pattern")
        )
    chart_df = chart_df.withColumns(flags.unpack_flags())
    feeds = build_cluster_feeds(chart_df, chart_df, output_star.catalog)
    published = publish_feeds(
        feeds, output_star.catalog, f"{output_dir}/{SEGMENT_CHARTS_FILE}"
    )
    stats_feed, tier_feed, radar_feed = (
        published[name][1]
        for name in ("cluster_stats", "cluster_by_tier", "cluster_radar")
    )

    tiers = tier_feed["columns"]
    defaults = {
        "people": 0,
        "flag_means": [None] * len(FLAGS),
        "tiers": tiers,
        "tier_people": [0] * len(tiers),
    }
    rows_by_segment = {
        segment_id: {
            "segment": segment_id,
            "centre": centroids.points[segment_id],
            "records": stats.people,
            **defaults,
        }
        for segment_id, stats in segment_stats.items()
    }
    for metrics, flag_means in zip(stats_feed, radar_feed["values"], strict=True):
        rows_by_segment[metrics["stored_cluster"]].update(
            metrics, flag_means=flag_means
        )
    for segment_id, counts in zip(tier_feed["rows"], tier_feed["values"], strict=True):
        rows_by_segment[segment_id]["tier_people"] = counts
    return create_small_dataframe(
        spark, list(rows_by_segment.values()), _SEGMENT_SCHEMA
    )
