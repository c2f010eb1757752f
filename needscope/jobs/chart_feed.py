"""JSON feeds for the dashboard charts, computed from a shared set of aggregates."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.operators import charts, indicators, listing, measures, payloads
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.star import StarSchema
from needscope.runtime import (
    checkpoint_to_shared_dir,
    run_concurrently,
    create_small_dataframe,
    new_work_dir,
)
from needscope.schema import FLAGS
from needscope.sources.documents import write_document

CHARTS_FILE = "charts.json"

Feeds = Mapping[str, Callable[[], DataFrame]]

# The grains at which facts are aggregated. Their cardinality does not grow with the fact table.
_GRAINS = {
    "patterns": ("stored_cluster", "pattern"),
    "tiers": ("stored_cluster", "tier", "sex", "area"),
    "occupations": ("literacy", "activity", "verdict"),
    "places": ("municipality",),
}
_ATTRIBUTES = (
    "municipality",
    "tier",
    "area",
    "sex",
    "literacy",
    "activity",
    "stored_cluster",
)


def _records_payload(df: DataFrame, *order_by: str) -> DataFrame:
    return _build_payload(df, order_by, "records", payloads.records_json())


def _lists_payload(df: DataFrame, order_by: str) -> DataFrame:
    return _build_payload(
        df,
        [order_by],
        "lists",
        payloads.lists_json([name for name in df.columns if name != order_by]),
    )


def _matrix_payload(
    df: DataFrame, row_col: str, pivot_col: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    return _build_payload(
        df,
        order_by,
        "matrix",
        payloads.matrix_json(row_col, pivot_col, value_col, keys=("rows", "columns")),
    )


def _build_payload(
    df: DataFrame, order_by: Sequence[str], shape: str, payload: Column
) -> DataFrame:
    return payloads.aggregate_entries(df, order_by).select(F.lit(shape), payload)


def _flag_number_sql(column: str) -> str:
    return f"int(substring({column}, 2))"


def _aggregate_by_grain(df: DataFrame) -> list[DataFrame]:
    """Aggregate ``df`` in a single pass using grouping sets, and return one DataFrame per grain."""
    group_cols = list(
        dict.fromkeys(name for grain in _GRAINS.values() for name in grain)
    )
    keyed_df = df.select("*", flags.pattern(), F.expr("is_poor AS verdict"))
    grouped = keyed_df.groupingSets(list(_GRAINS.values()), *group_cols)
    grain_markers = [
        (F.grouping(grain[-1]) == 0).alias(name) for name, grain in _GRAINS.items()
    ]
    agg_df = checkpoint_to_shared_dir(
        grouped.agg(*grain_markers, *measures.base_aggregates())
    )
    return [
        agg_df.filter(name).withColumns(
            {**flags.unpack_flags(), "is_poor": F.col("verdict")}
        )
        for name in _GRAINS
    ]


def build_cluster_feeds(
    patterns_df: DataFrame, tiers_df: DataFrame, catalog: DataFrame
) -> Feeds:
    """Build the three chart feeds for the stored clusters from aggregates by flag pattern and by tier."""
    return {
        "cluster_stats": lambda: _records_payload(
            charts.summarise_clusters(tiers_df), "stored_cluster"
        ),
        "cluster_by_tier": lambda: _matrix_payload(
            charts.count_by_cluster_and_tier(tiers_df),
            "stored_cluster",
            "tier",
            "people",
            ["stored_cluster", "tier"],
        ),
        "cluster_radar": lambda: _matrix_payload(
            charts.cluster_radar(patterns_df, catalog),
            "cluster_name",
            "indicator_code",
            "flag_mean",
            ["stored_cluster", _flag_number_sql("indicator_code")],
        ),
    }


def publish_feeds(
    feeds: Feeds, catalog: DataFrame, path: str
) -> dict[str, tuple[str, dict | list]]:
    """Write the feeds to one JSON document and return each feed's shape and content, keyed by name.

    Matrix feeds whose columns are the flags also get a ``labels`` entry.
    """
    spark = catalog.sparkSession
    labels_df = indicators.with_indicator_labels(
        indicators.build_flag_lookup(spark), catalog
    ).select("indicator_code", "indicator_label")

    def collect_feed(name: str) -> tuple[str, dict | list]:
        shape, payload = feeds[name]().first()
        return shape, json.loads(payload)

    labels, *feed_results = run_concurrently(
        spark, [labels_df.collect, *(partial(collect_feed, name) for name in feeds)]
    )
    for shape, content in feed_results:
        if shape == "matrix" and content["columns"] == list(FLAGS):
            content["labels"] = list(map(dict(labels).get, FLAGS))
    published = dict(zip(feeds, feed_results, strict=True))
    write_document(
        spark, path, {name: content for name, (_, content) in published.items()}
    )
    return published


def chart_feed_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area_type: str | None = None,
    tier: str | None = None,
    stored_cluster: int | None = None,
    municipality: str | None = None,
) -> DataFrame:
    """Publish the headline metrics and all dashboard chart feeds as one JSON document.

    The four filters apply to every chart; ``None`` disables a filter. Facts are aggregated in a single pass
    for all charts except the box plot, which needs row-level scores and runs its own scan.
    Returns one row per feed with its payload.
    """
    filters = {
        "area_type": area_type,
        "tier": tier,
        "stored_cluster": stored_cluster,
        "municipality": municipality,
    }
    star = StarSchema(spark, data_dir)
    catalog = star.catalog
    vocabulary = star.vocabulary

    def filter_facts(*columns: str) -> DataFrame:
        return listing.filter_by_selection(
            star.matched(*dict.fromkeys([*columns, *filters])), filters
        )

    patterns_df, tiers_df, occupations_df, municipalities_df = _aggregate_by_grain(
        filter_facts(*_ATTRIBUTES, *MEASURE_INPUT_COLUMNS, *FLAGS)
    )
    headline_input_df = patterns_df.unionByName(
        municipalities_df.select("municipality"), allowMissingColumns=True
    )
    flag_pair = ("indicator_a", "indicator_b")
    feeds = {
        "headline": lambda: _records_payload(
            charts.headline(headline_input_df, catalog)
        ),
        "tiers": lambda: _lists_payload(
            charts.count_by_tier(tiers_df, vocabulary.tiers), "tier_order"
        ),
        "deprivations": lambda: _lists_payload(
            charts.rank_deprivations(patterns_df, catalog), "row_rank"
        ),
        "literacy": lambda: _lists_payload(
            charts.rank_categories(occupations_df, "literacy"), "row_rank"
        ),
        "municipality_scores": lambda: _lists_payload(
            charts.rank_municipalities_by_score(municipalities_df), "row_rank"
        ),
        "activities": lambda: _lists_payload(
            charts.rank_activities_by_poor_count(occupations_df), "row_rank"
        ),
        "score_boxplot": lambda: _records_payload(
            charts.build_boxplot(filter_facts("score"), vocabulary.tiers), "tier"
        ),
        "sex_by_tier": lambda: _records_payload(
            charts.crosstab_by_official_tier(tiers_df, "sex", vocabulary), "sex"
        ),
        "area_by_tier": lambda: _records_payload(
            charts.crosstab_by_official_tier(tiers_df, "area", vocabulary), "area"
        ),
        **build_cluster_feeds(patterns_df, tiers_df, catalog),
        "correlation": lambda: _matrix_payload(
            charts.compute_correlation_matrix(patterns_df),
            *flag_pair,
            "correlation",
            [*map(_flag_number_sql, flag_pair)],
        ),
    }
    published = publish_feeds(
        feeds, catalog, f"{output_dir or new_work_dir(spark, 'charts')}/{CHARTS_FILE}"
    )
    to_compact_json = partial(json.dumps, ensure_ascii=False, separators=(",", ":"))
    rows = [
        (name, shape, to_compact_json(content))
        for name, (shape, content) in published.items()
    ]
    return create_small_dataframe(
        spark, rows, "feed string, shape string, payload string"
    )
