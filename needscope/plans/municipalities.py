"""Municipality explorer and map queries. Grouping by key keeps municipalities with the same name separate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import bands
from needscope.functions.arithmetic import safe_divide
from needscope.operators import listing, measures
from needscope.operators.frequencies import commonest
from needscope.operators.listing import window_aggregate
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.ranking import QUARTILES
from needscope.operators.star import StarSchema

# Collation used to sort municipality names.
NAME_COLLATION = "es"


def _sort_orders() -> dict[str, Column]:
    return {
        "rate_down": F.desc("rate"),
        "rate_up": F.asc("rate"),
        "people_down": F.desc("people"),
        "name": F.collate("municipality", NAME_COLLATION).asc_nulls_last(),
    }


def _join_municipality_attributes(
    star: StarSchema, aggregated_df: DataFrame, *attributes: str
) -> DataFrame:
    """Join municipality attributes to rows already aggregated by key, dropping unmatched keys."""
    return aggregated_df.join(
        star.dimension("municipality", *attributes), "municipality_sk"
    )


def _compute_poverty_rates(star: StarSchema) -> DataFrame:
    return _join_municipality_attributes(
        star, measures.tally(star.facts, "municipality_sk"), "municipality"
    ).select(
        "municipality_sk",
        "municipality",
        "people",
        "poor",
        measures.poverty_rate(1).alias("rate"),
    )


def municipality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per municipality with its size, poverty rate, mean score, main area and majority tier."""
    star = StarSchema(spark, data_dir)
    grain = ("municipality_sk", "area_type", "tier")
    summary_df = (
        measures.tally(star.rows(*grain, *MEASURE_INPUT_COLUMNS), *grain)
        .repartition("municipality_sk")
        .withColumns(
            {
                "in_area": window_aggregate(
                    F.sum("people"), "municipality_sk", "area_type"
                ),
                "in_tier": window_aggregate(F.sum("people"), "municipality_sk", "tier"),
            }
        )
        .groupBy("municipality_sk")
        .agg(
            commonest("area_type", "in_area").alias("main_area"),
            commonest("tier", "in_tier").alias("majority_tier"),
            *measures.rollup_aggregates(),
        )
    )
    return _join_municipality_attributes(
        star, summary_df, "municipality", "department"
    ).select(
        "municipality_sk",
        "municipality",
        "department",
        "people",
        "poor",
        measures.poverty_rate(1).alias("rate"),
        measures.avg_score().alias("avg_score"),
        "main_area",
        "majority_tier",
    )


def municipality_explorer_page(
    spark: SparkSession,
    data_dir: str,
    search: str = "san",
    band: str | None = "medium",
    sort: str = "rate_down",
    page: int = 2,
    page_size: int = 15,
) -> DataFrame:
    """Return one sorted page of municipalities filtered by name and poverty band, with ranks and rate levels.

    ``band`` is 'high', 'medium', 'low' or ``None``; ``sort`` is 'rate_down', 'rate_up', 'people_down'
    or 'name'.
    """
    sort_orders = _sort_orders()
    if sort not in sort_orders:
        raise ValueError(f"sort must be one of {', '.join(sort_orders)}, not {sort!r}")
    if band not in (*bands.RATE_BANDS, None):
        raise ValueError(
            f"band must be one of {', '.join(bands.RATE_BANDS)}, not {band!r}"
        )

    rates_df = _compute_poverty_rates(StarSchema(spark, data_dir))
    name_matches_df = listing.filter_by_name(
        rates_df, "municipality", search
    ).withColumn("band", bands.rate_band("rate"))
    filtered_df = listing.filter_by_selection(name_matches_df, {"band": band})
    return listing.paginate(
        filtered_df, [sort_orders[sort], "municipality_sk"], page, page_size
    ).select(
        *rates_df.columns,
        bands.rate_level("rate").alias("rate_level"),
        "row_rank",
        "page_no",
        "page_count",
        "matches",
    )


def municipality_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's poverty band and its rank in each of the explorer's sort orders."""
    rank_columns = {
        f"by_{name}": listing.row_number_by(order, "municipality_sk")
        for name, order in _sort_orders().items()
    }
    return _compute_poverty_rates(StarSchema(spark, data_dir)).withColumns(
        {"rate_band": bands.rate_band("rate"), **rank_columns}
    )


def largest_municipalities(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` municipalities by number of records."""
    star = StarSchema(spark, data_dir)
    counts_df = star.facts.groupBy("municipality_sk").agg(F.expr("count(*) AS people"))
    municipalities_df = _join_municipality_attributes(
        star, counts_df, "municipality", "department"
    ).select("municipality_sk", "municipality", "department", "people")
    return listing.top(municipalities_df, count, F.desc("people"), "municipality_sk")


def municipality_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's count and share per municipality, with coordinates for the map."""
    star = StarSchema(spark, data_dir)
    grain = ("municipality_sk", "tier")
    attributes = ("municipality", "longitude", "latitude")
    counts_df = star.rows(*grain).groupBy(*grain).agg(F.expr("count(*) AS people"))
    share = safe_divide("people", window_aggregate(F.sum("people"), "municipality_sk"))
    return _join_municipality_attributes(star, counts_df, *attributes).select(
        *grain, *attributes, "people", share.alias("share")
    )


def approx_score_quartiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Return approximate score box plot statistics per municipality, with a relative rank error of ``1 / accuracy``."""
    star = StarSchema(spark, data_dir)
    stats_df = (
        star.facts.filter("score IS NOT NULL")
        .groupBy("municipality_sk")
        .agg(
            F.expr("count(*) AS scores"),
            F.expr("min(score) AS min_score"),
            F.percentile_approx("score", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.expr("max(score) AS max_score"),
        )
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return _join_municipality_attributes(star, stats_df).selectExpr(
        "municipality_sk", "scores", "min_score", *quartile_exprs, "max_score"
    )
