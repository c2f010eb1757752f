"""Build the dashboard's chart tables from person-level rows already enriched with their attributes.

All but the box plot also accept pre-aggregated rows, at any grain that includes the columns they use.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needscope.functions.arithmetic import round_half_up, safe_divide
from needscope.functions.text import format_display_number
from needscope.operators import frequencies, indicators, listing, measures, ranking
from needscope.operators.measures import get_weight_sql
from needscope.runtime import create_small_dataframe
from needscope.schema import FLAGS, Vocabulary


def headline(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute one row of headline metrics: population, poverty, coverage and the most common deprivation."""
    # Multiple distinct counts expand their input rows, so pre-aggregate by municipality and cluster.
    subtotals = df.groupBy("municipality", "stored_cluster").agg(
        *measures.get_aggregates(df),
        *(F.expr(f"sum({flag} * {get_weight_sql(df)}) AS {flag}") for flag in FLAGS),
    )
    totals = subtotals.agg(
        F.expr("coalesce(sum(people), 0) AS people"),
        F.expr("coalesce(sum(poor), 0) AS poor"),
        F.expr("coalesce(sum(verdicts), 0) AS verdicts"),
        F.expr("sum(scores) AS scores"),
        F.expr("sum(score_total) AS score_total"),
        F.expr("count(DISTINCT municipality) AS municipalities"),
        F.expr("count(DISTINCT stored_cluster) AS clusters"),
        indicators.flag_counts_agg(),
    ).withColumn("indicator_code", indicators.most_common_flag()["indicator_code"])
    return indicators.with_indicator_labels(totals, catalog).select(
        "people",
        "poor",
        F.expr("verdicts - poor AS not_poor"),
        measures.verdict_rate(1).alias("poor_pct"),
        measures.avg_score().alias("avg_score"),
        "municipalities",
        "clusters",
        F.expr("indicator_code AS top_indicator"),
        F.expr("indicator_label AS top_label"),
    )


def format_headline_cards(metrics: DataFrame) -> DataFrame:
    """Format the ``headline`` metrics for display and unpivot them to one row per card."""
    cards = {
        "people": format_display_number("people"),
        "poor": format_display_number("poor"),
        "not_poor": format_display_number("not_poor"),
        "poor_pct": format_display_number("poor_pct", 1, "%"),
        "avg_score": format_display_number("avg_score", 2),
        "municipalities": format_display_number("municipalities"),
        "clusters": format_display_number("clusters"),
        "top_deprivation": F.coalesce("top_label", "top_indicator"),
    }
    return metrics.withColumns(cards).unpivot([], list(cards), "card", "display")


def count_by_tier(df: DataFrame, tiers: Sequence[str]) -> DataFrame:
    """Count ``people`` per official tier, with ``tier_order`` following ``tiers``. Empty tiers get a null count."""
    tier_rows = [
        {"tier": tier, "tier_order": order} for order, tier in enumerate(tiers, 1)
    ]
    counts = (
        df.filter(F.col("tier").isin(*tiers))
        .groupBy("tier")
        .agg(F.expr(f"sum({get_weight_sql(df)}) AS people"))
    )
    return create_small_dataframe(
        df.sparkSession, tier_rows, "tier string, tier_order int"
    ).join(counts, "tier", "left")


def rank_deprivations(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label the flags and rank them by the number of people affected."""
    totals = indicators.with_indicator_labels(indicators.count_flags(df), catalog)
    return listing.with_row_rank(totals, F.desc("affected"), "flag_no").select(
        "indicator_code", "indicator_label", "affected", "row_rank"
    )


def rank_categories(df: DataFrame, category_col: str) -> DataFrame:
    """Rank the non-null values of ``category_col`` by descending frequency."""
    counts = (
        df.filter(f"{category_col} IS NOT NULL")
        .groupBy(category_col)
        .agg(F.expr(f"sum({get_weight_sql(df)}) AS people"))
    )
    return listing.with_row_rank(counts, F.desc("people"), category_col)


def compute_tier_quartiles(df: DataFrame, tiers: Sequence[str]) -> DataFrame:
    """Compute the exact quartiles and outlier fences of the score in each official tier."""
    return ranking.with_fences(
        ranking.compute_exact_quartiles(df, "tier", tiers, "score")
    )


def build_boxplot(df: DataFrame, tiers: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per official tier. Whiskers are the fences clipped to the data range."""
    return compute_tier_quartiles(df, tiers).selectExpr(
        "tier",
        "greatest(minimum, low_fence) AS whisker_low",
        *ranking.QUARTILES,
        "least(maximum, high_fence) AS whisker_high",
        "mean AS mean_score",
    )


def compute_correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the correlation of every ordered pair of flags by mirroring the upper triangle."""
    pairs = list(combinations_with_replacement(FLAGS, 2))
    mirrored_pairs_sql = """inline(array_distinct(array(
        named_struct('indicator_a', indicator_a, 'indicator_b', indicator_b),
        named_struct('indicator_a', indicator_b, 'indicator_b', indicator_a))))"""
    upper_triangle = indicators.count_flag_pairs(indicators.count_patterns(df), pairs)
    return upper_triangle.select(
        F.expr(mirrored_pairs_sql), indicators.correlation().alias("correlation")
    )


def rank_municipalities_by_score(df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the municipality names with the highest mean score, ranked before rounding."""
    totals = measures.tally(df.filter("municipality IS NOT NULL"), "municipality")
    mean_scores = totals.withColumn("mean", measures.mean_score())
    return listing.top(
        mean_scores, limit, F.desc_nulls_last("mean"), "municipality"
    ).select("municipality", round_half_up("mean", 2).alias("avg_score"), "row_rank")


def rank_activities_by_poor_count(df: DataFrame, limit: int = 8) -> DataFrame:
    """Return the top activities by ``poor`` count, along with their ``not_poor`` count."""
    weight_sql = get_weight_sql(df)
    counts = (
        df.filter("activity IS NOT NULL AND is_poor IS NOT NULL")
        .groupBy("activity")
        .agg(
            F.expr(f"sum(is_poor * {weight_sql}) AS poor"),
            F.expr(f"sum((1 - is_poor) * {weight_sql}) AS not_poor"),
        )
    )
    return listing.top(counts, limit, F.desc("poor"), "activity")


def cluster_radar(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the mean of every flag in each stored cluster."""
    flag_counts = indicators.count_flags(
        df.filter("stored_cluster IS NOT NULL"), "stored_cluster"
    )
    return indicators.with_indicator_labels(flag_counts, catalog).select(
        "stored_cluster",
        "indicator_code",
        F.expr("concat('Cluster ', string(stored_cluster)) AS cluster_name"),
        "indicator_label",
        round_half_up(safe_divide("affected", "known"), 3).alias("flag_mean"),
    )


def summarise_clusters(df: DataFrame) -> DataFrame:
    """Compute the size, mean score and poverty rate of each stored cluster."""
    return measures.tally(
        df.filter("stored_cluster IS NOT NULL"), "stored_cluster"
    ).select(
        "stored_cluster",
        "people",
        measures.avg_score().alias("avg_score"),
        measures.verdict_rate(1).alias("poor_pct"),
    )


def count_by_cluster_and_tier(df: DataFrame) -> DataFrame:
    """Count ``people`` for every combination of the observed stored clusters and tier labels."""
    counts = frequencies.build_contingency_table(df, "stored_cluster", "tier")
    return frequencies.fill_missing_cells(counts, "stored_cluster", "tier")


def crosstab_by_official_tier(
    df: DataFrame, category_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Build a crosstab of ``category_col`` with one column per official tier."""
    return frequencies.crosstab(
        df, category_col, "tier", vocabulary.tier_columns("tier")
    )
