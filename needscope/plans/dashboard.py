"""Dashboard metrics and chart queries, limited to facts that match a municipality, person, tier and area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.operators import charts, listing
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.star import DASHBOARD_DIMENSIONS, StarSchema
from needscope.schema import FACT_TABLE, FLAGS, TABLE_SCHEMAS, Vocabulary


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics: population, poverty rate, mean score, coverage and most common deprivation."""
    star = StarSchema(spark, data_dir)
    return charts.headline(
        star.matched("municipality", "stored_cluster", *MEASURE_INPUT_COLUMNS, *FLAGS),
        star.catalog,
    )


def headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the headline metrics for a page's KPI cards, such as '12,345' and '59.1%'."""
    return charts.format_headline_cards(headline_stats(spark, data_dir))


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, distinct municipality names, variables and indicators in the analysed dataset."""
    tables = (FACT_TABLE, *(f"dim_{name}" for name in DASHBOARD_DIMENSIONS))
    variables = {column for table in tables for column in TABLE_SCHEMAS[table].names}
    return (
        StarSchema(spark, data_dir)
        .matched("municipality")
        .selectExpr(
            "count(*) AS records",
            "count(DISTINCT municipality) AS municipalities",
            f"{len(variables)} AS variables",
            f"{len(FLAGS)} AS indicators",
        )
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per official tier, ordered from poorest to least poor."""
    star = StarSchema(spark, data_dir)
    return charts.count_by_tier(star.matched("tier"), star.vocabulary.tiers)


def indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fifteen deprivation indicators, with their labels, by the number of people affected."""
    star = StarSchema(spark, data_dir)
    return charts.rank_deprivations(star.matched(*FLAGS), star.catalog)


def literacy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by literacy status, most frequent first."""
    return charts.rank_categories(
        StarSchema(spark, data_dir).matched("literacy"), "literacy"
    )


def score_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the poverty score for each official tier."""
    star = StarSchema(spark, data_dir)
    return charts.build_boxplot(star.matched("tier", "score"), star.vocabulary.tiers)


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers for review: records whose score is outside their tier's Tukey fences."""
    star = StarSchema(spark, data_dir)
    scores_df = star.matched("record_id", "tier", "score")
    fences_df = charts.compute_tier_quartiles(scores_df, star.vocabulary.tiers).select(
        "tier", "low_fence", "high_fence"
    )
    # Safe to broadcast: fences_df has at most one row per official tier.
    return (
        scores_df.join(F.broadcast(fences_df), "tier")
        .filter("score < low_fence OR score > high_fence")
        .selectExpr(
            "record_id",
            "tier",
            "score",
            "IF(score < low_fence, 'low', 'high') AS side",
            "IF(score < low_fence, low_fence, high_fence) AS fence",
        )
    )


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the fifteen flags, excluding nulls pairwise."""
    return charts.compute_correlation_matrix(
        StarSchema(spark, data_dir).matched(*FLAGS)
    )


def top_municipality_scores(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the top municipalities by mean score. Municipalities with the same name are grouped together."""
    return charts.rank_municipalities_by_score(
        StarSchema(spark, data_dir).matched("municipality", *MEASURE_INPUT_COLUMNS),
        count,
    )


def top_activities_by_poor(
    spark: SparkSession, data_dir: str, count: int = 8
) -> DataFrame:
    """Return the economic activities with the most poor people, with poor and non-poor counts."""
    return charts.rank_activities_by_poor_count(
        StarSchema(spark, data_dir).matched("activity", "is_poor"), count
    )


def cluster_indicator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each flag per stored cluster for the radar chart."""
    star = StarSchema(spark, data_dir)
    return charts.cluster_radar(star.matched("stored_cluster", *FLAGS), star.catalog)


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean score and poverty rate of each stored cluster."""
    return charts.summarise_clusters(
        StarSchema(spark, data_dir).matched("stored_cluster", *MEASURE_INPUT_COLUMNS)
    )


def cluster_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stored clusters against every observed tier label, including empty cells."""
    return charts.count_by_cluster_and_tier(
        StarSchema(spark, data_dir).matched("stored_cluster", "tier")
    )


def sex_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sex against the four official tiers."""
    star = StarSchema(spark, data_dir)
    return charts.crosstab_by_official_tier(
        star.matched("sex", "tier"), "sex", star.vocabulary
    )


def area_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate area of residence against the four official tiers."""
    star = StarSchema(spark, data_dir)
    return charts.crosstab_by_official_tier(
        star.matched("area", "tier"), "area", star.vocabulary
    )


def slice_records(
    spark: SparkSession,
    data_dir: str,
    area_type: str | None = Vocabulary.rural,
    tier: str | None = Vocabulary.tiers[0],
    stored_cluster: int | None = 3,
    municipality: str | None = None,
) -> DataFrame:
    """Return scored records filtered by area type, tier, cluster and municipality. ``None`` disables a filter."""
    selection = {
        "area_type": area_type,
        "tier": tier,
        "stored_cluster": stored_cluster,
        "municipality": municipality,
    }
    output_cols = (
        "record_id",
        "municipality",
        "area",
        "subtier",
        "sex",
        "age",
        "score",
        "is_poor",
    )
    df = StarSchema(spark, data_dir).matched(*dict.fromkeys([*output_cols, *selection]))
    return (
        listing.filter_by_selection(df, selection)
        .filter("score IS NOT NULL")
        .selectExpr(*output_cols)
    )
