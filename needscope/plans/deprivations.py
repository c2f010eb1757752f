"""Deprivation indicator analysis: prevalence, breakdowns by group and co-occurrence."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from needscope.functions import bands, flags
from needscope.functions.arithmetic import round_half_up, percent, safe_divide
from needscope.operators import indicators, listing
from needscope.operators.listing import window_aggregate
from needscope.operators.star import StarSchema
from needscope.schema import DOMAINS, FLAGS

# Flags for low educational attainment and for lack of safe water and sanitation.
LOW_ATTAINMENT_FLAG = "i1"
SERVICE_FLAGS = ("i11", "i12")

_FLAG_PAIRS = list(combinations(FLAGS, 2))


def _prevalence_by_area(star: StarSchema) -> DataFrame:
    area_columns = {
        "urban_pct": star.vocabulary.urban,
        "rural_pct": star.vocabulary.rural,
    }
    return indicators.compute_prevalence(
        star.rows("area_type", *FLAGS), "area_type", area_columns
    )


def indicator_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's overall, urban and rural prevalence, with its severity band."""
    star = StarSchema(spark, data_dir)
    return indicators.with_indicator_labels(
        _prevalence_by_area(star), star.catalog
    ).select(
        "indicator_code",
        "indicator_label",
        "indicator_domain",
        "affected",
        "pct",
        "urban_pct",
        "rural_pct",
        bands.severity("pct").alias("severity"),
        listing.row_number_by(F.desc_nulls_last("pct"), "flag_no").alias("row_rank"),
    )


def indicator_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the matching indicators and match count for each severity and domain filter combination.

    A null filter is unset and matches every indicator, so a page can serve any combination with a lookup.
    """
    star = StarSchema(spark, data_dir)
    filter_columns = ("severity_filter", "domain_filter")
    return (
        indicators.with_indicator_labels(
            indicators.count_flags(star.facts), star.catalog
        )
        .withColumn("pct", percent("affected", "known", 1))
        .withColumn("severity", bands.severity("pct"))
        .selectExpr(
            "*", "explode(array_distinct(array(NULL, severity))) AS severity_filter"
        )
        .selectExpr(
            "*",
            "explode(array_distinct(array(NULL, indicator_domain))) AS domain_filter",
        )
        .select(
            *filter_columns,
            "indicator_code",
            "pct",
            "severity",
            window_aggregate(F.count("*"), *filter_columns)
            .cast("int")
            .alias("matches"),
        )
    )


def indicator_area_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's rural minus urban gap, with its direction, band and size relative to the largest."""
    gaps_df = _prevalence_by_area(StarSchema(spark, data_dir)).withColumn(
        "gap", round_half_up("rural_pct - urban_pct", 1)
    )
    return gaps_df.select(
        "indicator_code",
        "urban_pct",
        "rural_pct",
        "gap",
        F.expr(
            "CASE signum(gap) WHEN 1 THEN 'rural' WHEN -1 THEN 'urban' WHEN 0 THEN 'none' END AS direction"
        ),
        bands.gap_band("gap").alias("gap_band"),
        percent("abs(gap)", window_aggregate(F.expr("max(abs(gap))")), 1).alias(
            "relative_pct"
        ),
    )


def indicator_rates_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's prevalence, with one column per official tier."""
    star = StarSchema(spark, data_dir)
    facts_df = star.rows("tier", *FLAGS)
    tier_columns = star.vocabulary.tier_columns("pct")
    return indicators.compute_prevalence(facts_df, "tier", tier_columns).select(
        "indicator_code", *tier_columns
    )


def indicator_rates_by_subtier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's prevalence by subtier and its difference from the parent tier's prevalence."""
    star = StarSchema(spark, data_dir)
    counts_df = indicators.count_flags(star.facts, "tier_sk").join(
        star.dimension("tier", "tier", "subtier"), "tier_sk"
    )
    tier_totals = [
        window_aggregate(F.sum(name), "tier", "indicator_code")
        for name in ("affected", "known")
    ]
    return counts_df.select(
        "subtier",
        "indicator_code",
        "tier",
        "affected",
        percent("affected", "known", 1).alias("pct"),
        percent(*tier_totals, 1).alias("tier_pct"),
    ).withColumn("excess", round_half_up("pct - tier_pct", 1))


def top_contributors(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most frequent deprivations among poor people, plus a 'rest' row, with cumulative shares."""
    counts_df = indicators.count_flags(
        StarSchema(spark, data_dir).facts.filter("is_poor = 1")
    )
    contributors_df = (
        listing.with_row_rank(counts_df, F.desc("affected"), "flag_no")
        .groupBy(
            F.expr(f"least(row_rank, {count + 1}) AS row_rank"),
            F.expr(f"IF(row_rank <= {count}, indicator_code, 'rest') AS contributor"),
        )
        .agg(F.expr("sum(affected) AS affected"))
    )
    cumulative_window = Window.orderBy("row_rank")
    total = window_aggregate(F.sum("affected"))
    return contributors_df.withColumns(
        {
            "share_pct": percent("affected", total, 2),
            "running_pct": percent(F.sum("affected").over(cumulative_window), total, 2),
            "relative_pct": percent(
                "affected", F.first("affected").over(cumulative_window), 2
            ),
        }
    )


def education_vs_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare education deprivation with water and sanitation deprivation in each official subtier."""
    star = StarSchema(spark, data_dir)
    lacks_education = flags.deprivation_count(DOMAINS["education"]) > 0
    lacks_services = flags.deprivation_count(SERVICE_FLAGS) > 0
    conditions = {
        "low_attainment_pct": F.col(LOW_ATTAINMENT_FLAG) == 1,
        "education_pct": lacks_education,
        "services_pct": lacks_services,
        "both_pct": lacks_education & lacks_services,
    }
    return (
        star.facts.filter(
            flags.all_flags_not_null(DOMAINS["education"] + SERVICE_FLAGS)
        )
        .groupBy("tier_sk")
        .agg(
            F.expr("count(*) AS people"),
            *(
                percent(F.count_if(condition), "count(*)", 2).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .join(star.dimension("tier", "subtier", "tier"), "tier_sk")
        .select("subtier", "tier", "people", *conditions)
    )


def indicator_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts, support and lift for each pair of indicators."""
    patterns_df = indicators.count_patterns(StarSchema(spark, data_dir).facts)
    return indicators.count_flag_pairs(patterns_df, _FLAG_PAIRS).withColumns(
        {
            "support": safe_divide("with_both", "known_rows"),
            "lift": safe_divide(
                "double(with_both) * known_rows", "double(with_a) * with_b"
            ),
        }
    )


def grouped_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise flag correlations within each area and within each tier."""
    group_columns = ("group_kind", "group_value")
    facts_df = StarSchema(spark, data_dir).rows("area", "tier", *FLAGS)
    patterns_df = (
        facts_df.select("area", "tier", flags.pattern())
        .unpivot("pattern", ["area", "tier"], *group_columns)
        .filter("group_value IS NOT NULL")
        .groupBy(*group_columns, "pattern")
        .agg(F.expr("count(*) AS people"))
    )
    return indicators.count_flag_pairs(patterns_df, _FLAG_PAIRS, *group_columns).select(
        *group_columns,
        "indicator_a",
        "indicator_b",
        "known_rows",
        indicators.correlation().alias("correlation"),
    )


def deprivation_profiles(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the most frequent exact deprivation patterns among poor people in each municipality."""
    facts_df = StarSchema(spark, data_dir).rows(
        "municipality_sk", "is_poor", *FLAGS, matching=["municipality"]
    )
    patterns_df = indicators.count_patterns(
        facts_df.filter("is_poor = 1").filter(flags.all_flags_not_null()),
        "municipality_sk",
    )
    # Each window partition has at most one row per pattern, regardless of the municipality's size.
    shares_df = patterns_df.withColumns(
        {
            "share": safe_divide(
                "people", window_aggregate(F.sum("people"), "municipality_sk")
            ),
            "profiles": window_aggregate(F.count("*"), "municipality_sk"),
        }
    )
    return listing.top_n_per_group(
        shares_df, "municipality_sk", count, F.desc("people"), "pattern"
    ).select(
        "municipality_sk",
        "row_rank",
        flags.profile().alias("profile"),
        "people",
        "share",
        "profiles",
    )


def frequent_deprivation_sets(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Return frequent deprivation itemsets with a minimum support of ``1 / one_in``, and their poverty counts."""
    return indicators.find_frequent_itemsets(
        StarSchema(spark, data_dir).facts, one_in
    ).select(
        flags.flag_names().alias("flag_set"),
        F.bit_count("pattern").alias("set_size"),
        "people",
        "poor",
        "support",
        "lift",
    )
