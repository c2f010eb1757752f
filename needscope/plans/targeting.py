"""Targeting reports for social programmes: priority lists, intervention impact, and tier and cutoff accuracy."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.arithmetic import percent
from needscope.ml import evaluation
from needscope.operators import indicators, listing, ranking
from needscope.operators.star import StarSchema
from needscope.runtime import typed_literal
from needscope.schema import FLAGS, POVERTY_CUTOFF


def targeting_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exclusion and inclusion errors per municipality by comparing tier coverage with ``is_poor``."""
    star = StarSchema(spark, data_dir)
    facts_df = star.rows(
        "municipality_sk", "tier", "is_poor", matching=["municipality", "tier"]
    )
    tier, tiers = F.col("tier"), star.vocabulary.tiers
    return (
        facts_df.filter(tier.isin(*tiers) & F.isnotnull("is_poor"))
        .groupBy("municipality_sk")
        .agg(
            *evaluation.confusion_counts(
                predicted=tier.isin(*tiers[: star.vocabulary.covered])
            )
        )
        .select(
            "municipality_sk",
            F.expr("tp AS poor_covered"),
            F.expr("fn AS poor_missed"),
            F.expr("fp AS other_covered"),
            F.expr("tn AS other_left"),
            percent("fn", "tp + fn", 2).alias("exclusion_pct"),
            percent("fp", "tp + fp", 2).alias("inclusion_pct"),
            evaluation.classification_metrics()["accuracy"].alias("accuracy_pct"),
        )
    )


def cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the poverty rate and classification metrics against ``is_poor`` for each deprivation cutoff."""
    counts_df = (
        StarSchema(spark, data_dir)
        .facts.filter(flags.all_flags_not_null((*FLAGS, "is_poor")))
        .groupBy(flags.deprivation_count().alias("deprivations"), "is_poor")
        .agg(F.expr("count(*) AS people"))
    )
    zero_count_df = spark.sql("SELECT 0 AS deprivations, 0 AS is_poor, 0L AS people")
    metrics = evaluation.classification_metrics()
    return (
        counts_df.unionByName(zero_count_df)
        .selectExpr("*", f"explode(sequence(1, {len(FLAGS)})) AS cutoff")
        .groupBy("cutoff")
        .agg(
            *evaluation.confusion_counts(
                predicted="deprivations >= cutoff", weight="people"
            )
        )
        .withColumns(
            {
                "headcount_pct": percent("tp + fp", "tp + fp + tn + fn", 2),
                "accuracy": metrics.pop("accuracy"),
                **{f"weighted_{name}": value for name, value in metrics.items()},
            }
        )
    )


def priority_records(spark: SparkSession, data_dir: str, one_in: int = 10) -> DataFrame:
    """Return the targeting list: the most deprived ``1 / one_in`` of scored records in each municipality.

    Records are ordered by descending score, then descending deprivation count, then record id.
    """
    star = StarSchema(spark, data_dir)
    # Negate the score and deprivation count so that every column in the sort key is ascending.
    sort_keys_df = star.facts.filter(
        "score IS NOT NULL AND municipality_sk IS NOT NULL"
    ).select(
        "municipality_sk",
        F.expr("-score AS by_score"),
        (-flags.known_deprivation_count()).alias("by_deprivations"),
        "record_id",
        "tier_sk",
    )
    order_by = ["by_score", "by_deprivations", "record_id"]
    candidates_df = ranking.with_range_block(
        sort_keys_df,
        order_by,
        ranking.choose_block_count(sort_keys_df, one_in),
        min_rows=1000,
    ).distinct()
    return (
        ranking.top_fraction_per_group(
            candidates_df, ["municipality_sk"], order_by, one_in
        )
        .join(star.dimension("municipality"), "municipality_sk")
        .join(star.dimension("tier", "tier"), "tier_sk", "left")
        .selectExpr(
            "record_id",
            "municipality_sk",
            "0 - by_score AS score",
            "-by_deprivations AS deprivations",
            "tier",
            "row_rank",
            "group_size AS candidates",
        )
    )


def intervention_impact(
    spark: SparkSession, data_dir: str, cutoff: int = POVERTY_CUTOFF
) -> DataFrame:
    """Rank deprivations per department by how many people would leave poverty if each were removed.

    Poverty is defined here as having at least ``cutoff`` deprivations, so removing one only lifts people who
    have it and are exactly at the cutoff. ``lifted_pct`` is their percentage of everyone with that deprivation.
    """
    facts_df = (
        StarSchema(spark, data_dir)
        .rows("department_code", *FLAGS)
        .filter(flags.all_flags_not_null())
    )
    flagged_df = facts_df.withColumn("at_cutoff", flags.deprivation_count() == cutoff)
    impact_df = (
        indicators.count_flags(flagged_df, "department_code", "at_cutoff")
        .groupBy("department_code", "flag_no", "indicator_code")
        .agg(
            F.expr("sum(IF(at_cutoff, affected, 0)) AS lifted"),
            F.expr("sum(affected) AS affected"),
        )
    )
    return listing.top_n_per_group(
        impact_df, "department_code", len(FLAGS), F.desc("lifted"), "flag_no"
    ).select(
        "department_code",
        "indicator_code",
        "affected",
        "lifted",
        percent("lifted", "affected", 2).alias("lifted_pct"),
        "row_rank",
    )


def joint_intervention_impact(
    spark: SparkSession,
    data_dir: str,
    package_size: int = 3,
    cutoff: int = POVERTY_CUTOFF,
) -> DataFrame:
    """Rank packages of ``package_size`` interventions by people lifted out of poverty, per department and overall.

    ``joint_only`` counts people lifted by the package but not by any single intervention in it. Packages are
    evaluated on flag patterns aggregated per department, so the fact table is scanned once and never exploded.
    """
    facts_df = (
        StarSchema(spark, data_dir)
        .rows("department_code", *FLAGS)
        .filter(flags.all_flags_not_null())
    )
    # Reduce cardinality: collapse non-poor patterns into one value, and those no package can lift into another.
    pattern_expr = f"""CASE WHEN bit_count(pattern) < {cutoff} THEN 0
        WHEN bit_count(pattern) < {cutoff + package_size} THEN pattern ELSE {flags.flag_bitmask(*FLAGS)} END AS pattern"""
    patterns_df = (
        facts_df.select("department_code", flags.pattern())
        .groupBy("department_code", F.expr(pattern_expr))
        .count()
    )
    package_masks = typed_literal(
        [flags.flag_bitmask(*subset) for subset in combinations(FLAGS, package_size)],
        "array<int>",
    )
    is_poor = f"bit_count(pattern) >= {cutoff}"
    is_lifted = f"bit_count(pattern & ~package) < {cutoff}"
    count_conditions = {
        "people": "true",
        "poor": is_poor,
        "lifted": f"{is_poor} AND {is_lifted}",
        "joint_only": f"bit_count(pattern) > {cutoff} AND {is_lifted}",
    }
    region_counts_df = (
        patterns_df.withColumn("package", F.explode(package_masks))
        .groupBy("department_code", "package")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0L)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .selectExpr(
            "*",
            "stack(2, 'department', department_code, 'all', NULL) AS (region_kind, region_code)",
        )
        .groupBy("region_kind", "region_code", F.expr("package AS pattern"))
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    # Lower flag numbers map to higher bits, so they win ties in a descending sort.
    rank_window = Window.partitionBy("region_kind", "region_code").orderBy(
        F.desc("lifted"), F.desc("pattern")
    )
    return region_counts_df.select(
        "region_kind",
        "region_code",
        flags.flag_names().alias("flag_set"),
        *count_conditions,
        percent("poor - lifted", "people", 2).alias("rate_after"),
        F.row_number().over(rank_window).alias("row_rank"),
    )
