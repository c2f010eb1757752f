"""Vulnerability segmentation: profiling and refining the stored clusters, and evaluating alternatives."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.arithmetic import round_half_up, safe_divide
from needscope.ml import kmeans, kmodes
from needscope.ml.features import weighted_patterns
from needscope.operators import frequencies, indicators, listing
from needscope.operators.listing import window_aggregate
from needscope.operators.star import StarSchema
from needscope.runtime import run_concurrently, create_small_dataframe


def cluster_tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the stored clusters and official tiers: majority tier, purity and Cramer's V."""
    columns = ("stored_cluster", "tier")
    contingency_df = frequencies.build_contingency_table(
        StarSchema(spark, data_dir).rows(*columns), *columns
    )
    return frequencies.compute_agreement_metrics(
        contingency_df, *columns
    ).withColumnsRenamed({"majority": "majority_tier", "purity": "cluster_purity"})


def cluster_signatures(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the deprivations in each stored cluster whose prevalence most exceeds the overall prevalence."""
    star = StarSchema(spark, data_dir)
    clustered_df = star.facts.filter(flags.all_flags_not_null()).filter(
        "stored_cluster IS NOT NULL"
    )
    overall_totals = [
        window_aggregate(F.sum(name), "flag_no") for name in ("affected", "known")
    ]
    means_df = (
        indicators.count_flags(clustered_df, "stored_cluster")
        .withColumns(
            {
                "cluster_mean": round_half_up(safe_divide("affected", "known"), 3),
                "overall_mean": round_half_up(safe_divide(*overall_totals), 3),
            }
        )
        .withColumn("excess", round_half_up("cluster_mean - overall_mean", 3))
    )
    top_indicators_df = listing.top_n_per_group(
        means_df, "stored_cluster", count, F.desc("excess"), "flag_no"
    )
    return indicators.with_indicator_labels(top_indicators_df, star.catalog).select(
        "stored_cluster",
        "row_rank",
        "indicator_code",
        "indicator_label",
        "cluster_mean",
        "overall_mean",
        "excess",
    )


def refine_stored_clusters(
    spark: SparkSession, data_dir: str, max_iterations: int = kmeans.MAX_ITERATIONS
) -> DataFrame:
    """Refine the stored clusters with k-means, preserving cluster IDs, and return reassignment counts and costs."""
    patterns_df = weighted_patterns(StarSchema(spark, data_dir).facts, "stored_cluster")
    return (
        kmeans.refine_clusters(
            patterns_df, kmeans.compute_stored_centroids(patterns_df), max_iterations
        )
        .groupBy("stored_cluster", "segment")
        .agg(F.expr("sum(people) AS people"), F.expr("sum(people * distance) AS cost"))
        .filter("cost IS NOT NULL")
    )


def choose_k(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = range(2, 9),
    num_starts: int = kmeans.NUM_STARTS,
) -> DataFrame:
    """Return the k-means cost (for the elbow method) and silhouette for each k, marking the highest silhouette."""
    patterns_df = weighted_patterns(StarSchema(spark, data_dir).facts)
    centroids_by_k = kmeans.fit_centroids(patterns_df, sizes, num_starts)

    def evaluate_k(k: int) -> dict:
        centroids = centroids_by_k[k]
        assigned_df = centroids.assign(patterns_df).withColumnRenamed(
            "distance", "to_centre"
        )
        silhouette_df = kmeans.with_silhouette(
            assigned_df, centroids.scaler, kmeans.collect_segment_stats(assigned_df)
        )
        metrics = silhouette_df.agg(
            kmeans.total_cost("to_centre"), kmeans.mean_silhouette()
        ).first()
        return {
            "k": k,
            "centres": list(centroids.points.values()),
            **metrics.asDict(),
            "chosen": False,
        }

    candidates = run_concurrently(
        spark, [partial(evaluate_k, k) for k in sorted(sizes)]
    )
    max(candidates, key=lambda candidate: candidate["silhouette"] or 0)["chosen"] = True
    schema = "k int, centres array<array<double>>, cost double, silhouette double, chosen boolean"
    return create_small_dataframe(spark, candidates, schema)


def hamming_segments(
    spark: SparkSession, data_dir: str, segments: int = kmeans.NUM_SEGMENTS
) -> DataFrame:
    """Cluster deprivation patterns with k-modes, using Hamming distance because the flags are binary."""
    patterns_df = weighted_patterns(StarSchema(spark, data_dir).facts)
    return (
        kmodes.assign(patterns_df, kmodes.fit_modes(patterns_df, segments))
        .groupBy("segment", F.expr("mode AS pattern"))
        .agg(
            F.expr("sum(people) AS people"),
            F.expr("sum(people * distance) AS mismatches"),
        )
        .select("segment", flags.profile().alias("profile"), "people", "mismatches")
    )
