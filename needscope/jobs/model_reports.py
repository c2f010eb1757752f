"""Fit the segmentation, classification and regression models and report on each as a section of a JSON document."""

import time
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.arithmetic import round_half_up, percent, safe_divide
from needscope.ml import evaluation, forest, kmeans, ridge
from needscope.ml.features import FlagScaler, assign_train_test_split
from needscope.operators import indicators, listing, measures
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.star import StarSchema
from needscope.runtime import (
    checkpoint_to_shared_dir,
    run_concurrently,
    create_small_dataframe,
    new_work_dir,
)
from needscope.schema import FLAGS
from needscope.sources.documents import records, write_document

Model = TypeVar("Model")

# The flags whose means describe a segment in the report.
PROFILED_FLAGS = FLAGS[:5]

_METRIC_SCHEMA = "kind string, item string, amount double, row_rank int"


def build_kmeans_section(
    star: StarSchema, num_segments: int = kmeans.NUM_SEGMENTS
) -> dict:
    """Fit k-means on facts with no null flags and return the cost, segment profiles and counts per tier."""
    complete_facts = star.rows("tier", *MEASURE_INPUT_COLUMNS, *FLAGS).filter(
        flags.all_flags_not_null()
    )
    patterns = checkpoint_to_shared_dir(
        measures.tally(complete_facts, "tier", flags.pattern())
    )
    centroids, fit_seconds = _time_fit(
        lambda: kmeans.fit_centroids(patterns, [num_segments])[num_segments]
    )

    assigned = centroids.assign(patterns)
    flag_means = {
        f"avg_{flag}": round_half_up(
            safe_divide(f"sum(people * {flags.flag_bit_sql(flag)})", "sum(people)"), 3
        )
        for flag in PROFILED_FLAGS
    }
    by_segment = (
        assigned.groupBy("segment")
        .agg(
            kmeans.total_cost(),
            *(mean.alias(name) for name, mean in flag_means.items()),
            *measures.rollup_aggregates(),
        )
        .select(
            "segment",
            "people",
            measures.avg_score().alias("avg_score"),
            measures.verdict_rate().alias("poor_pct"),
            *flag_means,
            "cost",
        )
        .orderBy("segment")
    )
    by_tier = (
        assigned.groupBy("segment", "tier")
        .agg(F.expr("sum(people) AS tier_people"))
        .orderBy("segment", "tier")
    )
    profiles, tier_counts = run_concurrently(
        complete_facts.sparkSession,
        [lambda: records(by_segment), lambda: records(by_tier)],
    )
    return {
        "k": num_segments,
        "records": centroids.scaler.people,
        "cost": round(sum(profile["cost"] for profile in profiles), 2),
        "fit_seconds": fit_seconds,
        "centres": list(centroids.points.values()),
        "profiles": profiles,
        "tier_counts": tier_counts,
    }


def build_forest_section(
    facts: DataFrame, bootstrap_shards: int | None = forest.BOOTSTRAP_SHARDS
) -> dict:
    """Train the random forest poverty classifier and return test metrics, confusion counts and feature importances."""
    split_df = assign_train_test_split(facts, "is_poor")
    pattern_counts = checkpoint_to_shared_dir(
        split_df.groupBy("pattern", "is_poor", "held_out").agg(
            F.expr("sum(people) AS people")
        )
    )
    pattern_counts = pattern_counts.filter("people > 0")
    scaler = FlagScaler.fit(pattern_counts)
    model, fit_seconds = _time_fit(
        lambda: forest.fit_forest(
            pattern_counts.filter("NOT held_out"), scaler.features(), bootstrap_shards
        )
    )

    metrics = evaluation.classification_metrics()
    metrics_row = (
        forest.with_prediction(
            pattern_counts.filter("held_out"), model, scaler.features()
        )
        .agg(*evaluation.confusion_counts("prediction = 1", weight="people"))
        .withColumns(metrics)
        .first()
    )
    return {
        "records": scaler.people,
        "fit_seconds": fit_seconds,
        "metrics": {name: metrics_row[name] for name in metrics},
        "confusion": {name: metrics_row[name] for name in evaluation.CONFUSION_CELLS},
        "importances": _rank_by_magnitude(
            100 * model.featureImportances.toArray(), digits=2
        ),
    }


def build_regression_section(facts: DataFrame) -> dict:
    """Fit a ridge regression of the score and return its test metrics and standardised coefficients."""
    split_df = assign_train_test_split(facts, "score")
    moments = ridge.compute_score_moments(split_df, "held_out")
    scaler = FlagScaler.fit(moments)
    model, fit_seconds = _time_fit(
        lambda: ridge.fit_ridge(moments.filter("NOT held_out"))
    )

    predictions = split_df.filter("held_out").withColumn("predicted", model.predicted())
    metrics = predictions.agg(
        *evaluation.regression_metrics("score", "predicted", weight="people")
    ).first()
    intercept, coefficients = model.standardised(scaler)
    return {
        "records": scaler.people,
        "fit_seconds": fit_seconds,
        "metrics": metrics.asDict(),
        "intercept": round(intercept, 4),
        "coefficients": _rank_by_magnitude(coefficients, digits=4),
    }


def segmentation_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find four vulnerability segments and publish their cost, profiles and distribution of official tiers."""
    section = build_kmeans_section(StarSchema(spark, data_dir))
    _publish_section(spark, output_dir, "kmeans", section)
    profiles = {profile["segment"]: profile for profile in section["profiles"]}
    rows = [
        profiles[count["segment"]]
        | count
        | {"centre": section["centres"][count["segment"]], "cost": section["cost"]}
        for count in section["tier_counts"]
    ]
    metric_columns = (
        "avg_score",
        "poor_pct",
        *(f"avg_{flag}" for flag in PROFILED_FLAGS),
        "cost",
    )
    schema = "segment int, tier string, tier_people bigint, centre array<double>, people bigint"
    return create_small_dataframe(
        spark, rows, ", ".join([schema, *(f"{name} double" for name in metric_columns)])
    )


def classifier_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bootstrap_shards: int | None = forest.BOOTSTRAP_SHARDS,
) -> DataFrame:
    """Train the random forest and publish its test metrics, confusion matrix and feature importances.

    For bootstrap sampling, people with the same flags and label are grouped into at most ``bootstrap_shards``
    shards. With ``None``, each person is sampled individually.
    """
    section = build_forest_section(StarSchema(spark, data_dir).facts, bootstrap_shards)
    _publish_section(spark, output_dir, "forest", section)
    rows = [
        *_metric_rows("confusion", section["confusion"]),
        *_metric_rows("metric", section["metrics"]),
        *_ranked_metric_rows("importance", section["importances"]),
    ]
    return create_small_dataframe(spark, rows, _METRIC_SCHEMA)


def top_predictors(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    bootstrap_shards: int | None = forest.BOOTSTRAP_SHARDS,
) -> DataFrame:
    """Return the ``top_n`` deprivation flags by feature importance, with labels and cumulative percentages.

    The remaining flags are aggregated into a ``rest`` row. The random forest is the same as in
    ``classifier_report_job``, so both report the same importances.
    """
    star = StarSchema(spark, data_dir)
    importances = build_forest_section(star.facts, bootstrap_shards)["importances"]
    ranked_df = (
        create_small_dataframe(
            spark, _ranked_metric_rows("importance", importances), _METRIC_SCHEMA
        )
        .groupBy(
            F.expr(f"IF(row_rank <= {top_n}, item, NULL) AS indicator_code"),
            F.expr(f"least(row_rank, {top_n + 1}) AS row_rank"),
        )
        .agg(F.expr("sum(round(100 * amount)) AS hundredths"))
    )
    top_importance = listing.window_aggregate(F.expr("min_by(hundredths, row_rank)"))
    return indicators.with_indicator_labels(ranked_df, star.catalog).select(
        "row_rank",
        F.expr("coalesce(indicator_code, 'rest') AS contributor"),
        "indicator_label",
        F.expr("hundredths / 100 AS importance"),
        (F.sum("hundredths").over(Window.orderBy("row_rank")) / 100).alias(
            "running_pct"
        ),
        F.when(
            F.isnotnull("indicator_code"), percent("hundredths", top_importance, 1)
        ).alias("relative_pct"),
    )


def regression_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge regression of the poverty score and publish its test metrics and coefficients."""
    section = build_regression_section(StarSchema(spark, data_dir).facts)
    _publish_section(spark, output_dir, "regression", section)
    rows = [
        *_ranked_metric_rows("coefficient", section["coefficients"]),
        *_metric_rows("intercept", {"intercept": section["intercept"]}),
        *_metric_rows("metric", section["metrics"]),
    ]
    return create_small_dataframe(spark, rows, _METRIC_SCHEMA)


def _time_fit(fit: Callable[[], Model]) -> tuple[Model, float]:
    start_time = time.perf_counter()
    return fit(), round(time.perf_counter() - start_time, 2)


def _rank_by_magnitude(values: Iterable[float], digits: int) -> list[dict]:
    """Return one record per flag, sorted by descending absolute rounded value. Ties stay in flag order."""
    entries = [
        {"indicator": flag, "value": round(float(value), digits) or 0.0}
        for flag, value in zip(FLAGS, values, strict=True)
    ]
    return sorted(entries, key=lambda entry: -abs(entry["value"]))


def _publish_section(
    spark: SparkSession, output_dir: str | None, name: str, section: dict
) -> None:
    write_document(
        spark, f"{output_dir or new_work_dir(spark, name)}/{name}.json", {name: section}
    )


def _metric_rows(kind: str, metrics: dict[str, float]) -> list[dict]:
    return [
        {"kind": kind, "item": name, "amount": value} for name, value in metrics.items()
    ]


def _ranked_metric_rows(kind: str, entries: list[dict]) -> list[dict]:
    return [
        {
            "kind": kind,
            "item": entry["indicator"],
            "amount": entry["value"],
            "row_rank": rank,
        }
        for rank, entry in enumerate(entries, 1)
    ]
