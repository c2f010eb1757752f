"""Feature engineering, train/test splitting, PCA and record-level predictions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.chance import SEED, TEST_FRACTION, is_held_out, split_name
from needscope.ml import demographic, forest, pca, ridge
from needscope.ml.features import FlagScaler, generate_all_patterns, raw_features
from needscope.operators import frequencies, indicators, listing
from needscope.operators.star import StarSchema
from needscope.runtime import (
    checkpoint_to_shared_dir,
    create_small_dataframe,
    staged,
    new_work_dir,
)
from needscope.schema import FLAGS, PERSON_FIELDS

# Attributes included in the feature ranking in addition to the flags.
SOCIAL_FEATURES = (*PERSON_FIELDS, "area", "municipality_code")


def _complete_records(facts_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``record_id``, ``pattern`` and ``columns`` for records with no null flags."""
    return (
        facts_df.filter(flags.all_flags_not_null())
        .select("record_id", flags.pattern(), *columns)
        .distinct()
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the flags and social attributes by information gain, in bits, on the poverty label."""
    star = StarSchema(spark, data_dir)
    has_label = "is_poor IS NOT NULL"
    social_counts_df = frequencies.value_counts(
        star.rows(*SOCIAL_FEATURES, "is_poor").filter(has_label),
        SOCIAL_FEATURES,
        by=["is_poor"],
    )
    # Derive each flag's 1, 0 and null counts from two sums, avoiding the dimension join and a groupBy per flag.
    flag_stack_expr = "stack(3, '1', affected, '0', known - affected, NULL, total - known) AS (bucket, people)"
    flag_counts_df = (
        star.facts.filter(has_label)
        .groupBy("is_poor")
        .agg(F.expr("count(*) AS total"), indicators.flag_counts_agg())
        .selectExpr("is_poor", "total", "inline(flags)")
        .selectExpr("indicator_code AS variable_name", "is_poor", flag_stack_expr)
        .filter("people > 0")
    )
    feature_rows = [
        {"variable_name": name, "place": index}
        for index, name in enumerate(FLAGS + SOCIAL_FEATURES)
    ]
    gains_df = create_small_dataframe(
        spark, feature_rows, "variable_name string, place int"
    ).join(
        frequencies.information_gain(
            flag_counts_df.unionByName(social_counts_df), "is_poor"
        ),
        "variable_name",
        "left",
    )
    return listing.with_row_rank(
        gains_df, F.desc("information_gain"), "place"
    ).selectExpr(
        "variable_name AS feature",
        "coalesce(categories, 0) AS categories",
        "coalesce(information_gain, 0) AS information_gain",
        "gain_ratio",
        "row_rank",
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags as a standardized feature vector for each record with no null flags."""
    facts_df = StarSchema(spark, data_dir).facts
    scaler = FlagScaler.fit(
        indicators.count_patterns(facts_df.filter(flags.all_flags_not_null()))
    )
    return _complete_records(facts_df).select(
        "record_id", scaler.features().alias("features")
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each record to 'train' or 'test', using the same deterministic split as the predictions."""
    records_df = StarSchema(spark, data_dir).rows("record_id").distinct()
    return records_df.withColumn(
        "split", split_name(is_held_out(share=test_share, seed=seed))
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the flags, with loadings and explained variance."""
    components = pca.fit_components(StarSchema(spark, data_dir).facts)
    cumulative_variance = np.cumsum(components.variances)
    total_variance = cumulative_variance[-1]
    component_rows = [
        {
            "component": index + 1,
            "eigenvalue": variance,
            "explained": variance / total_variance if total_variance else None,
            "running_explained": (
                cumulative_variance[index] / total_variance if total_variance else None
            ),
            "loadings": components.axes[index],
        }
        for index, variance in enumerate(components.variances)
    ]
    schema = "component int, eigenvalue double, explained double, running_explained double, loadings array<double>"
    return create_small_dataframe(spark, component_rows, schema)


def pca_projection(spark: SparkSession, data_dir: str, axes: int = 2) -> DataFrame:
    """Project each record onto the leading principal components, keeping its cluster for scatter plots."""
    facts_df = StarSchema(spark, data_dir).facts
    components = pca.fit_components(facts_df)
    projections = [
        components.scaler.projection(axis).alias(f"pc{number}")
        for number, axis in enumerate(components.axes[:axes], 1)
    ]
    return _complete_records(facts_df, "stored_cluster").select(
        "record_id", *projections, "stored_cluster"
    )


def poverty_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    bootstrap_shards: int | None = forest.BOOTSTRAP_SHARDS,
) -> DataFrame:
    """Fit the poverty random forest, save it as the current model in ``model_dir``, and score the records.

    Unlabelled records are also scored, as the model's purpose is to impute missing labels. Records with the same
    flags and label are bootstrapped in at most ``bootstrap_shards`` shards, or individually if it is ``None``.
    """
    model_dir = model_dir or new_work_dir(spark, "poverty-forest")
    records_df = staged(
        _complete_records(StarSchema(spark, data_dir).facts, "is_poor"), "records"
    )
    if records_df.isEmpty():
        return create_small_dataframe(
            spark,
            [],
            "record_id bigint, is_poor int, split string, probability double, prediction int",
        )
    train_df = records_df.filter(F.isnotnull("is_poor") & ~is_held_out())
    counts_df = checkpoint_to_shared_dir(
        train_df.groupBy("pattern", "is_poor").agg(F.expr("count(*) AS people"))
    )
    forest.save_forest(
        spark, forest.fit_forest(counts_df, raw_features(), bootstrap_shards), model_dir
    )

    # Run inference once per possible pattern (a fixed 32,768 rows) instead of once per record.
    model = forest.load_forest(spark, model_dir)
    predictions_df = forest.with_prediction(
        generate_all_patterns(spark), model, raw_features()
    )
    return records_df.join(F.broadcast(predictions_df), "pattern", "left").select(
        "record_id",
        "is_poor",
        split_name(is_held_out(), "is_poor").alias("split"),
        "probability",
        "prediction",
    )


def score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores with ridge regression, to impute missing scores and identify those the flags don't explain."""
    records_df = staged(
        _complete_records(StarSchema(spark, data_dir).facts, "score"), "records"
    )
    if records_df.isEmpty():
        return create_small_dataframe(
            spark,
            [],
            "record_id bigint, score double, split string, predicted double, residual double",
        )
    train_df = records_df.filter(F.isnotnull("score") & ~is_held_out()).withColumn(
        "people", F.lit(1)
    )
    model = ridge.fit_ridge(ridge.compute_score_moments(train_df))
    return records_df.select(
        "record_id",
        "score",
        split_name(is_held_out(), "score").alias("split"),
        model.predicted().alias("predicted"),
    ).selectExpr("*", "score - predicted AS residual")


def demographic_poverty_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled record's poverty probability from demographic and geographic attributes.

    This estimate is available before an interview. No person appears in both the training and test sets.
    """
    facts_df = StarSchema(spark, data_dir).rows(
        "record_id", "person_sk", "is_poor", *demographic.ATTRIBUTES
    )
    features_df = demographic.with_split_bucket(
        demographic.with_categories(facts_df.filter("is_poor IS NOT NULL"))
    )
    records_df = staged(features_df.drop("person_sk").distinct(), "judged-records")
    is_test = demographic.in_test_buckets(records_df)
    scorecard = demographic.fit_scorecard(records_df.filter(~is_test))
    return scorecard.scored(records_df).select(
        "record_id", "is_poor", split_name(is_test).alias("split"), "probability"
    )
