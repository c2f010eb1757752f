"""A random forest that predicts the poverty label from the flags."""

import json
import uuid

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions.chance import SEED
from needscope.ml.features import repartition_for_fit
from needscope.runtime import get_shuffle_partitions
from needscope.sources.files import FileSystemClient

# Hyperparameters of the published forest.
TREES = 50
MAX_DEPTH = 8

# Maximum number of shards per (pattern, label) group for bootstrap sampling.
BOOTSTRAP_SHARDS = 16

_PEOPLE_PER_BUCKET = 10_000
_POINTER_FILE = "current.json"

# Declare both classes, so that the model outputs a poverty probability even if only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit_forest(
    counts: DataFrame,
    features: Column,
    bootstrap_shards: int | None = BOOTSTRAP_SHARDS,
    num_trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> RandomForestClassificationModel:
    """Fit on ``people`` counts per ``pattern`` and ``is_poor``; ``features`` is an array derived from the pattern.

    Each tree is trained on a bootstrap sample. With one row per group, a tree would sample all of the group's
    people or none, so each group is split into up to ``bootstrap_shards`` equal shards that are sampled
    independently and sum to its weight. With ``None`` every person is sampled individually. This is the
    standard bootstrap, but its cost grows with the size of the registry.
    """
    if counts.isEmpty():
        raise ValueError("There are no training records with a verdict and all flags")
    if bootstrap_shards is None:
        weighted_df = _expand_to_person_rows(counts)
    else:
        num_shards_sql = f"int(least(people, {bootstrap_shards}))"
        weight_sql = f"explode(array_repeat(people / {num_shards_sql}, {num_shards_sql})) AS weight"
        weighted_df = repartition_for_fit(counts, "is_poor").selectExpr("*", weight_sql)
    label = F.expr("double(is_poor)").alias("label", metadata=_BINARY_LABEL_METADATA)
    train_df = weighted_df.select(
        array_to_vector(features).alias("features"), label, "weight"
    )
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, weightCol="weight"
    ).fit(train_df)


def with_prediction(
    patterns: DataFrame, model: RandomForestClassificationModel, features: Column
) -> DataFrame:
    """Add the forest's poverty ``probability`` and 0/1 ``prediction`` for each ``pattern``."""
    scored_df = model.transform(
        patterns.withColumn("features", array_to_vector(features))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored_df.select(
        *patterns.columns, probability.alias("probability")
    ).selectExpr("*", "int(probability > 0.5) AS prediction")


def save_forest(
    spark: SparkSession, model: RandomForestClassificationModel, model_dir: str
) -> None:
    """Save a model to a new version directory, and only then update the pointer file that ``load_forest`` reads."""
    version = uuid.uuid4().hex
    model.save(f"{model_dir}/{version}")
    FileSystemClient(spark).write_text(
        f"{model_dir}/{_POINTER_FILE}", json.dumps({"version": version})
    )


def load_forest(spark: SparkSession, model_dir: str) -> RandomForestClassificationModel:
    """Load the most recently saved model from ``model_dir``."""
    version = json.loads(
        FileSystemClient(spark).read_text(f"{model_dir}/{_POINTER_FILE}")
    )["version"]
    return RandomForestClassificationModel.load(f"{model_dir}/{version}")


def _expand_to_person_rows(counts: DataFrame) -> DataFrame:
    """Explode to one row of ``weight`` 1 per person, bucketing first to spread large groups across tasks."""
    buckets = counts.selectExpr(
        "*", f"explode(sequence(0, people - 1, {_PEOPLE_PER_BUCKET})) AS first"
    )
    key_cols = ("pattern", "is_poor", "first")
    partitioned_df = buckets.repartition(
        get_shuffle_partitions(counts.sparkSession), *key_cols
    ).sortWithinPartitions(*key_cols)
    return partitioned_df.selectExpr(
        "*",
        f"explode(array_repeat(1D, int(least(people - first, {_PEOPLE_PER_BUCKET})))) AS weight",
    )
