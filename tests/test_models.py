"""Tests for features, PCA and predictive models against closed-form solutions and held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from needscope.functions.chance import held_out_copies, split_name
from needscope.jobs.model_reports import (
    classifier_report_job,
    regression_report_job,
    top_predictors,
)
from needscope.ml import demographic, evaluation
from needscope.ml.features import assign_train_test_split as weighted_split
from needscope.ml.forest import load_forest
from needscope.ml.ridge import compute_score_moments
from needscope.operators.star import StarSchema
from needscope.plans import modelling
from needscope.runtime import create_small_dataframe
from needscope.schema import FLAGS
from needscope.sources.documents import read_document
from tests.registries import fact
from tests.support import load_complete_facts, to_sorted_rows, run_sql, standardised


def solve_ridge(features, scores):
    centred = features - features.mean(axis=0)
    covariance = centred.T @ centred / len(scores)
    penalised = covariance + 0.1 / scores.std() * np.diag(covariance.diagonal())
    coefficients = np.linalg.pinv(penalised) @ centred.T @ scores / len(scores)
    return scores.mean() - features.mean(axis=0) @ coefficients, coefficients


def best_cutoff_accuracy(facts):
    flag_count = facts[list(FLAGS)].sum(axis=1)
    return 100 * max(
        ((flag_count >= cutoff) == facts.is_poor).mean()
        for cutoff in range(len(FLAGS) + 2)
    )


def full_data_forest_accuracy(spark, facts):
    table = pa.Table.from_pandas(
        facts[[*FLAGS, "is_poor", "split"]], preserve_index=False
    )
    df = VectorAssembler(inputCols=list(FLAGS), outputCol="features").transform(
        spark.createDataFrame(table)
    )
    forest = RandomForestClassifier(
        labelCol="is_poor", numTrees=50, maxDepth=8, seed=42
    )
    predictions = forest.fit(df.where("split = 'train'")).transform(
        df.where("split = 'test'")
    )
    return predictions.selectExpr("100 * avg(int(prediction = is_poor))").first()[0]


def load_split_rows(spark, data_dir, label_col):
    copy_number = F.expr(
        "row_number() OVER (PARTITION BY record_id ORDER BY record_id)"
    )
    is_test = copy_number <= held_out_copies(
        F.expr("count(*) OVER (PARTITION BY record_id)")
    )
    facts = (
        StarSchema(spark, data_dir)
        .facts.withColumn("split", split_name(is_test))
        .orderBy("record_id")
    )
    return facts.toArrow().to_pandas().dropna(subset=[*FLAGS, label_col])


def test_standardize_features_matches_numpy(spark, populated_dir):
    facts = load_complete_facts(populated_dir)
    expected = dict(zip(facts.record_id, standardised(facts), strict=True))
    keys, features = zip(
        *to_sorted_rows(modelling.standardize_features(spark, populated_dir)),
        strict=True,
    )
    assert list(keys) == sorted(expected)
    np.testing.assert_allclose(features, [expected[key] for key in keys], atol=1e-11)


def test_single_record_standardises_to_zeros(spark, registry):
    data_dir = registry(survey_facts=[fact(1, "i3"), fact(2, i1=None)])
    assert to_sorted_rows(modelling.standardize_features(spark, data_dir)) == [
        (1, [0.0] * len(FLAGS))
    ]
    assert to_sorted_rows(modelling.pca_projection(spark, data_dir)) == [
        (1, 0.0, 0.0, 0)
    ]
    assert set(
        to_sorted_rows(
            modelling.pca_components(spark, data_dir).select("eigenvalue", "explained")
        )
    ) == {(0, None)}


def test_pca_components_decompose_covariance_matrix(spark, populated_dir):
    facts = load_complete_facts(populated_dir)
    features = standardised(facts)
    components = (
        modelling.pca_components(spark, populated_dir).orderBy("component").toPandas()
    )
    axes = np.stack(components.loadings)
    np.testing.assert_allclose(axes @ axes.T, np.eye(len(FLAGS)), atol=1e-10)
    np.testing.assert_allclose(
        axes.T @ np.diag(components.eigenvalue) @ axes, np.cov(features.T), atol=1e-10
    )
    np.testing.assert_allclose(
        components.explained, components.eigenvalue / components.eigenvalue.sum()
    )
    np.testing.assert_allclose(
        components.running_explained, components.explained.cumsum()
    )
    assert components.eigenvalue.is_monotonic_decreasing
    assert all(axis[abs(axis).argmax()] > 0 for axis in axes)

    projected = facts.merge(
        modelling.pca_projection(spark, populated_dir).toPandas(),
        how="left",
        validate="m:1",
    )
    np.testing.assert_allclose(
        projected[["pc1", "pc2"]], features @ axes[:2].T, atol=1e-10
    )


def test_pca_sign_uses_lowest_flag_when_loadings_tie(spark, registry):
    data_dir = registry(survey_facts=[fact(1, "i2"), fact(2, "i10")])
    pc1 = modelling.pca_components(spark, data_dir).where("component = 1").first()
    assert (pc1.eigenvalue, pc1.loadings[1], pc1.loadings[9]) == pytest.approx(
        (2, 0.5**0.5, -(0.5**0.5))
    )


@pytest.mark.parametrize("counts", [(360, 3, 250, 19), (0, 0, 5, 2)])
def test_classification_metrics_match_mllib(spark, counts):
    outcomes = [(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 0.0)]
    rows = [
        outcome
        for outcome, count in zip(outcomes, counts, strict=True)
        for _ in range(count)
    ]
    predictions = create_small_dataframe(
        spark, rows, "is_poor double, prediction double"
    )
    confusion = predictions.agg(*evaluation.confusion_counts("prediction = 1"))
    actual = confusion.withColumns(evaluation.classification_metrics()).first()
    expected = [
        100
        * MulticlassClassificationEvaluator(
            labelCol="is_poor", metricName=name
        ).evaluate(predictions)
        for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    ]
    assert list(actual) == pytest.approx([*counts, *expected], abs=0.005)


def test_forest_report_evaluates_test_rows_and_meets_accuracy_baselines(
    spark, sample_dir, output_dir
):
    facts = load_split_rows(spark, sample_dir, "is_poor")
    report = (
        classifier_report_job(spark, sample_dir, output_dir)
        .toPandas()
        .set_index("item")
    )
    metrics = report.amount
    test_df = facts[facts.split == "test"]
    assert len(report) == 23
    assert (metrics.tp + metrics.fn, metrics.tn + metrics.fp) == (
        test_df.is_poor.sum(),
        (1 - test_df.is_poor).sum(),
    )
    assert metrics.accuracy == pytest.approx(
        100 * (metrics.tp + metrics.tn) / len(test_df), abs=0.005
    )
    assert metrics.accuracy >= best_cutoff_accuracy(facts) - 5
    assert metrics.accuracy >= full_data_forest_accuracy(spark, facts) - 1

    importances = report[report.kind == "importance"].sort_values("row_rank").amount
    assert importances.is_monotonic_decreasing
    assert importances.sum() == pytest.approx(100, abs=0.1)
    section = read_document(spark, f"{output_dir}/forest.json")["forest"]
    assert (
        section["metrics"] | section["confusion"] == metrics.drop(list(FLAGS)).to_dict()
    )
    assert section["fit_seconds"] > 0


def test_held_out_records_do_not_leak_into_training(spark, registry):
    splits = load_split_rows(
        spark, registry(survey_facts=map(fact, range(400))), "score"
    ).split
    # Only held-out records have i2 set, and only they are labelled poor without i1.
    facts = [
        (
            fact(key, "i2", is_poor=1, score=9.0)
            if split == "test"
            else fact(key, *FLAGS[: key % 2], is_poor=key % 2)
        )
        for key, split in splits.items()
    ]
    data_dir = registry(survey_facts=facts)
    forest = dict(
        classifier_report_job(spark, data_dir).select("item", "amount").collect()
    )
    ridge = dict(
        regression_report_job(spark, data_dir).select("item", "amount").collect()
    )
    assert (forest["i1"], forest["i2"], forest["accuracy"], ridge["i2"]) == (
        100,
        0,
        0,
        0,
    )


@pytest.mark.parametrize("verdict", [0, 1])
def test_single_class_forest_has_no_splits(spark, registry, verdict):
    data_dir = registry(
        survey_facts=[
            fact(key, *FLAGS[: key % 4], is_poor=verdict) for key in range(40)
        ]
    )
    metrics = dict(
        classifier_report_job(spark, data_dir).select("item", "amount").collect()
    )
    assert metrics["accuracy"] == 100
    assert {metrics[flag] for flag in FLAGS} == {0}


def test_predictions_match_saved_forest(spark, small_dir, output_dir):
    records = load_complete_facts(small_dir).drop_duplicates()
    predictions = modelling.poverty_predictions(spark, small_dir, output_dir).toPandas()
    scored = records.merge(predictions, validate="1:1")
    assert len(scored) == len(records) == len(predictions)
    assert (scored.is_poor.isna() == (scored.split == "unlabelled")).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    test_df = scored[scored.split == "test"]
    assert (
        100 * (test_df.prediction == test_df.is_poor).mean()
        >= best_cutoff_accuracy(test_df) - 5
    )

    model = load_forest(spark, output_dir)
    assert (model.getNumTrees, max(tree.depth for tree in model.trees)) == (50, 8)
    for _, record in scored.sample(20, random_state=1).iterrows():
        assert (
            model.predictProbability(Vectors.dense(record[list(FLAGS)].tolist()))[1]
            == record.probability
        )


def test_regression_report_matches_closed_form_on_fact_rows(
    spark, populated_dir, output_dir
):
    facts = load_split_rows(spark, populated_dir, "score")
    features = standardised(facts)
    scores = facts.score.to_numpy()
    train_mask = (facts.split == "train").to_numpy()
    intercept, coefficients = solve_ridge(features[train_mask], scores[train_mask])
    errors = (scores - intercept - features @ coefficients)[~train_mask]
    expected = dict(zip(FLAGS, coefficients, strict=True)) | {
        "intercept": intercept,
        "rmse": np.mean(errors**2) ** 0.5,
        "mae": np.mean(abs(errors)),
        "r2": 1 - np.mean(errors**2) / scores[~train_mask].var(),
    }
    report = (
        regression_report_job(spark, populated_dir, output_dir)
        .toPandas()
        .set_index("item")
    )
    assert report.amount.to_dict() == pytest.approx(expected, abs=0.0000501)
    ranked = report.dropna(subset="row_rank").sort_values("row_rank")
    assert list(ranked.index) == sorted(
        FLAGS, key=lambda flag: -abs(report.amount[flag])
    )
    section = read_document(spark, f"{output_dir}/regression.json")["regression"]
    assert [entry["indicator"] for entry in section["coefficients"]] == list(
        ranked.index
    )
    assert section["fit_seconds"] > 0


def test_held_out_errors_match_full_fit_with_heavily_duplicated_record(
    spark, small_dir, registry
):
    rows = run_sql(
        small_dir, f"FROM survey_facts WHERE score + {' + '.join(FLAGS)} IS NOT NULL"
    ).to_pylist()
    data_dir = registry(survey_facts=rows + rows[:1] * (len(rows) // 2))
    facts = load_complete_facts(data_dir)
    intercept, coefficients = solve_ridge(standardised(facts), facts.score.to_numpy())
    errors = facts.score - intercept - standardised(facts) @ coefficients
    rmse = (errors**2).mean() ** 0.5
    metrics = dict(
        regression_report_job(spark, data_dir).select("item", "amount").collect()
    )
    assert (metrics["rmse"], metrics["mae"]) == pytest.approx(
        (rmse, errors.abs().mean()), abs=8 * rmse / len(facts) ** 0.5
    )


def test_score_predictions_match_closed_form_on_deduplicated_records(
    spark, populated_dir
):
    records = load_complete_facts(populated_dir).drop_duplicates()
    predictions = modelling.score_predictions(spark, populated_dir).toPandas()
    scored = records.merge(predictions, validate="1:1")
    assert len(scored) == len(records) == len(predictions)
    assert (scored.score.isna() == (scored.split == "unlabelled")).all()
    train_df = scored[scored.split == "train"]
    intercept, coefficients = solve_ridge(
        train_df[list(FLAGS)].to_numpy(), train_df.score.to_numpy()
    )
    np.testing.assert_allclose(
        scored.predicted, intercept + scored[list(FLAGS)] @ coefficients, atol=1e-9
    )
    np.testing.assert_allclose(scored.residual, scored.score - scored.predicted)


def test_constant_score_yields_constant_predictions(spark, registry):
    data_dir = registry(
        survey_facts=[
            fact(key, "i15", *FLAGS[: key % 3], score=0.1) for key in range(30)
        ]
    )
    predicted = [
        row.predicted for row in modelling.score_predictions(spark, data_dir).collect()
    ]
    assert predicted == pytest.approx([0.1] * 30)


@pytest.mark.parametrize("job", [classifier_report_job, regression_report_job])
def test_model_report_raises_without_training_records(spark, empty_dir, job):
    with pytest.raises(ValueError, match="no training records"):
        job(spark, empty_dir)


@pytest.mark.parametrize(
    "query",
    [
        modelling.standardize_features,
        modelling.pca_projection,
        modelling.poverty_predictions,
        modelling.score_predictions,
        modelling.demographic_poverty_model,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(
    spark, empty_dir, awkward_dir, query
):
    result = query(spark, empty_dir)
    assert (result.collect(), result.dtypes) == ([], query(spark, awkward_dir).dtypes)


def test_demographic_model_meets_area_and_education_baseline(spark, populated_dir):
    features = [
        "sex",
        "age",
        "literacy",
        "education",
        "pension",
        "activity",
        "area",
        "department",
    ]
    labelled_sql = f"SELECT DISTINCT record_id, person_sk, is_poor, {', '.join(features)} FROM wide_facts WHERE is_poor >= 0"
    records = (
        run_sql(populated_dir, labelled_sql)
        .to_pandas()
        .fillna({"area": "?", "education": "?"})
    )
    predictions = modelling.demographic_poverty_model(spark, populated_dir).toPandas()
    scored = records.merge(predictions, validate="1:1")
    assert len(scored) == len(records) == len(predictions)
    assert scored.probability.between(0, 1).all()
    assert scored.groupby("person_sk").split.nunique().max() == 1
    assert scored.groupby(features, dropna=False).probability.nunique().max() == 1

    train_df = scored[scored.split == "train"]
    test_df = scored[scored.split == "test"]
    assert 0.15 <= len(test_df) / len(scored) <= 0.25
    rates = train_df.groupby(["area", "education"]).is_poor.mean().rename("rate")
    baseline = test_df.join(rates, on=["area", "education"]).rate.fillna(
        train_df.is_poor.mean()
    )
    brier_score_diff = (
        (test_df.probability - test_df.is_poor) ** 2 - (baseline - test_df.is_poor) ** 2
    ).mean()
    assert brier_score_diff <= 0.2 / len(test_df) ** 0.5


def test_demographic_model_predicts_low_risk_without_positive_labels(spark, registry):
    data_dir = registry(survey_facts=[fact(key, person_sk=None) for key in range(50)])
    assert all(
        row.probability < 0.05
        for row in modelling.demographic_poverty_model(spark, data_dir).collect()
    )


def test_scorecard_learns_separate_weight_per_free_text_category(spark):
    attributes = [
        f"int(NULL) AS {name}" for name in demographic.ATTRIBUTES if name != "activity"
    ]
    attributes += ["concat('trade ', id) AS activity"]
    people = spark.range(1000).selectExpr("id", "int(id % 2) AS is_poor", *attributes)
    records = demographic.with_categories(people)
    scored = demographic.fit_scorecard(records.where("id < 600")).scored(records)
    risks = scored.groupBy(F.expr("IF(id < 600, is_poor, 0.5D)")).agg(
        F.collect_set(F.round("probability", 9))
    )
    [(_, [not_poor]), (_, [unseen]), (_, [poor])] = to_sorted_rows(risks)
    assert not_poor < unseen < poor


@pytest.mark.parametrize("job", [classifier_report_job, regression_report_job])
def test_model_report_is_independent_of_file_layout(spark, awkward_dir, tmp_path, job):
    StarSchema(spark, awkward_dir).facts.repartition(3).write.parquet(
        f"{tmp_path}/survey_facts.parquet"
    )
    assert to_sorted_rows(job(spark, str(tmp_path))) == to_sorted_rows(
        job(spark, awkward_dir)
    )


def test_score_moments_have_two_rows_per_pattern_regardless_of_score_cardinality(
    spark, registry
):
    facts = [fact(key, *FLAGS[: key % 3], score=key / 7) for key in range(500)]
    split_df = weighted_split(
        StarSchema(spark, registry(survey_facts=facts + facts[:50])).facts, "score"
    )
    counts = [
        row.people for row in compute_score_moments(split_df, "held_out").collect()
    ]
    assert (len(counts), sum(counts)) == (6, 550)


def test_rerun_overwrites_saved_forest_and_supports_unsharded_bootstrap(
    spark, registry, output_dir
):
    for label, shards in [(0, 16), (1, None)]:
        data_dir = registry(
            survey_facts=[
                fact(key, *FLAGS[: key % 2], is_poor=label) for key in range(60)
            ]
        )
        predictions = modelling.poverty_predictions(
            spark, data_dir, output_dir, bootstrap_shards=shards
        )
        assert {row.prediction for row in predictions.collect()} == {label}


def test_top_predictors_match_highest_feature_importances(spark, awkward_dir):
    report = (
        classifier_report_job(spark, awkward_dir)
        .where("kind = 'importance'")
        .orderBy("row_rank")
        .collect()
    )
    rows = to_sorted_rows(top_predictors(spark, awkward_dir))
    ranks, names, labels, importances, cumulative, relative = zip(*rows, strict=True)
    catalog = dict(
        to_sorted_rows(
            run_sql(
                awkward_dir,
                "SELECT indicator_code, indicator_label FROM indicator_catalog",
            )
        )
    )
    expected = [row.amount for row in report]
    assert (ranks, names) == (
        (1, 2, 3, 4, 5, 6),
        (*(row.item for row in report[:5]), "rest"),
    )
    assert labels == tuple(map(catalog.get, names))
    assert importances == pytest.approx([*expected[:5], sum(expected[5:])])
    assert cumulative == pytest.approx(np.cumsum(importances))
    assert relative == pytest.approx(
        [*(100 * value / expected[0] for value in expected[:5]), None], abs=0.0501
    )
