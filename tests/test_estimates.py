"""Tests that approximate aggregates, samples and splits stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from needscope.plans import modelling, municipalities, population
from needscope.runtime import session_settings
from tests.registries import fact
from tests.support import to_sorted_rows, run_sql


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    scores_sql = """SELECT municipality_sk, list(score) FROM survey_facts JOIN dim_municipality USING (municipality_sk)
                WHERE score IS NOT NULL GROUP BY ALL"""
    scores_by_key = {
        key: np.array(scores)
        for key, scores in to_sorted_rows(run_sql(data_dir, scores_sql))
    }
    actual = to_sorted_rows(municipalities.approx_score_quartiles(spark, data_dir))
    assert [row[0] for row in actual] == list(scores_by_key)
    for key, count, min_score, *quartiles, max_score in actual:
        scores = scores_by_key[key]
        assert (count, min_score, max_score) == (
            len(scores),
            scores.min(),
            scores.max(),
        )
        for quantile, value in zip([0.25, 0.5, 0.75], quartiles, strict=True):
            assert (scores <= value).sum() >= (quantile - 0.01) * count - 1
            assert (scores < value).sum() <= (quantile + 0.01) * count + 1


def test_approx_distinct_persons_is_within_five_percent(spark, data_dir):
    counts_sql = """
        SELECT department_code, year_label, count(*), count(DISTINCT person_sk),
               count(DISTINCT person_sk) FILTER (is_poor = 1)
        FROM (SELECT *, unnest(['all', coalesce(survey_year::VARCHAR, 'unknown')]) AS year_label FROM wide_facts)
        GROUP BY ALL"""
    actual = to_sorted_rows(population.approx_distinct_persons(spark, data_dir))
    for estimated, exact in zip(
        actual, to_sorted_rows(run_sql(data_dir, counts_sql)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05)


def test_stratified_sample_has_exact_size_per_stratum(spark, data_dir):
    strata_sql = """SELECT municipality_sk, area_sk, count(DISTINCT record_id) AS n, n / ceil(n / 10), ceil(n / 10)
                FROM survey_facts GROUP BY municipality_sk, area_sk"""
    records_sql = (
        "SELECT record_id, municipality_sk, area_sk, score, is_poor FROM survey_facts"
    )
    sample = population.stratified_sample(spark, data_dir)
    stratum_counts = sample.groupBy(
        "municipality_sk", "area_sk", "stratum_records", "weight"
    ).count()
    assert to_sorted_rows(stratum_counts) == to_sorted_rows(
        run_sql(data_dir, strata_sql)
    )
    sampled_rows = [row[:5] for row in to_sorted_rows(sample)]
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert set(sampled_rows) <= set(to_sorted_rows(run_sql(data_dir, records_sql)))


def test_weighted_sample_matches_population_proportions(spark, sample_dir):
    records = pd.read_parquet(f"{sample_dir}/survey_facts.parquet").drop_duplicates(
        "record_id"
    )
    sample = population.stratified_sample(spark, sample_dir).toPandas()
    for condition in ("is_poor == 1", f"record_id < {records.record_id.median()}"):
        weighted_mean = np.average(sample.eval(condition), weights=sample.weight)
        assert weighted_mean == pytest.approx(
            records.eval(condition).mean(), abs=2.5 / len(sample) ** 0.5
        )


def test_split_holds_out_twenty_percent_overall_and_per_label_and_period(
    spark, sample_dir
):
    records = pd.read_parquet(f"{sample_dir}/survey_facts.parquet").drop_duplicates(
        "record_id"
    )
    split = records.merge(
        modelling.train_test_split(spark, sample_dir).toPandas(),
        how="outer",
        validate="1:1",
    )
    assert set(split.split) == {"train", "test"}
    groups = [
        group
        for column in ("is_poor", "period_sk")
        for _, group in split.groupby(column, dropna=False)
    ]
    for group in [split, *groups]:
        assert (
            abs((group.split == "test").sum() - 0.2 * len(group))
            <= 2 + 2 * len(group) ** 0.5
        )


@pytest.mark.parametrize(
    "query", [modelling.train_test_split, population.stratified_sample]
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, registry, query
):
    facts = [fact(key, area_sk=key % 3) for key in range(300)]
    data_dir = registry(survey_facts=facts)
    baseline = to_sorted_rows(query(spark, data_dir))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            to_sorted_rows(
                query(spark, registry(survey_facts=facts[::-1] + facts[:50]))
            )
            == baseline
        )
    assert to_sorted_rows(query(spark, data_dir, seed=7)) != baseline
