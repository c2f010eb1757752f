"""Test the corpus queries against their SQL definitions, and the pipeline on a synthetic corpus."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from needscope.definitions import load_sql_definitions
from needscope.llm import queries
from needscope.llm.scratch import materialize
from needscope.runtime import create_small_dataframe
from tests.llm.corpora import generate_text

SQL_DEFINITIONS = load_sql_definitions(Path(queries.__file__).parent)
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, size string"
)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, sample_dir, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(SQL_DEFINITIONS[name]).fetchall()
    assert Counter(
        map(tuple, getattr(queries, name)(spark, sample_dir).collect())
    ) == Counter(expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 150) for doc_id in range(200)}
    # Toxic documents contain a synthetic insult. Only the first half of them are labelled.
    toxic_ids = set(range(0, 200, 5))
    texts |= {doc_id: texts[doc_id] + " blorf" for doc_id in toxic_ids}
    unique_prefix = generate_text(rng, 80) + "|"
    texts |= {
        201: texts[1],
        202: texts[2] + " more",
        203: unique_prefix + texts[3][:600],
        204: None,
        206: "",
    }
    rows = [
        (n, text, None, ["a", "b", None][n % 3], text and len(text) or None, "mine")
        for n, text in texts.items()
    ]
    docs_df = create_small_dataframe(spark, [*rows, rows[4]], DOCUMENTS_SCHEMA)
    labels = [(n, 1, int(n in toxic_ids)) for n in range(100)]
    create_small_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == create_small_dataframe(spark, [], DOCUMENTS_SCHEMA).dtypes
        )
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        results.append(docs_df.collect())
    non_toxic, deduplicated, trimmed, mixed, packed = results

    assert {row.doc_id for row in non_toxic} == set(texts) - toxic_ids
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        set(texts) - toxic_ids - {201, 202}
    )
    assert {row.doc_id: row.text for row in trimmed} == {
        row.doc_id: row.text for row in deduplicated
    } | {203: unique_prefix}
    assert all(row.n_chars == len(row.text) for row in trimmed if row.text is not None)
    word_counts = [
        sum(len((row.text or "").split()) for row in stage)
        for stage in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=3 * 75)
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_small_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_dataframe(spark, [], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
