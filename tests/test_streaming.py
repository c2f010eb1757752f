"""Test that streams match batch results for any micro-batch split and recover with exactly-once semantics."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from needscope.catalog import discover_jobs
from needscope.definitions import load_sql_definitions
from needscope.operators.star import StarSchema
from needscope.schema import EXTRACT_TABLE, FACT_TABLE
from needscope.sources.store import TableStore
from needscope.streaming import latest_records, municipality_poverty, segment_assignment
from needscope.streaming.arrivals import arrivals
from tests.registries import make_change, fact, write_table
from tests.support import assert_same_table, to_sorted_rows, run_sql, stop_at_commit

STREAMS = discover_jobs("needscope.streaming")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, output_dir, name
):
    for committed, last_batch in [(False, None), (True, 0), (True, 1)]:
        with stop_at_commit(1, committed, marker="batch"), pytest.raises(
            StreamingQueryException
        ):
            STREAMS[name](spark, awkward_dir, output_dir)
        assert TableStore(spark, output_dir).progress.get("batch") == last_batch

    result_df = STREAMS[name](spark, awkward_dir, output_dir)
    assert TableStore(spark, output_dir).progress["batch"] == 2
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, load_sql_definitions()[name])
    )


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_processes_all_new_source_files(
    spark, awkward_dir, tmp_path, output_dir, name
):
    table = FACT_TABLE if name == "stream_municipality_poverty" else EXTRACT_TABLE
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "registry", ignore=shutil.ignore_patterns(f"{table}.*")
    )
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir()
    for part in range(3):
        pq.write_table(rows[part::3], table_dir / f"part-{part}.parquet")
        result_df = STREAMS[name](spark, str(data_dir), output_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, load_sql_definitions()[name])
    )


def test_stream_discovers_new_table_partitions(
    spark, awkward_dir, tmp_path, output_dir
):
    changes = pq.read_table(f"{awkward_dir}/{EXTRACT_TABLE}.parquet")
    for subtier, partition_rows in [
        ("A1", changes[:100]),
        ("B2", changes.slice(0, 0)),
        ("C3", changes[100:]),
    ]:
        partition_dir = tmp_path / f"{EXTRACT_TABLE}.parquet" / f"subtier={subtier}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            partition_rows.drop_columns("subtier"), partition_dir / "part.parquet"
        )
        result_df = latest_records.stream_latest_records(
            spark, str(tmp_path), output_dir
        )
    expected = run_sql(awkward_dir, load_sql_definitions()["stream_latest_records"])
    assert_same_table(
        result_df.select("record_id", "change_id").toArrow(),
        expected.select(["record_id", "change_id"]),
    )
    assert {row.subtier for row in result_df.collect()} == {"A1", "C3"}


def test_running_stream_updates_metrics_after_each_file(
    spark, empty_dir, tmp_path, output_dir
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = municipality_poverty.track_municipality_poverty(
        arrivals(spark, str(input_dir), FACT_TABLE),
        output_dir,
        StarSchema(spark, empty_dir),
        interval="100 milliseconds",
    )

    def ingest_batch(*facts):
        write_table(tmp_path / "draft", FACT_TABLE, facts)
        (tmp_path / "draft").rename(input_dir / f"{time.monotonic_ns()}.parquet")
        query.processAllAvailable()
        metrics_df = TableStore(spark, output_dir).read(
            municipality_poverty.MUNICIPALITY_POVERTY
        )
        return to_sorted_rows(
            metrics_df.select("municipality_code", "people", "rate", "avg_score")
        )

    try:
        assert ingest_batch(fact(1), fact(1)) == [("M1", 1, 0.0, 0.0)]
        assert ingest_batch(fact(1), fact(2, "i1", "i2", "i3")) == [
            ("M1", 2, 50.0, 1.5)
        ]
        assert ingest_batch(fact(1)) == [("M1", 2, 50.0, 1.5)]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, output_dir):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_table(input_dir / "new.parquet", EXTRACT_TABLE, [make_change(1, 7)])
    latest_records.track_latest_records(
        arrivals(spark, str(input_dir), EXTRACT_TABLE), output_dir
    ).awaitTermination()
    write_table(
        input_dir / "old.parquet", EXTRACT_TABLE, [make_change(1, 7), make_change(2, 7)]
    )
    os.utime(input_dir / "old.parquet", (1e9, 1e9))
    latest_records.track_latest_records(
        arrivals(spark, str(input_dir), EXTRACT_TABLE), output_dir
    ).awaitTermination()
    latest_df = TableStore(spark, output_dir).read(latest_records.LATEST_RECORDS)
    assert to_sorted_rows(latest_df.select("record_id", "change_id", "versions")) == [
        (7, 2, 2)
    ]


def test_centres_are_reused_when_facts_change_between_runs(
    spark, registry, tmp_path, output_dir
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for run, cluster in enumerate([4, 9]):
        write_table(
            input_dir / f"{run}.parquet", EXTRACT_TABLE, [make_change(run, None)]
        )
        star = StarSchema(
            spark,
            registry(survey_facts=[fact(1, stored_cluster=cluster), fact(2, "i1")]),
        )
        segment_assignment.track_segments(
            arrivals(spark, str(input_dir), EXTRACT_TABLE), output_dir, star
        ).awaitTermination()
    assignments_df = TableStore(spark, output_dir).read(segment_assignment.ASSIGNMENTS)
    assert to_sorted_rows(assignments_df) == [(0, None, 4, 0.0), (1, None, 4, 0.0)]
