"""Tests for batch job outputs, crash recovery and idempotency."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from needscope.definitions import load_sql_definitions
from needscope.jobs import (
    bi_export,
    upload_load,
    upload_validation,
    warehouse_build,
    warehouse_upsert,
)
from needscope.jobs.chart_feed import chart_feed_job
from needscope.jobs.full_analysis import full_analysis_job, publish_analysis
from needscope.jobs.summaries import (
    dashboard_summary_job,
    descriptive_report_job,
    publish_report,
)
from needscope.operators.dimensional import (
    validate_referential_integrity,
    build_star_schema,
)
from needscope.plans import poverty, preparation, trends
from needscope.runtime import session_settings, create_small_dataframe
from needscope.schema import DIMENSIONS, FACT_TABLE, FLAGS, TIERS
from needscope.sources.store import TableStore
from needscope.sources.tables import BROADCAST_SETTING
from tests.registries import UPLOAD_HEADER, make_change, fact, make_upload_line
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    to_sorted_rows,
    run_sql,
    stop_at_commit,
)

SECTIONS = [
    "department",
    "tier",
    "area",
    "education",
    "activity",
    "municipality",
    "year",
]


def document(output_dir, name):
    return json.loads(
        (Path(output_dir) / name).read_text(encoding="utf-8"),
        parse_constant=pytest.fail,
    )


def run_sql_definition(data_dir, name):
    return run_sql(data_dir, load_sql_definitions()[name])


def sort_by_rank(table):
    return table.sort_by("row_rank").drop_columns("row_rank")


@pytest.mark.parametrize(
    "job", [descriptive_report_job, publish_report, full_analysis_job, publish_analysis]
)
def test_report_fails_before_writing_on_missing_table_or_column(
    spark, registry, output_dir, job
):
    data_dir = registry()
    area_path = Path(data_dir) / "dim_area.parquet"
    pq.write_table(pq.read_table(area_path).drop_columns("area"), area_path)
    with pytest.raises(ValueError, match="dim_area.parquet lacks the columns area"):
        job(spark, data_dir, output_dir)
    with pytest.raises(FileNotFoundError, match="survey_facts is missing"):
        job(spark, f"{data_dir}/elsewhere", output_dir)
    assert not Path(output_dir).exists()


def test_dashboard_json_has_record_list_per_section(spark, awkward_dir, output_dir):
    dashboard_summary_job(spark, awkward_dir, output_dir)
    summary = document(output_dir, "dashboard.json")
    assert list(summary) == SECTIONS
    assert (
        summary["activity"]
        == sort_by_rank(
            run_sql_definition(awkward_dir, "poverty_by_activity")
        ).to_pylist()
    )


def test_full_analysis_writes_both_documents_or_neither(
    spark, awkward_dir, empty_dir, output_dir
):
    contents = {
        row.section_name: row
        for row in full_analysis_job(spark, awkward_dir, output_dir).collect()
    }
    report = document(output_dir, "report.json")
    models = document(output_dir, "models.json")
    flag_sum = " + ".join(FLAGS)
    counts_sql = f"SELECT count(*), count({flag_sum}), count({flag_sum} + is_poor), count({flag_sum} + score)"
    [(total, complete, labelled, scored)] = to_sorted_rows(
        run_sql(awkward_dir, f"{counts_sql} FROM survey_facts")
    )
    assert [tuple(row) for row in contents.values()] == [
        *(("report", name, len(report[name]), total, None) for name in SECTIONS),
        ("models", "kmeans", 4, complete, models["kmeans"]["cost"]),
        ("models", "forest", 15, labelled, models["forest"]["metrics"]["accuracy"]),
        ("models", "regression", 15, scored, models["regression"]["metrics"]["r2"]),
    ]
    assert all(section["fit_seconds"] > 0 for section in models.values())

    with pytest.raises(ValueError, match="no training records"):
        publish_analysis(spark, empty_dir, output_dir)
    assert (
        document(output_dir, "report.json"),
        document(output_dir, "models.json"),
    ) == (report, models)


def test_star_schema_joins_back_to_source_rows(spark):
    rows = [
        (1, "a", None),
        (2, None, "a"),
        (3, None, None),
        (4, "a", None),
        (5, "", "a"),
    ]
    facts, dimensions = build_star_schema(
        create_small_dataframe(spark, rows, "id int, x string, y string"),
        {"xy_sk": ["x", "y"]},
    )
    dim_df = dimensions["xy_sk"]
    assert dim_df.count() == 4
    assert to_sorted_rows(facts.join(dim_df, "xy_sk").drop("xy_sk")) == rows
    validate_referential_integrity(facts, dimensions)
    for invalid_dim_df in (dim_df.filter("x IS NULL"), dim_df.union(dim_df)):
        with pytest.raises(ValueError, match="xy_sk"):
            validate_referential_integrity(facts, {"xy_sk": invalid_dim_df})


def test_warehouse_rebuild_overwrites_atomically_and_serves_reports(
    spark, registry, output_dir
):
    build = warehouse_build.warehouse_build_job
    build(spark, registry(registry_extract=[make_change(1, 7)]), output_dir)
    new_dir = registry(
        registry_extract=[
            make_change(2, 8, area_code=" v", i1="1", i2="1", i3="1"),
            make_change(3, None),
        ]
    )
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        build(spark, new_dir, output_dir)
    assert to_sorted_rows(
        warehouse_build.read_warehouse(spark, output_dir).select("record_id")
    ) == [(7,)]

    assert to_sorted_rows(
        build(spark, new_dir, output_dir).select("record_id", "poverty_status")
    ) == [(8, "poor")]
    assert to_sorted_rows(
        TableStore(spark, output_dir)
        .read(warehouse_build.QUARANTINE)
        .select("change_id")
    ) == [(3,)]
    assert to_sorted_rows(poverty.poverty_by_area(spark, output_dir)) == [
        ("Village", 1, 1, 3.0, 100.0, 1)
    ]
    assert poverty.poverty_by_year(spark, output_dir).first().survey_year == 2022
    assert (
        preparation.quality_report(spark, output_dir)
        .filter("violations > 0 AND check_name <> 'null'")
        .isEmpty()
    )


@pytest.mark.parametrize("committed", [False, True])
def test_upsert_resumes_after_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, output_dir, committed
):
    with stop_at_commit(3, committed), pytest.raises(SimulatedCrash):
        warehouse_upsert.warehouse_upsert_job(spark, awkward_dir, output_dir)
    assert len(TableStore(spark, output_dir).progress["deliveries"]) == 1 + committed

    target = warehouse_upsert.warehouse_upsert_job(spark, awkward_dir, output_dir)
    assert_same_table(
        target.toArrow(), run_sql_definition(awkward_dir, "warehouse_upsert_job")
    )
    assert_same_table(
        TableStore(spark, output_dir).read(warehouse_upsert.QUARANTINE).toArrow(),
        run_sql(
            awkward_dir,
            "SELECT DISTINCT * FROM registry_extract WHERE record_id IS NULL",
        ),
    )
    with stop_at_commit(1):
        warehouse_upsert.warehouse_upsert_job(spark, awkward_dir, output_dir)


def test_upsert_handles_out_of_order_batches_and_appended_changes(
    spark, registry, output_dir
):
    def run_upsert(*changes):
        data_dir = registry(survey_facts=[fact(1), fact(2)], registry_extract=changes)
        target = warehouse_upsert.warehouse_upsert_job(spark, data_dir, output_dir)
        return to_sorted_rows(target.select("record_id", "origin", "change_id"))

    current_changes = [make_change(20, 1), make_change(21, 3), make_change(22, None)]
    expected = [(1, "updated", 20), (2, "kept", None), (3, "inserted", 21)]
    assert run_upsert(*current_changes) == expected
    stale_timestamps = {"updated_at": None, "received_at": datetime(2021, 5, 1)}
    assert (
        run_upsert(
            make_change(30, 1, **stale_timestamps),
            make_change(31, 3, **stale_timestamps),
        )
        == expected
    )
    assert run_upsert(*current_changes, make_change(23, 2, updated_at=None))[1] == (
        2,
        "updated",
        23,
    )
    assert TableStore(spark, output_dir).read(warehouse_upsert.QUARANTINE).count() == 1


def test_upload_validation_accepts_or_quarantines_each_line_once(
    spark, registry, output_dir
):
    # The invalid lines are synthetic test data.
    cases = [
        (make_upload_line(1, municipality="NOWHERE"), "unknown_place"),
        (make_upload_line(1, age=""), "accepted"),
        (make_upload_line('"01"'), "duplicate"),
        (make_upload_line(2, i3=2, i4=""), "incomplete"),
        (make_upload_line(2, age=121, municipality=""), "out_of_range"),
        ('2,"cut', "malformed"),
    ]
    csv_text = "\n".join([UPLOAD_HEADER, *(line for line, _ in cases)])
    data_dir = registry(
        upload_files=[
            {"file_id": 1, "csv_text": csv_text},
            {"file_id": 2, "csv_text": "id\n\n5"},
        ]
    )
    for _ in range(2):
        upload_validation.upload_validation_job(spark, data_dir, output_dir)

    store = TableStore(spark, output_dir)
    assert to_sorted_rows(store.read(upload_validation.ACCEPTED)) == [
        (1, 3, 1, "SAN ALBA", TIERS[0], "Male", None, 2022, *[0] * len(FLAGS))
    ]
    assert to_sorted_rows(store.read(upload_validation.QUARANTINE)) == [
        *(
            (1, line_number, *case)
            for line_number, case in enumerate(cases, 2)
            if case[1] != "accepted"
        ),
        (2, 3, "5", "bad_header"),
    ]


def test_bi_export_overwrites_previous_export_and_deduplicates_keys(
    spark, registry, output_dir
):
    bi_export.bi_export_job(
        spark, registry(survey_facts=[fact(1), fact(2)]), output_dir
    )
    data_dir = registry(
        survey_facts=[fact(3, i2=None)],
        dim_period=[(2, 1, 2022, 6), (1, 1, 2021, None)],
    )
    assert (
        bi_export.bi_export_job(spark, data_dir, output_dir).count() == len(FLAGS) - 1
    )
    store = TableStore(spark, output_dir)
    assert to_sorted_rows(store.read("dim_period")) == [(1, 1, 2021, None)]
    for name in DIMENSIONS[:-1]:
        assert_same_table(
            store.read(f"dim_{name}").toArrow(), run_sql(data_dir, f"FROM dim_{name}")
        )


def test_warehouse_build_treats_similar_records_as_distinct_persons(
    spark, registry, output_dir
):
    similar_records = [
        make_change(1, 7, survey_year="2021"),
        make_change(2, 8, survey_year="2023"),
    ]
    warehouse_build.warehouse_build_job(
        spark, registry(registry_extract=similar_records), output_dir
    )
    assert trends.poverty_transitions(spark, output_dir).isEmpty()


def test_report_refresh_writes_only_changed_records_and_updates_reports(
    spark, registry, output_dir
):
    corrections = [
        make_change(1, 0),
        make_change(
            2,
            0,
            area_code="V",
            survey_year="2030",
            education="?",
            i1="1",
            i2="1",
            i3="1",
        ),
    ]
    changes = [
        *corrections,
        make_change(3, 5000, survey_year="", i1="?"),
        make_change(4, None),
    ]
    data_dir = registry(
        survey_facts=[fact(key, stored_cluster=2) for key in range(1000)],
        registry_extract=changes,
    )
    report_df = warehouse_upsert.report_refresh_job(spark, data_dir, output_dir)
    assert to_sorted_rows(
        report_df.filter("section_name IN ('education', 'year')")
    ) == [
        ("education", 1, None, None, 1, None, 3.0, 100.0),
        ("education", 2, "Lower school", None, 999, None, 0.0, 0.0),
        ("education", 3, "Early years", None, 1, None, None, None),
        ("year", 1, None, None, 1, None, None, None),
        ("year", 2, "2021", None, 999, 0, 0.0, 0.0),
        ("year", 3, "2030", None, 1, 1, 3.0, 100.0),
    ]
    store = TableStore(spark, output_dir)
    assert [spark.read.parquet(path).count() for path in store.paths(FACT_TABLE)] == [
        1000,
        2,
    ]
    changed_df = store.read(FACT_TABLE).filter("origin <> 'kept'")
    assert to_sorted_rows(changed_df.select("record_id", "stored_cluster")) == [
        (0, 2),
        (5000, None),
    ]

    report = document(output_dir, "report.json")
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        by_area = poverty.poverty_by_area(spark, output_dir)
        assert to_sorted_rows(by_area.select("area", "people")) == [
            ("Town centre", 1000),
            ("Village", 1),
        ]
    store.compact()
    warehouse_upsert.report_refresh_job(spark, data_dir, output_dir)
    assert document(output_dir, "report.json") == report


def test_upload_load_is_idempotent_with_out_of_order_files_and_crash(
    spark, registry, output_dir
):
    def make_upload(file_id, day, *lines):
        return (
            file_id,
            "sent.csv",
            datetime(2023, 1, day),
            "\n".join([UPLOAD_HEADER, *lines]),
        )

    # The invalid line is synthetic test data.
    latest_upload = make_upload(
        2,
        9,
        make_upload_line("01", municipality="ÑUBLE", age="", i1=1, i2=1, i3=1),
        make_upload_line(2, age=200),
    )
    earlier_uploads = [
        make_upload(1, 9, make_upload_line(1)),
        make_upload(7, 1, make_upload_line(1), make_upload_line(2)),
        make_upload(8, 1),
    ]
    upload_load.upload_load_job(
        spark, registry(upload_files=[latest_upload]), output_dir
    )
    data_dir = registry(upload_files=[latest_upload, *earlier_uploads])
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        upload_load.upload_load_job(spark, data_dir, output_dir)
    for _ in range(2):
        assert to_sorted_rows(
            upload_load.upload_load_job(spark, data_dir, output_dir).drop(*FLAGS)
        ) == [
            (1, 2, 3, 2, "ÑUBLE", TIERS[0], "Male", None, 2022, 3, 1),
            (2, 7, 1, None, "SAN ALBA", TIERS[0], "Male", 30, 2022, 0, 0),
        ]
    quarantine = TableStore(spark, output_dir).read(upload_validation.QUARANTINE)
    assert to_sorted_rows(quarantine.select("file_id", "verdict")) == [
        (2, "out_of_range")
    ]


def test_chart_feed_filters_every_chart_and_includes_flag_labels(
    spark, registry, output_dir
):
    included = [
        fact(1, "i1", "i2", "i3", area_sk=2),
        fact(2, "i2", area_sk=3, person_sk=2, is_poor=None),
    ]
    excluded = [
        fact(3),
        fact(4, area_sk=2, tier_sk=2),
        fact(5, area_sk=2, stored_cluster=1),
    ]
    data_dir = registry(
        survey_facts=[*included, *excluded, fact(6, area_sk=2, municipality_sk=2)]
    )
    chart_feed_job(spark, data_dir, output_dir, "Rural", TIERS[0], 0, "SAN ALBA")
    feeds = document(output_dir, "charts.json")
    assert list(feeds["headline"][0].values()) == [
        2,
        1,
        0,
        100.0,
        2.0,
        1,
        1,
        "i2",
        "Label of i2",
    ]
    assert feeds["tiers"]["people"] == [2, None, None, None]
    assert feeds["literacy"] == {"literacy": ["Reads and writes"], "people": [1]}
    assert [list(box.values()) for box in feeds["score_boxplot"]] == [
        [TIERS[0], 1.0, 1.5, 2.0, 2.5, 3.0, 2.0]
    ]
    assert feeds["cluster_radar"]["values"] == [[0.5, 1.0, 0.5, *[0.0] * 12]]
    assert (
        feeds["cluster_radar"]["labels"][8:10]
        == feeds["correlation"]["labels"][8:10]
        == ["Label of i9", None]
    )
