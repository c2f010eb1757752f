"""Test query plan properties that matter at scale and code paths specific to large registries."""

import re

import pytest
from pyspark.sql import functions as F

from needscope.catalog import discover_jobs
from needscope.definitions import load_sql_definitions
from needscope.functions.csv_lines import header_line
from needscope.jobs import cluster_mining, upload_validation, warehouse_upsert
from needscope.operators import cleaning, measures, membership, skew
from needscope.operators.star import StarSchema
from needscope.runtime import (
    ROWS_PER_TASK_SETTING,
    read_in_bounded_splits,
    session_settings,
    create_small_dataframe,
    staged,
    tasks_sized_for,
)
from needscope.schema import (
    EXTRACT_TABLE,
    FACT_TABLE,
    FLAGS,
    TABLE_SCHEMAS,
    UPLOAD_SCHEMA,
)
from needscope.sources.store import TableStore
from needscope.sources.tables import BROADCAST_SETTING, TableCatalog
from tests.registries import fact

QUERIES = discover_jobs()
REPORTS = [
    name for name in discover_jobs("needscope.plans") if name in load_sql_definitions()
]
NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_python_udfs(spark, small_dir, plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow",
        plan(QUERIES[name](spark, small_dir)),
    )


def test_report_prunes_unused_tables_and_columns(spark, small_dir, plan):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", plan(QUERIES["poverty_by_area"](spark, small_dir))
    ) == [
        "area_sk:bigint,score:double,is_poor:int",
        "area_sk:bigint,area:string",
    ]


def test_filters_are_pushed_down_through_salted_joins(spark, awkward_dir, plan):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(QUERIES["slice_records"](spark, awkward_dir))
    assert "salt" in plan_text
    assert "Broadcast" not in plan_text
    for predicate in (
        "EqualTo(stored_cluster,3)",
        "EqualTo(area_type,Rural)",
        "EqualTo(tier,A – Acute)",
    ):
        assert predicate in plan_text


def test_flags_are_packed_into_one_column_before_shuffle(spark, small_dir, plan):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(StarSchema(spark, small_dir).rows("sex", *FLAGS))
    assert re.search(
        r"Exchange hashpartitioning\(person_sk.*\n.*Project \[person_sk#\d+L, .* AS pattern#\d+\]",
        plan_text,
    )


def test_latest_versions_applies_partial_window_limit_before_shuffle(
    spark, small_dir, plan
):
    plan_text = plan(
        cleaning.get_latest_versions(TableCatalog(spark, small_dir).read(EXTRACT_TABLE))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize(
    ("persons", "joins"),
    [
        ([62, 63, 64], []),
        ([-65, -1, 0, 63, 2**40], ["BroadcastHashJoin"]),
        (list(range(-640, 640, 64)), ["SortMergeJoin"]),
    ],
)
def test_person_matching_shuffles_facts_only_for_sparse_keys(
    spark, registry, plan, monkeypatch, persons, joins
):
    monkeypatch.setattr(membership, "BITMAP_WORDS", 10)
    facts = [
        fact(record_id, person_sk=key)
        for record_id, key in enumerate([None, 2**40, *range(-700, 700)])
    ]
    data_dir = registry(
        survey_facts=facts, dim_person=[{"person_sk": key} for key in persons]
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        matched_df = StarSchema(spark, data_dir).rows("person_sk", matching=["person"])
        assert re.findall(r"\w+Join", plan(matched_df)) == joins
    assert sorted(row.person_sk for row in matched_df.collect()) == persons


@pytest.mark.parametrize("hot_person", [7, None])
def test_hot_person_key_is_spread_across_partitions(spark, registry, hot_person):
    facts = [
        fact(key, person_sk=hot_person if key % 3 == 0 else key) for key in range(6000)
    ]
    data_dir = registry(
        survey_facts=facts,
        dim_person=[{"person_sk": key, "age": key} for key in range(6000)],
    )
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, NO_BROADCAST_CONF | fixed_partitions_conf):
        star = StarSchema(spark, data_dir)
        assert skew.detect_hot_keys(
            star.facts, "person_sk", star.tables.plain_bytes(FACT_TABLE)
        ) == [hot_person]
        joined_df = star.rows("person_sk", "age").where("age <=> person_sk")
        rows_per_partition = dict(
            joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(rows_per_partition.values()) == len(facts)
    assert max(rows_per_partition.values()) < 1.5 * len(facts) / 16


def test_hot_record_id_is_deduplicated_across_upload_chunks(spark, monkeypatch):
    monkeypatch.setattr(upload_validation, "STRETCH_LINES", 4)
    records = [(7, "Nowhere")] * 5 + [(7, "Here")] * 20 + [(8, "Here")]
    lines = [
        f"{record_id},{municipality},,,,{',0' * len(FLAGS)}"
        for record_id, municipality in records
    ]
    csv_text = "\n".join([header_line(UPLOAD_SCHEMA), *lines])
    uploads_df = create_small_dataframe(
        spark, [(1, csv_text), (2, csv_text)], "file_id long, csv_text string"
    )
    tables = upload_validation.validate_uploads(
        uploads_df, create_small_dataframe(spark, [("Here",)], "municipality string")
    )
    assert sorted(row[:3] for row in tables["accepted"].collect()) == [
        (1, 7, 7),
        (1, 27, 8),
        (2, 7, 7),
        (2, 27, 8),
    ]
    assert [
        (row.unknown_place, row.duplicate) for row in tables["file_report"].collect()
    ] == [(5, 19)] * 2


def test_hot_key_is_detected_from_file_sample_of_large_table(
    spark, output_dir, monkeypatch
):
    spark.range(40_000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    ).write.parquet(output_dir)
    monkeypatch.setattr(skew, "_OPENED_BYTES", 1000)
    assert skew.detect_hot_keys(
        spark.read.parquet(output_dir), "key", table_bytes=2000
    ) == [-1]


def rows_per_file(df) -> list[int]:
    return [
        row_count
        for _, row_count in df.groupBy("_metadata.file_path").count().collect()
    ]


@pytest.fixture
def facts_for_many_tasks(spark, registry):
    """Yield a registry of 600 synthetic records plus duplicates, with tasks limited to about 25 rows."""
    facts = [fact(key, *FLAGS[: key % 6]) for key in range(600)]
    data_dir = registry(survey_facts=facts + facts[:50])
    spark.conf.set(ROWS_PER_TASK_SETTING, "25")
    yield data_dir
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture
def mined_records(monkeypatch) -> list:
    """Capture the deduplicated DataFrames that cluster mining stages as its input."""
    staged_dfs = []

    def staged_spy(df, purpose):
        staged_dfs.append(staged(df, purpose))
        return staged_dfs[-1]

    monkeypatch.setattr(cluster_mining, "staged", staged_spy)
    return staged_dfs


def test_scans_are_split_by_row_count_only_inside_task_sizing_context(
    spark, output_dir
):
    num_files = 4 * spark.sparkContext.defaultParallelism
    spark.range(10 * num_files, numPartitions=num_files).write.parquet(output_dir)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "10"}), tasks_sized_for(
        spark.read.parquet(output_dir)
    ):
        assert spark.read.parquet(output_dir).rdd.getNumPartitions() == num_files
    assert spark.read.parquet(output_dir).rdd.getNumPartitions() < num_files


def test_cluster_mining_deduplicates_in_bounded_partitions(
    spark, facts_for_many_tasks, mined_records
):
    assert cluster_mining.cluster_mining_job(spark, facts_for_many_tasks).count() == 600
    assert max(rows_per_file(mined_records[0])) <= 50


def test_warehouse_init_uses_bounded_partitions(
    spark, facts_for_many_tasks, output_dir
):
    store = TableStore(spark, output_dir)
    warehouse_upsert.initialize_target(store, TableCatalog(spark, facts_for_many_tasks))
    row_counts = rows_per_file(store.read("survey_facts"))
    assert sum(row_counts) == 600
    assert max(row_counts) <= 50


def test_segment_dashboard_deduplicates_in_bounded_partitions(
    spark, facts_for_many_tasks, mined_records
):
    rows = cluster_mining.segment_dashboard_job(spark, facts_for_many_tasks).collect()
    assert sum(row.records for row in rows) == 600
    assert max(rows_per_file(mined_records[0])) <= 50


def max_rows_per_partition(df) -> int:
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def facts_held(spark, monkeypatch) -> list[int]:
    """Record the row count of the largest pre-shuffle partition for each ``distinct`` over full fact rows."""
    dataframe_cls = type(spark.range(0))
    max_partition_sizes = []
    original_distinct = dataframe_cls.distinct

    def distinct_spy(df):
        if df.columns == TABLE_SCHEMAS[FACT_TABLE].names:
            max_partition_sizes.append(max_rows_per_partition(df))
        return original_distinct(df)

    monkeypatch.setattr(dataframe_cls, "distinct", distinct_spy)
    return max_partition_sizes


@pytest.mark.parametrize(
    ("rows", "files", "is_copied"), [(200, 1, True), (200, 20, False), (0, 1, False)]
)
def test_table_is_rewritten_to_smaller_files_only_for_oversized_splits(
    spark, output_dir, rows, files, is_copied
):
    spark.range(rows, numPartitions=files).write.parquet(output_dir)
    source_df = spark.read.parquet(output_dir)
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "10"}), tasks_sized_for(
        source_df
    ):
        split_df = read_in_bounded_splits(source_df)
    assert (split_df is not source_df) == is_copied
    assert sorted(row.id for row in split_df.collect()) == list(range(rows))
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_segment_dashboard_splits_large_row_group_across_tasks(
    spark, facts_for_many_tasks, facts_held, output_dir
):
    rows = cluster_mining.segment_dashboard_job(
        spark, facts_for_many_tasks, output_dir
    ).collect()
    assert sum(row.records for row in rows) == sum(row.people for row in rows) == 600
    assert max(facts_held) <= 50
    assert max(rows_per_file(TableStore(spark, output_dir).read(FACT_TABLE))) <= 50


def test_warehouse_init_splits_large_row_group_across_tasks(
    spark, facts_for_many_tasks, facts_held, output_dir
):
    store = TableStore(spark, output_dir)
    warehouse_upsert.initialize_target(store, TableCatalog(spark, facts_for_many_tasks))
    assert sorted(row.record_id for row in store.read(FACT_TABLE).collect()) == list(
        range(600)
    )
    assert max(facts_held) <= 50


def test_segment_dashboard_joins_sparse_person_keys_in_bounded_partitions(
    spark, registry, monkeypatch
):
    facts = [fact(key, *FLAGS[: key % 6], person_sk=1000 * key) for key in range(600)]
    data_dir = registry(
        survey_facts=facts, dim_person=[{"person_sk": 1000 * key} for key in range(550)]
    )
    original_tally = measures.tally
    max_partition_sizes = []

    def tally_spy(df, *group_cols):
        if "people" not in df.columns:
            max_partition_sizes.append(max_rows_per_partition(df))
        return original_tally(df, *group_cols)

    monkeypatch.setattr(measures, "tally", tally_spy)
    monkeypatch.setattr(membership, "BITMAP_WORDS", 10)
    with session_settings(spark, NO_BROADCAST_CONF | {ROWS_PER_TASK_SETTING: "25"}):
        rows = cluster_mining.segment_dashboard_job(spark, data_dir).collect()
    assert (sum(row.records for row in rows), sum(row.people for row in rows)) == (
        600,
        550,
    )
    assert max(max_partition_sizes) <= 50


def test_bitmap_is_not_built_for_sparse_keys(spark, monkeypatch):
    persons_df = spark.range(100).selectExpr("1000 * id AS person_sk")
    monkeypatch.setattr(membership, "BITMAP_WORDS", 10)
    monkeypatch.setattr(
        type(persons_df), "groupBy", lambda *_: pytest.fail("The keys were grouped")
    )
    assert (
        membership.filter_by_dimension_keys(persons_df, persons_df, "person_sk") is None
    )
