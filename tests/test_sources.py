"""Test CSV tables, uploaded files, JSON documents and the table store."""

import gzip
import json
import math
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from needscope.catalog import discover_jobs
from needscope.runtime import session_settings, create_small_dataframe
from needscope.schema import STAR_TABLES, TABLE_SCHEMAS
from needscope.sources import csv_tables
from needscope.sources.csv_tables import read_csv
from needscope.sources.documents import read_document, read_section, write_document
from needscope.sources.store import TableStore, UpsertSpec
from needscope.sources.tables import TableCatalog
from needscope.sources.uploads import scan_uploads
from tests.registries import BOM, UPLOAD_HEADER, fact, make_upload_line
from tests.support import to_sorted_rows


def write_text_file(path: Path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def test_star_schema_round_trips_through_csv(spark, awkward_dir, output_dir):
    original = TableCatalog(spark, awkward_dir)
    exported = TableCatalog(spark, output_dir)
    original.export_csv(output_dir)
    for name in STAR_TABLES:
        assert exported.read(name).schema == original.read(name).schema
        assert to_sorted_rows(exported.read(name)) == to_sorted_rows(
            original.read(name)
        )


@pytest.mark.parametrize(("mark", "ending"), [("", "\n"), (BOM, "\r\n")])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, mark, ending):
    path = write_text_file(
        tmp_path / "t.csv",
        mark + ending.join(["v,extra,k", "Ñ – a,x,1", ",x,2", "NA,x,3", ""]),
    )
    expected = [(1, "Ñ – a"), (2, None), (3, "NA")]
    assert (
        to_sorted_rows(read_csv(spark, path, StructType.fromDDL("k int, v string")))
        == expected
    )
    assert to_sorted_rows(read_csv(spark, path, StructType.fromDDL("k int"))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_rows(read_csv(spark, path).select("k", "v")) == expected


def test_reads_compressed_csv(spark, tmp_path):
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(b"k\n1\n"))
    assert to_sorted_rows(
        read_csv(spark, str(tmp_path), StructType.fromDDL("k int"))
    ) == [(1,)]


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_area"):
        TableCatalog(spark, str(tmp_path)).read("dim_area")
    write_text_file(tmp_path / "dim_area.csv", "area_sk,area\n1,Village\n")
    with pytest.raises(ValueError, match="lacks the columns area_code, area_type"):
        TableCatalog(spark, str(tmp_path)).read("dim_area")


# The malformed files are synthetic test data.
@pytest.mark.parametrize("damaged", ["a,b\n1,x\n", "b,a\n1,2\n"])
def test_malformed_part_file_fails_trusted_table_read(spark, tmp_path, damaged):
    write_text_file(tmp_path / "1.csv", "a,b\n1,2\n")
    write_text_file(tmp_path / "2.csv", damaged)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_upload_scan_keeps_only_valid_lines_from_files_with_valid_header(
    spark, tmp_path, whole_file_bytes
):
    # The malformed lines are synthetic test data.
    lines = [
        make_upload_line(1),
        '2,"open',
        make_upload_line(3, sex=" NA "),
        "",
        make_upload_line(4, age="NA"),
        make_upload_line(1),
    ]
    write_text_file(tmp_path / "plain.csv", "\n".join([UPLOAD_HEADER, *lines]))
    write_text_file(
        tmp_path / "windows.csv",
        BOM + "\r\n".join(["", UPLOAD_HEADER, *lines, UPLOAD_HEADER, ""]),
    )
    write_text_file(
        tmp_path / "late header.csv", "\n".join([lines[0], UPLOAD_HEADER, *lines])
    )
    write_text_file(tmp_path / "empty.csv", "")
    uploads_df = scan_uploads(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert to_sorted_rows(uploads_df.select("file_name", "record_id", "sex")) == [
        (name, *row)
        for name in ("plain.csv", "windows.csv")
        for row in [(1, "Male"), (1, "Male"), (3, " NA ")]
    ]


def test_write_document_overwrites_existing_file_with_valid_json(spark, tmp_path):
    path = tmp_path / "with space" / "report.json"
    write_document(spark, str(path), {"old": list(range(1000))})
    rates_df = create_small_dataframe(
        spark, [("Ñ", math.nan), (None, 1.5)], "name string, rate double"
    )
    write_document(spark, str(path), {"models": {"rates": rates_df, "cost": math.inf}})
    expected = {
        "models": {
            "rates": [{"name": "Ñ", "rate": None}, {"name": None, "rate": 1.5}],
            "cost": None,
        }
    }
    assert json.loads(path.read_text(encoding="utf-8")) == expected
    assert "Ñ" in path.read_text(encoding="utf-8")
    assert to_sorted_rows(
        read_section(spark, str(path), "models.rates", "name string, rate double")
    ) == [
        (None, 1.5),
        ("Ñ", None),
    ]


def test_only_unquoted_nan_becomes_null(spark, tmp_path):
    names = [math.nan, "NaN", 'say ": NaN," \\', math.nan, " Café ", *(["N"] * 20_000)]
    path = write_text_file(
        tmp_path / "old.json",
        BOM + json.dumps({"part": [{"name": name} for name in names]}, indent=4),
    )
    expected = [name if isinstance(name, str) else None for name in names]
    assert [
        row.name for row in read_section(spark, path, "part", "name string").collect()
    ] == expected
    assert [entry["name"] for entry in read_document(spark, path)["part"]] == expected


def test_missing_report_or_section_raises_but_empty_section_does_not(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no report"):
        read_section(spark, str(tmp_path / "none.json"), "area", "people bigint")
    path = write_text_file(tmp_path / "report.json", '{"year": []}')
    with pytest.raises(KeyError, match="no section area"):
        read_section(spark, path, "area", "people bigint")
    assert read_section(spark, path, "year", "people bigint").isEmpty()


def test_writes_become_visible_atomically_on_commit(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.replace_all({"a": spark.range(1), "b": spark.range(2)})
    store.commit(step=1)
    store.replace("a", spark.range(10))
    store.append("b", spark.range(20))

    def read_committed_state():
        reader = TableStore(spark, output_dir)
        return reader.read("a").count(), reader.read("b").count(), reader.progress

    assert read_committed_state() == (1, 2, {"step": 1})
    store.commit(step=2)
    assert read_committed_state() == (10, 22, {"step": 2})
    with pytest.raises(FileNotFoundError, match="no table c"):
        store.read("c")


def test_merge_writes_only_deltas_and_compaction_applies_them(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "with space"))
    upsert = UpsertSpec("id", ["version"], {"n": "sum(n)"})
    store.replace(
        "counts",
        spark.range(40, numPartitions=4).selectExpr("id", "1L AS n", "0 AS version"),
    )
    base_files = set(store.read("counts").inputFiles())
    for changes in ([(3, 5, 2), (3, 1, 7), (99, 2, 1)], [(3, 1, 4)]):
        store.merge(
            "counts",
            create_small_dataframe(spark, changes, "id bigint, n bigint, version int"),
            upsert,
        )
    expected = [
        *((3, 8, 7) if key == 3 else (key, 1, 0) for key in range(40)),
        (99, 2, 1),
    ]
    assert to_sorted_rows(store.read("counts")) == expected
    assert [spark.read.parquet(path).count() for path in store.paths("counts")] == [
        40,
        2,
        1,
    ]
    assert store.superseded() == []

    store.compact()
    assert (
        to_sorted_rows(
            TableStore(spark, str(tmp_path / "with space")).settled("counts")
        )
        == expected
    )
    assert base_files < set(store.superseded())


@pytest.mark.parametrize(
    "name",
    ["dashboard_summary_job", "municipality_summary", "stream_municipality_poverty"],
)
def test_missing_parquet_column_raises_instead_of_returning_nulls(
    spark, registry, name
):
    facts_path = Path(registry(survey_facts=[fact(1)])) / "survey_facts.parquet"
    pq.write_table(pq.read_table(facts_path).drop_columns("is_poor"), facts_path)
    with pytest.raises(ValueError, match="lacks the columns is_poor"):
        discover_jobs()[name](spark, str(facts_path.parent))


def test_large_csv_is_split_across_partitions_unless_multiline(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_tables, "SPLIT_BYTES", 1000)
    lines = [
        ",".join(TABLE_SCHEMAS["dim_person"].names),
        *(f'{key},Male,3,,,,"a ""b"", c"' for key in range(500)),
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for last_record, is_split in [
            ("500,,,,,,", True),
            ('500,,,,,,"x\n501,,,,,,y"', False),
        ]:
            path = write_text_file(
                tmp_path / "dim_person.csv", "\n".join([*lines, last_record])
            )
            persons_df = TableCatalog(spark, str(tmp_path)).read("dim_person")
            assert (persons_df.rdd.getNumPartitions() > 10) == is_split
            assert [row[0] for row in to_sorted_rows(persons_df)] == list(range(501))
    with pytest.raises(ValueError, match="line break inside quotes"):
        read_csv(spark, path, TABLE_SCHEMAS["dim_person"], line_breaks=False)


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_upload_scan_does_not_treat_bare_carriage_return_as_line_ending(
    spark, tmp_path, whole_file_bytes
):
    for index, (bom, line_ending) in enumerate(product(["", BOM], ["\r", "\r\n", ""])):
        csv_text = "\r\n".join(
            [UPLOAD_HEADER, make_upload_line(9), make_upload_line(index)]
        )
        write_text_file(tmp_path / f"{index}.csv", bom + csv_text + line_ending)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "120"}):
        uploads_df = scan_uploads(
            spark, str(tmp_path), whole_file_bytes=whole_file_bytes
        )
        assert sorted(row.record_id for row in uploads_df.collect()) == [
            1,
            2,
            4,
            5,
            *[9] * 6,
        ]
