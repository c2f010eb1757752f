"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from needscope.catalog import discover_jobs
from needscope.cli import main
from needscope.schema import FACT_TABLE
from needscope.sources.csv_tables import read_csv
from needscope.sources.store import TableStore
from needscope.sources.tables import TableCatalog
from tests.registries import fact, write_table


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(discover_jobs())


def test_run_accepts_query_parameters_and_writes_output(spark, small_dir, output_dir):
    options = ["--output", output_dir, "--format", "csv", "--set", "count=3"]
    main(["run", "largest_municipalities", "--input", small_dir, *options])
    assert read_csv(spark, output_dir).count() == 3


def test_report_reads_csv_without_fitting_model(spark, registry, tmp_path, output_dir):
    TableCatalog(spark, registry(survey_facts=[fact(1)])).export_csv(str(tmp_path))
    main(["report", "--input", str(tmp_path), "--output", output_dir])
    [report_path] = Path(output_dir).glob("*.json")
    assert (
        json.loads(report_path.read_text(encoding="utf-8"))["year"][0]["survey_year"]
        == 2021
    )


def test_watch_processes_available_files_and_exits(
    spark, empty_dir, tmp_path, output_dir
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    write_table(landing_dir / "1.parquet", FACT_TABLE, [fact(1)])
    main(
        [
            "watch",
            "municipality_poverty",
            "--arrivals",
            str(landing_dir),
            "--input",
            empty_dir,
            "--output",
            output_dir,
        ]
    )
    assert (
        TableStore(spark, output_dir).read("municipality_poverty").first().people == 1
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "poverty_by_area"], "is missing"),
        (["run", "poverty_by_area", "--set", "count=3"], "not ['count']"),
        (["run", "bi_export_job"], "needs --output"),
    ],
)
def test_invalid_usage_exits_with_error_message(tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit, match="1"):
        main([*arguments, "--input", str(tmp_path)])
    assert message in capsys.readouterr().err
