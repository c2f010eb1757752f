"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from needscope.catalog import discover_jobs
from needscope.jobs.full_analysis import publish_analysis
from needscope.jobs.summaries import publish_report
from needscope.operators.star import StarSchema
from needscope.schema import EXTRACT_TABLE, FACT_TABLE
from needscope.sources.csv_tables import write_csv
from needscope.sources.store import TableStore
from needscope.streaming.arrivals import arrivals
from needscope.streaming.latest_records import track_latest_records
from needscope.streaming.monthly_intake import track_monthly_intake
from needscope.streaming.municipality_poverty import track_municipality_poverty
from needscope.streaming.segment_assignment import track_segments

# Stream name -> (source table, function that starts the streaming query).
STREAMS = {
    "latest_records": (EXTRACT_TABLE, track_latest_records),
    "monthly_intake": (EXTRACT_TABLE, track_monthly_intake),
    "municipality_poverty": (FACT_TABLE, track_municipality_poverty),
    "segment_assignment": (EXTRACT_TABLE, track_segments),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On missing or invalid input, print an error and exit with status 1."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="needscope", description="Poverty analytics for social registries."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the queries and jobs").set_defaults(
        command=_list_command
    )

    run = subparsers.add_parser("run", help="run a query or job by name")
    run.add_argument("name", choices=discover_jobs(), metavar="NAME")
    run.add_argument("--input", required=True, help="the folder of tables")
    run.add_argument(
        "--output", help="where a job publishes, or a new folder for a query's rows"
    )
    run.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="of a query's rows",
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    run.set_defaults(command=_run_command)

    for name, publish, help_text in (
        ("report", publish_report, "publish the seven poverty reports"),
        ("analyse", publish_analysis, "publish the seven reports and the three models"),
    ):
        batch = subparsers.add_parser(name, help=help_text)
        batch.add_argument(
            "--input", required=True, help="the folder of the six star tables"
        )
        batch.add_argument(
            "--output", required=True, help="the folder for the JSON documents"
        )
        batch.set_defaults(command=_publish_command, publish=publish)

    watch = subparsers.add_parser(
        "watch", help="keep a table current as Parquet files land in a folder"
    )
    watch.add_argument("name", choices=STREAMS)
    watch.add_argument(
        "--arrivals", required=True, help="the folder in which files land"
    )
    watch.add_argument(
        "--input", help="the folder of the star, for streams that look things up in it"
    )
    watch.add_argument(
        "--output", required=True, help="the folder for the table and its checkpoint"
    )
    watch.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )
    watch.set_defaults(command=_watch_command)

    compact = subparsers.add_parser(
        "compact", help="fold merged changes and appended parts into a job's tables"
    )
    compact.add_argument("folder", help="the job's output folder")
    compact.set_defaults(
        command=lambda arguments: TableStore(
            _get_spark_session(), arguments.folder
        ).compact()
    )

    superseded = subparsers.add_parser(
        "superseded", help="list the files that a job's tables no longer use"
    )
    superseded.add_argument("folder", help="the job's output folder")
    superseded.set_defaults(command=_superseded_command)
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("needscope").getOrCreate()


def _list_command(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_command(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    options = dict(arguments.set)
    parameters = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(set(options) - set(parameters)):
        raise ValueError(f"{arguments.name} takes {parameters}, not {unknown_options}")
    writes_output = "output_dir" in parameters
    if writes_output and not arguments.output:
        raise ValueError(f"{arguments.name} needs --output")
    if writes_output:
        options["output_dir"] = arguments.output

    result_df = job(_get_spark_session(), arguments.input, **options)
    if writes_output or not arguments.output:
        result_df.show(truncate=60)
    elif arguments.format == "csv":
        write_csv(result_df, arguments.output)
    else:
        result_df.write.parquet(arguments.output)


def _publish_command(arguments: argparse.Namespace) -> None:
    arguments.publish(_get_spark_session(), arguments.input, arguments.output).show(
        truncate=60
    )


def _watch_command(arguments: argparse.Namespace) -> None:
    table_name, start_stream = STREAMS[arguments.name]
    options = {"output_dir": arguments.output, "interval": arguments.interval}
    if "star" in inspect.signature(start_stream).parameters:
        if not arguments.input:
            raise ValueError(f"{arguments.name} needs --input")
        options["star"] = StarSchema(_get_spark_session(), arguments.input)
    start_stream(
        arrivals(_get_spark_session(), arguments.arrivals, table_name), **options
    ).awaitTermination()


def _superseded_command(arguments: argparse.Namespace) -> None:
    for path in TableStore(_get_spark_session(), arguments.folder).superseded():
        print(path)
