"""Publish the seven poverty summaries as one JSON document, for either the batch report or the dashboard."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.sections import (
    Section,
    to_document,
    compute_sections,
    get_grouping_columns,
)
from needscope.operators.star import DASHBOARD_DIMENSIONS, StarSchema
from needscope.plans.poverty import REPORT_SECTIONS, dashboard_sections
from needscope.runtime import create_small_dataframe, new_work_dir
from needscope.sources.documents import records, write_document
from needscope.sources.tables import TableCatalog

REPORT_FILE = "report.json"
DASHBOARD_FILE = "dashboard.json"

_SUMMARY_SCHEMA = (
    "section_name string, row_rank int, group_1 string, group_2 string, "
    "people bigint, poor bigint, avg_score double, rate double"
)


def summarise(
    star: StarSchema, sections: Sequence[Section], matching: Collection[str] = ()
) -> list[dict]:
    """Compute the rows of all ``sections`` in one pass over the facts that join to the ``matching`` dimensions."""
    return records(
        compute_sections(
            star.rows(
                *get_grouping_columns(sections),
                *MEASURE_INPUT_COLUMNS,
                matching=matching,
            ),
            sections,
        )
    )


def export_star_to_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the six star schema tables as CSV to a new directory and return its path."""
    export_dir = new_work_dir(spark, "star-csv")
    TableCatalog(spark, data_dir).export_csv(export_dir)
    return export_dir


def publish_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the batch report for the star schema in ``input_dir`` to ``output_dir`` and return its rows."""
    star = StarSchema(spark, input_dir)
    sections = list(REPORT_SECTIONS.values())
    star.tables.require_star()
    rows = summarise(star, sections)
    write_document(spark, f"{output_dir}/{REPORT_FILE}", to_document(rows, sections))
    return create_small_dataframe(spark, rows, _SUMMARY_SCHEMA)


def descriptive_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema to CSV and publish the seven standard reports from the exported files."""
    return publish_report(
        spark,
        export_star_to_csv(spark, data_dir),
        output_dir or new_work_dir(spark, "report"),
    )


def dashboard_summary_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's seven summaries, which cover fully matched facts and known groups only."""
    output_dir = output_dir or new_work_dir(spark, "dashboard")
    star = StarSchema(spark, data_dir)
    sections = list(dashboard_sections(star.vocabulary).values())
    rows = summarise(star, sections, matching=DASHBOARD_DIMENSIONS)
    write_document(spark, f"{output_dir}/{DASHBOARD_FILE}", to_document(rows, sections))
    return create_small_dataframe(spark, rows, _SUMMARY_SCHEMA).drop("row_rank")
