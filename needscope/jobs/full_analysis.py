"""End-to-end batch analysis: seven reports and three models, saved as two JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from needscope.jobs.model_reports import (
    build_forest_section,
    build_kmeans_section,
    build_regression_section,
)
from needscope.jobs.summaries import REPORT_FILE, export_star_to_csv, summarise
from needscope.operators.sections import to_document
from needscope.operators.star import StarSchema
from needscope.plans.poverty import REPORT_SECTIONS
from needscope.runtime import run_concurrently, create_small_dataframe, new_work_dir
from needscope.sources.documents import write_document
from needscope.sources.tables import TableCatalog

MODELS_FILE = "models.json"


def publish_analysis(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Analyse the star schema in ``input_dir``, write both documents to ``output_dir`` and return a row per section.

    The report and the three models run concurrently. Neither document is overwritten until all four succeed.
    """
    star = StarSchema(spark, TableCatalog(spark, input_dir).columnar_star())
    sections = list(REPORT_SECTIONS.values())
    report, kmeans, forest, regression = run_concurrently(
        spark,
        [
            lambda: to_document(summarise(star, sections), sections),
            lambda: build_kmeans_section(star),
            lambda: build_forest_section(star.facts),
            lambda: build_regression_section(star.facts),
        ],
    )
    models = {"kmeans": kmeans, "forest": forest, "regression": regression}
    write_document(spark, f"{output_dir}/{REPORT_FILE}", report)
    write_document(spark, f"{output_dir}/{MODELS_FILE}", models)

    fact_count = sum(group["people"] for group in report["area"])
    summary_rows = [
        ("report", name, len(groups), fact_count, None)
        for name, groups in report.items()
    ] + [
        ("models", "kmeans", kmeans["k"], kmeans["records"], kmeans["cost"]),
        (
            "models",
            "forest",
            len(forest["importances"]),
            forest["records"],
            forest["metrics"]["accuracy"],
        ),
        (
            "models",
            "regression",
            len(regression["coefficients"]),
            regression["records"],
            regression["metrics"]["r2"],
        ),
    ]
    return create_small_dataframe(
        spark,
        summary_rows,
        "document string, section_name string, entries bigint, records bigint, quality double",
    )


def full_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema to CSV, then compute the seven reports and three models from the exported files."""
    return publish_analysis(
        spark,
        export_star_to_csv(spark, data_dir),
        output_dir or new_work_dir(spark, "analysis"),
    )
