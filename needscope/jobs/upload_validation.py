"""Validate the CSV files that field offices upload, line by line, before downstream analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.csv_lines import (
    first_nonempty_line_index,
    header_line,
    parse_line,
    split_lines,
)
from needscope.runtime import staged, new_work_dir
from needscope.schema import FLAGS, MAX_AGE, UPLOAD_SCHEMA
from needscope.sources.store import TableStore
from needscope.sources.tables import TableCatalog

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
FILE_REPORT = "file_report"

# In order of precedence: a line gets the first status that applies.
VALIDATION_STATUSES = (
    "bad_header",
    "malformed",
    "incomplete",
    "out_of_range",
    "unknown_place",
    "duplicate",
    ACCEPTED,
)

# Duplicate ids are first detected within chunks of this many lines, so a skewed id cannot overload one task.
STRETCH_LINES = 10_000


def data_lines(uploads: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header, with a 1-based ``line_no`` and ``has_header``."""
    files = uploads.select(
        "file_id", split_lines("csv_text").alias("lines")
    ).withColumn("header_at", first_nonempty_line_index("lines"))
    has_header = F.get("lines", F.col("header_at")) == header_line(UPLOAD_SCHEMA)
    return (
        files.withColumn("has_header", has_header)
        .selectExpr(
            "file_id",
            "header_at",
            "has_header",
            "posexplode_outer(lines) AS (place, line)",
        )
        .filter("place > header_at AND line <> ''")
        .selectExpr("file_id", "place + 1 AS line_no", "line", "has_header")
    )


def validate_lines(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add the parsed ``record`` (null if malformed) and validation status (``verdict``) to ``data_lines`` output."""
    validated = staged(_validate_lines_per_chunk(lines, municipalities), "judged-lines")
    multi_chunk_files = (
        validated.filter(F.col("line_no") >= STRETCH_LINES).select("file_id").distinct()
    )
    candidates = validated.filter(F.col("verdict") == ACCEPTED).join(
        multi_chunk_files, "file_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("file_id", "record.record_id").orderBy("line_no")
    )
    duplicates = staged(
        candidates.select("file_id", "line_no", row_number.alias("place")).filter(
            "place > 1"
        ),
        "repeated-lines",
    )
    status = F.expr("IF(place IS NULL, verdict, 'duplicate')")
    return (
        validated.join(duplicates, ["file_id", "line_no"], "left")
        .withColumn("verdict", status)
        .drop("place")
    )


def _validate_lines_per_chunk(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Validate lines, detecting duplicates only within each chunk of a file."""
    # Repartition by the leading id before parsing, so a single shuffle both spreads a large file
    # across tasks and co-locates duplicate ids.
    leading_id = """coalesce(try_cast(btrim(substring_index(line, ',', 1), '"') AS BIGINT), line_no)"""
    partition_keys = ("file_id", "stretch", "leading_id")
    municipality_names = municipalities.selectExpr(
        "municipality AS known_place"
    ).distinct()
    flag_values = ", ".join(FLAGS)
    out_of_range = f"least({flag_values}) < 0 OR greatest({flag_values}) > 1 OR age NOT BETWEEN 0 AND {MAX_AGE}"
    validation_error = (
        F.when(~F.col("has_header"), "bad_header")
        .when(F.isnull("record"), "malformed")
        .when(~flags.all_flags_not_null(("record_id", *FLAGS)), "incomplete")
        .when(F.expr(out_of_range), "out_of_range")
        .when(F.isnull("known_place"), "unknown_place")
    )
    first_valid_line_no = F.expr("min(IF(fault IS NULL, line_no, NULL))").over(
        Window.partitionBy(*partition_keys)
    )
    return (
        lines.withColumns(
            {
                "stretch": F.expr(f"line_no DIV {STRETCH_LINES}"),
                "leading_id": F.expr(leading_id),
            }
        )
        .repartition(*partition_keys)
        .withColumn("record", parse_line(F.col("line"), UPLOAD_SCHEMA))
        .select("*", "record.*")
        .join(municipality_names, F.expr("municipality = known_place"), "left")
        .withColumn("fault", validation_error)
        .withColumn("first_sound", first_valid_line_no)
        .selectExpr(
            "file_id",
            "line_no",
            "line",
            "record",
            f"coalesce(fault, IF(line_no = first_sound, '{ACCEPTED}', 'duplicate')) AS verdict",
        )
    )


def validate_uploads(
    uploads: DataFrame, municipalities: DataFrame
) -> dict[str, DataFrame]:
    """Return the accepted records, quarantined lines and per-file status counts, keyed by table name."""
    validated = validate_lines(data_lines(uploads), municipalities)
    file_report = (
        validated.select("file_id", "verdict")
        .unionByName(uploads.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.expr("count(verdict) AS data_lines"),
            *(
                F.expr(f"count_if(verdict = '{status}') AS {status}")
                for status in VALIDATION_STATUSES
            ),
        )
    )
    is_accepted = F.col("verdict") == ACCEPTED
    return {
        ACCEPTED: validated.filter(is_accepted).select(
            "file_id", "line_no", "record.*"
        ),
        QUARANTINE: validated.filter(~is_accepted).select(
            "file_id", "line_no", "line", "verdict"
        ),
        FILE_REPORT: file_report,
    }


def upload_validation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the valid records of all uploads, quarantine rejected lines, and return status counts per file."""
    tables = TableCatalog(spark, data_dir)
    store = TableStore(spark, output_dir or new_work_dir(spark, "uploads"))
    store.replace_all(
        validate_uploads(tables.read("upload_files"), tables.lookup("dim_municipality"))
    )
    store.commit()
    return store.read(FILE_REPORT)
