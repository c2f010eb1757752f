"""Load validated uploads into a table for analysis, keeping the latest version of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.jobs.upload_validation import (
    ACCEPTED,
    FILE_REPORT,
    QUARANTINE,
    validate_uploads,
)
from needscope.operators import cleaning
from needscope.runtime import run_concurrently, staged, new_work_dir
from needscope.schema import UPLOAD_SCHEMA
from needscope.sources.store import TableStore, UpsertSpec
from needscope.sources.tables import TableCatalog

UPLOADED_RECORDS = "uploaded_records"

_LATEST_UPLOAD = UpsertSpec(
    "record_id", ("uploaded_at", "file_id"), {"uploads": "sum(uploads)"}
)


def enrich_records(accepted: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``score``, ``is_poor`` and ``municipality_sk``, which is null if the municipality name is ambiguous."""
    municipality_keys = municipalities.groupBy("municipality").agg(
        F.expr("IF(count(*) = 1, min(municipality_sk), NULL) AS municipality_sk")
    )
    return cleaning.with_poverty_measures(
        accepted.join(municipality_keys, "municipality", "left")
    )


def upload_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate new uploads, upsert their valid records into the target table, and return that table.

    Each record comes from the latest file it was accepted from, and ``uploads`` counts all such files. The file
    report is committed together with the records, so it also tracks which files have been loaded.
    """
    tables = TableCatalog(spark, data_dir)
    store = TableStore(spark, output_dir or new_work_dir(spark, "uploaded-records"))
    uploads = tables.read("upload_files")
    municipalities = tables.lookup("dim_municipality")
    if FILE_REPORT in store:
        new_file_ids = uploads.select("file_id").join(
            store.read(FILE_REPORT), "file_id", "left_anti"
        )
        uploads = uploads.join(
            staged(new_file_ids, "unloaded-files"), "file_id", "left_semi"
        )

    if FILE_REPORT not in store or not uploads.isEmpty():
        results = validate_uploads(uploads, municipalities)
        accepted = results[ACCEPTED].join(
            uploads.select("file_id", "uploaded_at"), "file_id"
        )
        records = enrich_records(accepted, municipalities).selectExpr(
            *(
                "record_id",
                "file_id",
                "1L AS uploads",
                "municipality_sk",
                *UPLOAD_SCHEMA.names[1:],
            ),
            *("int(score) AS score", "is_poor", "uploaded_at"),
        )
        run_concurrently(
            spark,
            [
                lambda: store.merge(UPLOADED_RECORDS, records, _LATEST_UPLOAD),
                lambda: store.append(QUARANTINE, results[QUARANTINE]),
                lambda: store.append(FILE_REPORT, results[FILE_REPORT]),
            ],
        )
        store.commit()
    return store.read(UPLOADED_RECORDS).drop("uploaded_at")
