"""Incrementally update a stored star schema by upserting yearly batches of new and corrected records.

Every report can read the output directory. The extract has no person id or month, so each changed record gets
its own person row and a period at yearly grain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.jobs.summaries import publish_report
from needscope.operators import cleaning
from needscope.operators.cleaning import VERSION_ORDER
from needscope.runtime import (
    collect_small,
    read_in_bounded_splits,
    run_concurrently,
    staged,
    tasks_sized_for,
    new_work_dir,
)
from needscope.schema import EXTRACT_TABLE, FACT_TABLE, FLAGS, TABLE_SCHEMAS
from needscope.sources.store import TableStore, UpsertSpec
from needscope.sources.tables import TableCatalog

QUARANTINE = "quarantine"

# Each row stores its version, so batches can arrive out of order. Rows from the initial load have a null
# version, so any change supersedes them.
_NULL_CHANGE_COLUMNS = (
    "CAST(NULL AS timestamp_ntz) AS updated_at",
    "bigint(NULL) AS change_id",
)
_FACT_HISTORY = {
    "origin": "IF(bool_or(origin <> 'inserted'), 'updated', 'inserted')",
    "stored_cluster": "max(stored_cluster)",
}


def initialize_target(store: TableStore, tables: TableCatalog) -> None:
    """Commit the initial snapshot of the star schema, with duplicate fact rows removed."""
    facts = tables.read(FACT_TABLE).select(*TABLE_SCHEMAS[FACT_TABLE].names)
    with tasks_sized_for(facts):
        store.replace(
            FACT_TABLE,
            read_in_bounded_splits(facts)
            .distinct()
            .selectExpr("*", *_NULL_CHANGE_COLUMNS, "'kept' AS origin"),
        )
    store.replace_all(
        {
            "dim_person": tables.read("dim_person").selectExpr(
                *TABLE_SCHEMAS["dim_person"].names, *_NULL_CHANGE_COLUMNS
            ),
            "dim_period": tables.read("dim_period"),
        }
    )
    store.commit(deliveries={}, extends=tables.location)


def prepare_changes(extract: DataFrame, tables: TableCatalog) -> DataFrame:
    """Parse, decode and score the rows of ``extract`` that have a record id, and add their surrogate keys."""
    typed = (
        extract.filter("record_id IS NOT NULL")
        .drop("received_at", "remarks")
        .withColumns(cleaning.parse_numeric_fields())
    )
    keyed = cleaning.with_dimension_columns(
        typed, tables, {name: [f"{name}_sk"] for name in cleaning.DIMENSION_CODES}
    )
    return cleaning.with_poverty_measures(
        cleaning.decode_person_fields(keyed, tables.lookup("code_book"))
    ).selectExpr(
        "*",
        "xxhash64('record', record_id) AS person_sk",
        "nvl2(survey_year, xxhash64('year', survey_year), NULL) AS period_sk",
        "int(NULL) AS stored_cluster",
    )


def upsert_batch(
    store: TableStore, changes: DataFrame, null_id_rows: DataFrame
) -> None:
    """Upsert prepared ``changes`` and quarantine ``null_id_rows``. This operation is idempotent."""
    facts = changes.selectExpr(
        *TABLE_SCHEMAS[FACT_TABLE].names, *VERSION_ORDER, "'inserted' AS origin"
    )
    persons = changes.select(*TABLE_SCHEMAS["dim_person"].names, *VERSION_ORDER)
    periods = changes.selectExpr(
        "period_sk AS line_no", "period_sk", "survey_year", "int(NULL) AS survey_month"
    )
    if QUARANTINE in store:
        null_id_rows = null_id_rows.join(
            store.read(QUARANTINE), "change_id", "left_anti"
        )
    run_concurrently(
        changes.sparkSession,
        [
            lambda: store.merge(
                FACT_TABLE, facts, UpsertSpec("record_id", VERSION_ORDER, _FACT_HISTORY)
            ),
            lambda: store.merge(
                "dim_person", persons, UpsertSpec("person_sk", VERSION_ORDER)
            ),
            lambda: store.merge(
                "dim_period",
                periods.dropna(subset="period_sk"),
                UpsertSpec("line_no", ["survey_year"]),
            ),
            lambda: store.append(QUARANTINE, null_id_rows),
        ],
    )


def find_pending_batches(store: TableStore, extract: DataFrame) -> dict[int, str]:
    """Return the fingerprints of batches that are new or changed since last applied, keyed by arrival year."""
    fingerprints = extract.groupBy("delivery").agg(
        F.expr("concat_ws(':', count(*), sum(hash(change_id)))")
    )
    applied = store.progress["deliveries"]
    return {
        year: fingerprint
        for year, fingerprint in sorted(collect_small(fingerprints))
        if applied.get(str(year)) != fingerprint
    }


def upsert_pending_batches(tables: TableCatalog, store: TableStore) -> None:
    """Upsert the raw extract into the stored star schema, one batch per arrival year.

    Each batch writes only the records that it changes. An interrupted run resumes from the first
    uncommitted batch.
    """
    if FACT_TABLE not in store:
        initialize_target(store, tables)

    extract = tables.read(EXTRACT_TABLE).withColumn("delivery", F.year("received_at"))
    pending = find_pending_batches(store, extract)
    if pending:
        pending_df = extract.filter(F.col("delivery").isin(*pending))
        staged_dfs = run_concurrently(
            tables.spark,
            [
                lambda: staged(
                    prepare_changes(pending_df, tables), "changes", ["delivery"]
                ),
                lambda: staged(
                    pending_df.filter("record_id IS NULL").distinct(),
                    "unidentified",
                    ["delivery"],
                ),
            ],
        )
        for year, fingerprint in pending.items():
            upsert_batch(
                store,
                *(
                    df.filter(f"delivery = {year}").drop("delivery")
                    for df in staged_dfs
                ),
            )
            store.commit(
                deliveries={**store.progress["deliveries"], str(year): fingerprint}
            )


def warehouse_upsert_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending registry batches into a stored star schema and return its current facts.

    ``origin`` indicates whether a record was 'kept', 'updated' or 'inserted'.
    """
    store = TableStore(spark, output_dir or new_work_dir(spark, "current-star"))
    upsert_pending_batches(TableCatalog(spark, data_dir), store)
    dimension_keys = ("municipality_sk", "tier_sk", "area_sk")
    return store.read(FACT_TABLE).select(
        "record_id", "origin", "change_id", *dimension_keys, *FLAGS, "score", "is_poor"
    )


def report_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending registry batches into a stored star schema and publish the seven standard reports from it."""
    output_dir = output_dir or new_work_dir(spark, "current-star")
    upsert_pending_batches(TableCatalog(spark, data_dir), TableStore(spark, output_dir))
    return publish_report(spark, output_dir, output_dir)
