"""Transform the raw extract into a star schema that every query in this library can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import bands
from needscope.operators import cleaning
from needscope.operators.dimensional import (
    validate_referential_integrity,
    build_star_schema,
)
from needscope.runtime import staged, new_work_dir
from needscope.schema import DIMENSIONS, EXTRACT_TABLE, FACT_TABLE, FLAGS, TABLE_SCHEMAS
from needscope.sources.store import TableStore
from needscope.sources.tables import TableCatalog

QUARANTINE = "quarantine"

_CODED_ATTRIBUTES = {
    name: TABLE_SCHEMAS[f"dim_{name}"].names[1:] for name in cleaning.DIMENSION_CODES
}

# The extract has no person id or month, so each record gets its own person row and periods have a yearly grain.
_ATTRIBUTES = {
    **_CODED_ATTRIBUTES,
    "period": ["line_no", "survey_year", "survey_month"],
}

_FLAT_COLUMNS = (
    *(
        "record_id",
        "department",
        "municipality",
        "area",
        "tier",
        "subtier",
        "survey_year",
    ),
    *("sex", "age", "age_band", "literacy", "education", "pension", "activity"),
    *FLAGS,
    *("int(score) AS score", "poverty_status"),
)


def current_records(tables: TableCatalog) -> DataFrame:
    """Return the latest version of each record with an id, typed, decoded and with derived columns added."""
    typed = (
        tables.read(EXTRACT_TABLE)
        .drop("received_at", "remarks")
        .withColumns(cleaning.parse_numeric_fields())
    )
    latest = cleaning.get_latest_versions(typed).drop("updated_at")
    decoded = cleaning.decode_person_fields(
        cleaning.with_dimension_columns(latest, tables, _CODED_ATTRIBUTES),
        tables.lookup("code_book"),
    )
    return cleaning.with_poverty_measures(decoded).withColumns(
        {"age_band": bands.age_band(), "poverty_status": bands.poverty_status()}
    )


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Join the stored fact table to its dimensions and return one denormalised row per record."""
    tables = TableCatalog(spark, warehouse_dir)
    records = tables.read(FACT_TABLE)
    for name in DIMENSIONS:
        records = records.join(tables.lookup(f"dim_{name}"), f"{name}_sk", "left")
    return records.selectExpr(*_FLAT_COLUMNS)


def warehouse_build_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a fact table and five dimensions from the raw extract, and return the denormalised records.

    Rows without a record id are quarantined. The new tables replace the old ones only after every
    foreign key in the fact table is verified to match exactly one dimension row.
    """
    output_dir = output_dir or new_work_dir(spark, "warehouse")
    tables = TableCatalog(spark, data_dir)
    records = staged(current_records(tables), "current-records").withColumns(
        {
            "person_sk": F.col("record_id"),
            "stored_cluster": F.expr("int(NULL)"),
            "survey_month": F.expr("int(NULL)"),
            "line_no": F.expr("coalesce(survey_year, -1L)"),
        }
    )
    facts, dimensions = build_star_schema(
        records, {f"{name}_sk": columns for name, columns in _ATTRIBUTES.items()}
    )
    dimensions["person_sk"] = records.select(
        *TABLE_SCHEMAS["dim_person"].names, "age_band"
    )

    store = TableStore(spark, output_dir)
    store.replace_all(
        {
            FACT_TABLE: facts.selectExpr(
                *TABLE_SCHEMAS[FACT_TABLE].names, "poverty_status", "change_id"
            ),
            **{f"dim_{name}": dimensions[f"{name}_sk"] for name in DIMENSIONS},
            QUARANTINE: tables.read(EXTRACT_TABLE).filter("record_id IS NULL"),
        }
    )
    validate_referential_integrity(
        store.read(FACT_TABLE),
        {f"{name}_sk": store.read(f"dim_{name}") for name in DIMENSIONS},
    )
    store.commit(extends=tables.location)
    return read_warehouse(spark, output_dir)
