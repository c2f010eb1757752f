"""Export the reporting model for BI tools: the flags in long format and their dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from needscope.operators import indicators
from needscope.operators.star import StarSchema, deduplicate_periods
from needscope.runtime import ensure_min_parallelism, new_work_dir
from needscope.schema import DIMENSION_KEYS, DIMENSIONS, TABLE_SCHEMAS
from needscope.sources.store import TableStore

LONG_TABLE = "deprivations"


def bi_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row per fact and non-null flag, plus the five dimensions with one row per key.

    Unique dimension keys prevent join fan-out in a BI tool's one-to-many relationships. A rerun replaces all six
    tables in a single commit.
    """
    star = StarSchema(spark, data_dir)
    dimension_cols = (*DIMENSION_KEYS, "survey_year")
    facts_df = ensure_min_parallelism(star.facts).join(
        star.dimension("period", "survey_year"), "period_sk", "left"
    )
    long_df = indicators.with_indicator_labels(
        indicators.unpivot_flags(facts_df, ["record_id", *dimension_cols]), star.catalog
    )
    exports = {
        LONG_TABLE: long_df.select(
            "record_id",
            "indicator_code",
            "indicator_label",
            "deprived",
            *dimension_cols,
        )
    }
    for name in DIMENSIONS:
        exports[f"dim_{name}"] = star.tables.read(f"dim_{name}")
    exports["dim_period"] = deduplicate_periods(exports["dim_period"]).select(
        TABLE_SCHEMAS["dim_period"].names
    )

    store = TableStore(spark, output_dir or new_work_dir(spark, "bi-export"))
    store.replace_all(exports)
    store.commit()
    return store.read(LONG_TABLE)
