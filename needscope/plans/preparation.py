"""Data preparation: cleaning, decoding, derived columns, joins and data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import bands, flags
from needscope.functions.text import concat_matching_names
from needscope.operators import cleaning, quality
from needscope.operators.star import DASHBOARD_DIMENSIONS, StarSchema
from needscope.schema import (
    DIMENSIONS,
    EXTRACT_TABLE,
    FACT_TABLE,
    FLAGS,
    MAX_AGE,
    PERSON_FIELDS,
    POVERTY_CUTOFF,
)
from needscope.sources.tables import TableCatalog

# Columns of the denormalized table that analysts export to their own tools.
WIDE_COLUMNS = (
    *("record_id", "department", "municipality", "longitude", "latitude"),
    *("sex", "age", "literacy", "education", "pension", "activity"),
    *("tier", "subtier", "area", "area_type", "survey_year"),
    *FLAGS,
    *("score", "is_poor", "stored_cluster"),
)

# Valid (min, max) range of each numeric column, by table.
VALID_RANGES = {
    FACT_TABLE: {
        **dict.fromkeys((*FLAGS, "is_poor"), (0, 1)),
        "score": (0, len(FLAGS)),
    },
    "dim_person": {"age": (0, MAX_AGE)},
    "dim_municipality": {"longitude": (-180, 180), "latitude": (-90, 90)},
}


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw extract's record versions, trim fields, set non-responses to null and cast numbers."""
    changes_df = (
        TableCatalog(spark, data_dir)
        .read(EXTRACT_TABLE)
        .drop("updated_at", "received_at")
    )
    return cleaning.clean_changes(changes_df.distinct())


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map codes to descriptions for each record version in the raw extract; ``undecoded`` lists unmapped fields."""
    tables = TableCatalog(spark, data_dir)
    codes_df = tables.read(EXTRACT_TABLE).select(
        "change_id", *cleaning.DIMENSION_CODES.values(), *PERSON_FIELDS
    )
    enriched_df = cleaning.with_dimension_columns(
        codes_df.distinct(), tables, {name: [name] for name in cleaning.DIMENSION_CODES}
    )
    fields = (*cleaning.DIMENSION_CODES, *PERSON_FIELDS)
    undecoded_fields = concat_matching_names(
        {name: f"{name} IS NULL" for name in fields}
    )
    return cleaning.decode_person_fields(
        enriched_df, tables.lookup("code_book")
    ).select("change_id", *fields, undecoded_fields.alias("undecoded"))


def derive_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the age band and poverty status description for each fact row."""
    return (
        StarSchema(spark, data_dir)
        .rows("record_id", "age", "is_poor")
        .select(
            "record_id",
            "age",
            bands.age_band().alias("age_band"),
            bands.poverty_status().alias("poverty_status"),
        )
    )


def deprivation_score(
    spark: SparkSession, data_dir: str, cutoff: int = POVERTY_CUTOFF
) -> DataFrame:
    """Score each record by the counting method, with equal weights per flag and with equal weights per domain.

    A record is poor by count with at least ``cutoff`` deprivations, and by weight with a score of at least 1/3.
    """
    scores_df = (
        StarSchema(spark, data_dir)
        .facts.select("record_id", flags.pattern())
        .distinct()
        .selectExpr(
            "record_id",
            f"IF(pattern < {flags.NUM_FLAG_PATTERNS}, pattern, NULL) AS pattern",
        )
        .withColumns(
            {
                "deprivations": F.bit_count("pattern"),
                "parts": flags.scaled_weighted_score(),
            }
        )
    )
    return scores_df.selectExpr(
        "record_id",
        "deprivations",
        f"int(deprivations >= {cutoff}) AS poor_by_count",
        f"parts / {flags.WEIGHT_SCALE} AS weighted_score",
        f"int(3 * parts >= {flags.WEIGHT_SCALE}) AS poor_by_weight",
    )


def star_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table from all fact rows. Duplicate keys in ``dim_period`` fan out the matching rows."""
    star = StarSchema(spark, data_dir)
    periods_df = star.tables.lookup("dim_period").select("period_sk", "survey_year")
    facts_df = star.rows(
        "period_sk", *(name for name in WIDE_COLUMNS if name != "survey_year")
    )
    return facts_df.join(periods_df, "period_sk", "left").selectExpr(*WIDE_COLUMNS)


def star_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's wide table from fully matched fact rows, using the first row for each period key."""
    return StarSchema(spark, data_dir).matched(*WIDE_COLUMNS)


def join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile batch and dashboard totals by counting unmatched fact rows, duplicates and join fan-out."""
    facts_df = StarSchema(spark, data_dir).rows(
        "record_id", "is_poor", *(f"{name}_rows" for name in DIMENSIONS)
    )
    dashboard_filter = " AND ".join(
        f"{name}_rows IS NOT NULL" for name in DASHBOARD_DIMENSIONS
    )
    missing_dims = concat_matching_names(
        {name: f"{name}_rows IS NULL" for name in DIMENSIONS}
    )
    return facts_df.groupBy(missing_dims.alias("missing_dims")).agg(
        F.expr("count(*) AS facts"),
        F.expr("count(DISTINCT record_id) AS distinct_records"),
        F.expr("count_if(is_poor = 1) AS poor"),
        F.expr(f"count_if({dashboard_filter}) AS dashboard_rows"),
        F.expr("sum(coalesce(period_rows, 1)) AS wide_rows"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for nulls, out-of-range values, duplicate keys and orphaned foreign keys."""
    tables = TableCatalog(spark, data_dir)
    facts_df, persons_df, municipalities_df = map(
        tables.read, (FACT_TABLE, "dim_person", "dim_municipality")
    )
    lookups = {
        f"{name}_sk": tables.lookup(f"dim_{name}")
        for name in DIMENSIONS
        if name != "person"
    }
    checks = [
        (
            FACT_TABLE,
            quality.check_rows(
                facts_df, facts_df.columns, VALID_RANGES[FACT_TABLE], lookups
            ),
        ),
        (FACT_TABLE, quality.check_orphans(facts_df, "person_sk", persons_df)),
        (FACT_TABLE, quality.check_duplicates(facts_df, "record_id")),
        (
            "dim_person",
            quality.check_rows(
                persons_df, persons_df.columns, VALID_RANGES["dim_person"]
            ),
        ),
        (
            "dim_municipality",
            quality.check_rows(
                municipalities_df, ranges=VALID_RANGES["dim_municipality"]
            ),
        ),
    ]
    for name in DIMENSIONS:
        checks.append(
            (
                f"dim_{name}",
                quality.check_duplicates(tables.read(f"dim_{name}"), f"{name}_sk"),
            )
        )
    return reduce(
        DataFrame.unionByName,
        (
            result_df.selectExpr(f"'{name}' AS table_name", "*")
            for name, result_df in checks
        ),
    )
