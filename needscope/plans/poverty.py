"""Standard poverty reports: counts and rates by demographic group and location."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.arithmetic import safe_divide
from needscope.operators import measures
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.sections import Section, compute_section_table
from needscope.operators.star import StarSchema
from needscope.schema import DOMAINS, FLAGS, POVERTY_CUTOFF, Vocabulary

# The batch report includes every fact row, and null attribute values form their own group.
REPORT_SECTIONS = {
    section.name: section
    for section in (
        Section("department", ("department",), ranked_by="rate"),
        Section("tier", ("tier", "subtier"), shows=("people",)),
        Section("area", ("area",), ranked_by="rate"),
        Section(
            "education",
            ("education",),
            shows=("people", "avg_score", "rate"),
            ranked_by="rate",
        ),
        Section("activity", ("activity", "pension"), shows=("people",)),
        Section(
            "municipality",
            ("municipality", "department"),
            shows=("people", "avg_score", "rate"),
            ranked_by="avg_score",
            top=10,
        ),
        Section("year", ("survey_year",)),
    )
}


def _to_dashboard_section(section: Section) -> Section:
    not_null_filters = [f"{name} IS NOT NULL" for name in section.groups]
    return replace(
        section,
        where=" AND ".join([*not_null_filters, section.where]),
        verdicts_required=False,
    )


def dashboard_sections(vocabulary: Vocabulary) -> dict[str, Section]:
    """Return the dashboard sections by name. They use fully matched fact rows and exclude null groups."""
    # Encode the placeholder as a hex literal so that it needs no SQL escaping.
    is_named = f"municipality <> string(X'{vocabulary.placeholder.encode().hex()}')"
    sections = (
        Section("department", ("department",)),
        Section("tier", ("tier", "subtier"), shows=("people",)),
        Section("area", ("area",)),
        Section(
            "education",
            ("education",),
            shows=("people", "avg_score", "rate"),
            rate_of_verdicts=True,
        ),
        Section(
            "activity",
            ("activity",),
            shows=("people", "poor", "rate"),
            rate_of_verdicts=True,
        ),
        Section(
            "municipality",
            ("municipality", "department"),
            ranked_by="avg_score",
            top=10,
            where=is_named,
        ),
        Section("year", ("survey_year",)),
    )
    return {section.name: _to_dashboard_section(section) for section in sections}


def _compute_report_section(
    spark: SparkSession, data_dir: str, section: Section
) -> DataFrame:
    return compute_section_table(
        StarSchema(spark, data_dir).rows(*section.groups, *MEASURE_INPUT_COLUMNS),
        section,
    )


def _compute_dashboard_section(
    spark: SparkSession, data_dir: str, section_name: str, top_n: int | None = None
) -> DataFrame:
    star = StarSchema(spark, data_dir)
    section = replace(dashboard_sections(star.vocabulary)[section_name], top=top_n)
    return compute_section_table(
        star.matched(*section.groups, *MEASURE_INPUT_COLUMNS), section
    )


def poverty_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return poverty measures by area (town, village or open country), highest rate first."""
    return _compute_report_section(spark, data_dir, REPORT_SECTIONS["area"])


def poverty_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and poor counts, mean score and poverty rate by department, highest rate first."""
    return _compute_report_section(spark, data_dir, REPORT_SECTIONS["department"])


def poverty_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of people, mean score and poverty rate by education level, highest rate first."""
    return _compute_report_section(spark, data_dir, REPORT_SECTIONS["education"])


def poverty_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and poor counts, mean score and poverty rate by survey year."""
    return _compute_report_section(spark, data_dir, REPORT_SECTIONS["year"])


def tier_subtier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by official tier and subtier."""
    return _compute_report_section(spark, data_dir, REPORT_SECTIONS["tier"])


def activity_pension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by economic activity and pension status, to identify informal employment."""
    return _compute_report_section(spark, data_dir, REPORT_SECTIONS["activity"])


def poorest_municipalities(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` municipalities by mean score, ranked on the published two-decimal value."""
    return _compute_report_section(
        spark, data_dir, replace(REPORT_SECTIONS["municipality"], top=count)
    )


def poorest_named_municipalities(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the dashboard's poorest municipalities from fully matched facts, excluding null and placeholder names."""
    return _compute_dashboard_section(spark, data_dir, "municipality", count)


def poverty_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poverty rate by economic activity, among fully matched fact rows with a poverty label."""
    return _compute_dashboard_section(spark, data_dir, "activity")


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return poverty measures for every combination of the area, tier, cluster and municipality slicers."""
    slicers = ("area", "tier", "stored_cluster", "municipality_code")
    return measures.build_poverty_cube(
        StarSchema(spark, data_dir).rows(*slicers, *MEASURE_INPUT_COLUMNS), slicers
    )


def regional_poverty_index(
    spark: SparkSession, data_dir: str, cutoff: int = POVERTY_CUTOFF
) -> DataFrame:
    """Compute the Alkire-Foster poverty index per municipality, per department and overall.

    The index is the headcount ratio (share of people with at least ``cutoff`` deprivations) times the intensity
    (their mean share of possible deprivations). Includes each domain's contribution. Rows with null flags are excluded.
    """
    star = StarSchema(spark, data_dir)
    meets_cutoff = flags.deprivation_count() >= cutoff
    municipalities_df = (
        star.facts.filter(flags.all_flags_not_null())
        .withColumn("poor", meets_cutoff.cast("int"))
        .groupBy("municipality_sk")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("sum(poor) AS poor"),
            *(
                F.sum(F.col("poor") * flags.deprivation_count(domain_flags)).alias(
                    domain
                )
                for domain, domain_flags in DOMAINS.items()
            ),
        )
        .join(
            star.dimension("municipality", "municipality_code", "department_code"),
            "municipality_sk",
            "left",
        )
    )
    region_stack_expr = "stack(3, 'municipality', municipality_code, 'department', department_code, 'all', NULL)"
    regions_df = (
        municipalities_df.selectExpr(
            "*", f"{region_stack_expr} AS (region_kind, region_code)"
        )
        .unionByName(
            spark.sql("SELECT 'all' AS region_kind, 0L AS people"),
            allowMissingColumns=True,
        )
        .groupBy("region_kind", "region_code")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in ("people", "poor", *DOMAINS))
        )
    )
    total_deprivations = " + ".join(DOMAINS)
    return regions_df.select(
        "region_kind",
        "region_code",
        "people",
        safe_divide("poor", "people").alias("headcount"),
        safe_divide(total_deprivations, f"poor * {len(FLAGS)}").alias("intensity"),
        F.zeroifnull(safe_divide(total_deprivations, f"people * {len(FLAGS)}")).alias(
            "poverty_index"
        ),
        *(
            safe_divide(domain, total_deprivations).alias(f"{domain}_share")
            for domain in DOMAINS
        ),
    )
