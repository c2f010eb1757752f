"""Poverty trends over time, at the geographic and individual level."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from needscope.functions import text
from needscope.functions.arithmetic import round_half_up, percent, safe_divide
from needscope.operators import measures
from needscope.operators.listing import window_aggregate
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.star import StarSchema


def area_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute urban and rural poverty rates and the gap between them, for each year and for 'all' years."""
    grain = ("survey_year", "area_type")
    star = StarSchema(spark, data_dir)
    counts_df = measures.tally(star.rows(*grain, *MEASURE_INPUT_COLUMNS), *grain)
    agg_exprs = [
        F.sum(F.when(F.col("area_type") == label, F.col(measure)).otherwise(0)).alias(
            f"{area}_{measure}"
        )
        for area, label in (
            ("urban", star.vocabulary.urban),
            ("rural", star.vocabulary.rural),
        )
        for measure in ("people", "poor")
    ]
    gap = safe_divide("100 * rural_poor", "rural_people") - safe_divide(
        "100 * urban_poor", "urban_people"
    )
    return (
        counts_df.withColumn("year_label", F.explode(text.year_labels("survey_year")))
        .unionByName(spark.sql("SELECT 'all' AS year_label"), allowMissingColumns=True)
        .groupBy("year_label")
        .agg(*agg_exprs)
        .select(
            "year_label",
            "urban_people",
            "rural_people",
            percent("urban_poor", "urban_people", 2).alias("urban_rate"),
            percent("rural_poor", "rural_people", 2).alias("rural_rate"),
            round_half_up(gap, 2).alias("gap"),
        )
    )


def municipality_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's yearly coverage, poverty rate and rank, with changes from the prior calendar year."""
    facts_df = StarSchema(spark, data_dir).rows(
        "municipality_sk",
        "survey_year",
        *MEASURE_INPUT_COLUMNS,
        matching=["municipality"],
    )
    yearly_df = measures.tally(
        facts_df.filter("survey_year IS NOT NULL"), "municipality_sk", "survey_year"
    ).select(
        "municipality_sk",
        "survey_year",
        "people",
        measures.poverty_rate().alias("rate"),
    )
    prior_year_window = (
        Window.partitionBy("municipality_sk")
        .orderBy("survey_year")
        .rangeBetween(-1, -1)
    )
    return yearly_df.withColumns(
        {
            "year_rank": F.rank().over(
                Window.partitionBy("survey_year").orderBy(F.desc("rate"))
            ),
            "people_change": F.col("people") - F.max("people").over(prior_year_window),
            "rate_change": round_half_up(
                F.col("rate") - F.max("rate").over(prior_year_window), 2
            ),
        }
    )


def poverty_change_decomposition(
    spark: SparkSession, data_dir: str, by: str = "area"
) -> DataFrame:
    """Decompose the year-over-year change in the poverty rate into within-group and composition effects.

    A registry is not a fixed panel, so more rural fieldwork can raise the rate even if no one's status changed.
    The Kitagawa decomposition splits the change into two additive components, in percentage points among records
    with a non-null ``is_poor``. A group present in only one of the years counts towards the composition effect.
    """
    facts_df = StarSchema(spark, data_dir).rows(
        "survey_year", by, *MEASURE_INPUT_COLUMNS
    )
    group_rates_df = measures.tally(
        facts_df.dropna(subset=["survey_year", "is_poor"]), "survey_year", by
    ).withColumns(
        {
            "share": safe_divide(
                "people", window_aggregate(F.sum("people"), "survey_year")
            ),
            "rate": safe_divide("poor", "people"),
        }
    )
    # Emit each group's share and rate twice: as current values for its own year and as prior values for the next.
    stack_expr = """stack(2, bigint(survey_year), share, rate, NULL, NULL, survey_year + 1L, NULL, NULL, share, rate)
        AS (survey_year, share_now, rate_now, share_before, rate_before)"""
    year_pairs_df = (
        group_rates_df.selectExpr(by, stack_expr)
        .groupBy("survey_year", by)
        .agg(
            F.expr("coalesce(max(rate_now), max(rate_before)) AS rate_now"),
            F.expr("coalesce(max(rate_before), max(rate_now)) AS rate_before"),
            F.expr("coalesce(max(share_now), 0) AS share_now"),
            F.expr("coalesce(max(share_before), 0) AS share_before"),
        )
    )
    metric_terms = {
        "rate": "share_now * rate_now",
        "rate_change": "share_now * rate_now - share_before * rate_before",
        "within_groups": "(share_now + share_before) / 2 * (rate_now - rate_before)",
        "through_mix": "(rate_now + rate_before) / 2 * (share_now - share_before)",
    }
    return (
        year_pairs_df.groupBy("survey_year")
        .agg(
            F.expr("max(share_now) > 0 AND max(share_before) > 0 AS has_both_years"),
            *(
                round_half_up(f"100 * sum({term})", 2).alias(name)
                for name, term in metric_terms.items()
            ),
        )
        .filter("has_both_years")
        .selectExpr("int(survey_year) AS survey_year", *metric_terms)
    )


def poverty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count poverty status transitions among people with a non-null ``is_poor`` in more than one year.

    Compares each person's first and last interviews, ordered by year, month and record id; a null month
    sorts first within its year. Returns one row per pair of first and last year.
    """
    columns = ["person_sk", "survey_year", "survey_month", "record_id", "is_poor"]
    first_last_df = (
        StarSchema(spark, data_dir)
        .rows(*columns)
        .dropna(subset=["person_sk", "survey_year", "is_poor"])
        .groupBy("person_sk")
        .agg(
            F.min(F.struct(*columns[1:])).alias("first"),
            F.max(F.struct(*columns[1:])).alias("last"),
        )
        .filter("first.survey_year < last.survey_year")
    )
    transitions = {
        "stayed_poor": (1, 1),
        "left_poverty": (1, 0),
        "became_poor": (0, 1),
        "stayed_out": (0, 0),
    }
    return (
        first_last_df.groupBy(
            F.expr("first.survey_year AS first_year"),
            F.expr("last.survey_year AS last_year"),
        )
        .agg(
            *(
                F.expr(
                    f"count_if(first.is_poor = {first_status} AND last.is_poor = {last_status}) AS {name}"
                )
                for name, (first_status, last_status) in transitions.items()
            )
        )
        .withColumns(
            {
                "exit_pct": percent("left_poverty", "left_poverty + stayed_poor", 2),
                "entry_pct": percent("became_poor", "became_poor + stayed_out", 2),
            }
        )
    )
