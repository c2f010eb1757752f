"""Registry population statistics: category shares, distributions, tier summaries and stratified sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import bands, text
from needscope.functions.arithmetic import percent, safe_divide
from needscope.functions.chance import SEED, draw
from needscope.operators import frequencies, indicators, measures, payloads, ranking
from needscope.operators.listing import window_aggregate
from needscope.operators.measures import MEASURE_INPUT_COLUMNS
from needscope.operators.star import StarSchema
from needscope.schema import FLAGS, PERSON_FIELDS

# Histogram bin width for each numeric variable.
BIN_WIDTHS = {"age": 10, "score": 1}


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's size, share, area counts, mean score, poverty rate and most common deprivation."""
    star = StarSchema(spark, data_dir)
    facts_df = star.rows("tier", "area_type", *MEASURE_INPUT_COLUMNS, *FLAGS)
    summary_df = (
        facts_df.filter("tier IS NOT NULL")
        .groupBy("tier")
        .agg(
            *measures.base_aggregates(),
            F.count_if(F.col("area_type") == star.vocabulary.urban).alias("urban"),
            F.count_if(F.col("area_type") == star.vocabulary.rural).alias("rural"),
            indicators.flag_counts_agg(),
        )
        .withColumn("commonest", indicators.most_common_flag())
    )
    return summary_df.select(
        "tier",
        text.label_code("tier").alias("tier_code"),
        text.label_name("tier").alias("tier_name"),
        "people",
        percent("people", window_aggregate(F.sum("people")), 1).alias("share_pct"),
        "urban",
        "rural",
        measures.avg_score().alias("avg_score"),
        measures.poverty_rate(1).alias("rate"),
        F.expr("commonest.indicator_code AS top_indicator"),
        percent("commonest.affected", "commonest.known", 1).alias("top_pct"),
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and shares of people by year, sex and tier, and by area type within each tier."""
    grain = ("survey_year", "sex", "tier", "area_type")
    counts_df = StarSchema(spark, data_dir).rows(*grain).groupBy(*grain).count()
    breakdown_expr = """stack(4,
        'year', NULL, string(survey_year),
        'sex', NULL, sex,
        'tier', NULL, tier,
        'area_in_tier', tier, area_type) AS (breakdown, parent, category)"""
    return (
        counts_df.selectExpr(breakdown_expr, "count")
        .groupBy("breakdown", "parent", "category")
        .agg(F.expr("sum(count) AS people"))
        .withColumn(
            "share_pct",
            percent(
                "people", window_aggregate(F.sum("people"), "breakdown", "parent"), 2
            ),
        )
    )


def population_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two population pyramids: counts by sex for each age band and for each education level."""
    facts_df = StarSchema(spark, data_dir).rows("sex", "age", "education")
    counts_df = facts_df.groupBy(
        "sex", bands.age_band().alias("age"), "education"
    ).count()
    return (
        counts_df.selectExpr(
            "stack(2, 'age', age, 'education', education) AS (pyramid, band)",
            "sex",
            "count",
        )
        .groupBy("pyramid", "band")
        .agg(
            F.expr("sum(IF(sex = 'Female', count, 0)) AS female"),
            F.expr("sum(IF(sex = 'Male', count, 0)) AS male"),
            F.expr("sum(IF(sex IN ('Female', 'Male'), 0, count)) AS other_or_unknown"),
        )
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables and histograms of the main variables by poverty label, including null labels."""
    variables = (*PERSON_FIELDS, "tier", "area", *BIN_WIDTHS)
    facts_df = StarSchema(spark, data_dir).rows(*variables, "is_poor")
    binned_df = facts_df.withColumns(
        {name: bands.bin_start(name, width) for name, width in BIN_WIDTHS.items()}
    )
    return frequencies.value_counts(binned_df, variables, by=["is_poor"]).withColumn(
        "share",
        safe_divide(
            "people", window_aggregate(F.sum("people"), "variable_name", "is_poor")
        ),
    )


def result_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize counts by area and tier into the three JSON chart formats: records, lists and matrix."""
    grain = ("area", "tier")
    counts_df = (
        StarSchema(spark, data_dir)
        .rows(*grain)
        .groupBy(*grain)
        .agg(F.expr("count(*) AS people"))
    )
    json_columns = {
        "records": payloads.records_json(),
        "lists": payloads.lists_json(counts_df.columns),
        "matrix": payloads.matrix_json(
            *grain, "people", keys=("areas", "tiers"), sparse=True
        ),
    }
    return (
        payloads.aggregate_entries(counts_df, grain)
        .withColumns(json_columns)
        .unpivot([], list(json_columns), "shape", "payload")
    )


def approx_distinct_persons(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct persons interviewed in each department, per year and over 'all' years.

    Uses HyperLogLog sketches with ``2 ** precision`` registers, giving a relative error of about 0.8%
    by default. The yearly sketches are merged for 'all', so person IDs are never shuffled.
    """
    facts_df = StarSchema(spark, data_dir).rows(
        "department_code", "survey_year", "person_sk", "is_poor"
    )
    sketch_inputs = {
        "persons": "person_sk",
        "poor_persons": "IF(is_poor = 1, person_sk, NULL)",
    }
    yearly_sketches_df = facts_df.groupBy("department_code", "survey_year").agg(
        F.expr("count(*) AS interviews"),
        *(
            F.expr(f"hll_sketch_agg({key_expr}, {precision}) AS {name}")
            for name, key_expr in sketch_inputs.items()
        ),
    )
    return (
        yearly_sketches_df.withColumn(
            "year_label", F.explode(text.year_labels("survey_year"))
        )
        .groupBy("department_code", "year_label")
        .agg(
            F.expr("sum(interviews) AS interviews"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in sketch_inputs
            ),
        )
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = SEED
) -> DataFrame:
    """Return a weighted sample of ``1 / one_in`` of the records, stratified by municipality and area.

    Sample sizes are exact, rounded up so every stratum is represented. The result is deterministic for a given seed.
    """
    strata = ("municipality_sk", "area_sk")
    columns = ("record_id", *strata, "score", "is_poor")
    records_df = StarSchema(spark, data_dir).rows(*columns).distinct()
    randomized_df = records_df.withColumn(
        "draw", draw("record_id", seed, purpose="sample")
    ).withColumn(
        "block",
        ranking.hash_block("draw", ranking.choose_block_count(records_df, one_in)),
    )
    return ranking.top_fraction_per_group(
        randomized_df, strata, ["draw", "record_id"], one_in
    ).selectExpr(
        *columns,
        "group_size AS stratum_records",
        f"group_size / ceil(group_size / {one_in}) AS weight",
    )
