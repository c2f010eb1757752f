"""Frequency tables, crosstabs and the measures of association derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.functions.arithmetic import round_half_up, safe_divide
from needscope.operators.listing import window_aggregate
from needscope.operators.measures import get_weight_sql


def value_counts(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values of many columns in one pass, returning ``variable_name``, ``bucket``, ``by`` and ``people``.

    ``bucket`` is the value cast to a string; nulls form their own bucket.
    """
    return (
        df.selectExpr(*by, *(f"string({name}) AS {name}" for name in variables))
        .unpivot(list(by), list(variables), "variable_name", "bucket")
        .groupBy("variable_name", "bucket", *by)
        .agg(F.expr("count(*) AS people"))
    )


def crosstab(
    df: DataFrame, row_var: str, col_var: str, pivot_values: Mapping[str, str]
) -> DataFrame:
    """Count ``row_var`` by fixed values of ``col_var``; ``pivot_values`` maps output column names to those values.

    Rows where either variable is null are excluded, and empty cells are 0.
    """
    weight = F.expr(get_weight_sql(df))
    agg_exprs = [
        F.sum(F.when(F.col(col_var) == value, weight).otherwise(0)).alias(name)
        for name, value in pivot_values.items()
    ]
    return (
        df.filter(f"{row_var} IS NOT NULL AND {col_var} IS NOT NULL")
        .groupBy(row_var)
        .agg(*agg_exprs)
    )


def build_contingency_table(df: DataFrame, row_var: str, col_var: str) -> DataFrame:
    """Count ``people`` for each observed pair of non-null values."""
    non_null_df = df.filter(f"{row_var} IS NOT NULL AND {col_var} IS NOT NULL")
    return non_null_df.groupBy(row_var, col_var).agg(
        F.expr(f"sum({get_weight_sql(df)}) AS people")
    )


def fill_missing_cells(counts: DataFrame, row_var: str, col_var: str) -> DataFrame:
    """Add a zero count for each combination of values missing from a contingency table.

    ``col_var`` must have low cardinality, as the tiers do.
    """
    return (
        counts.withColumn("labels", window_aggregate(F.collect_set(col_var)))
        .select(
            row_var,
            F.col(col_var).alias("seen"),
            "people",
            F.explode("labels").alias(col_var),
        )
        .groupBy(row_var, col_var)
        .agg(F.expr(f"sum(IF(seen = {col_var}, people, 0)) AS people"))
    )


def commonest(value_col: str, weight_col: str = "people") -> Column:
    """Return an aggregate that picks the non-null value with the greatest weight, breaking ties by lowest value."""
    return F.expr(
        f"min_by({value_col}, struct(-{weight_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)"
    )


def compute_agreement_metrics(
    counts: DataFrame, row_var: str, col_var: str
) -> DataFrame:
    """Compute a contingency table's majority label and purity per ``row_var``, plus overall purity and Cramer's V."""
    marginals = counts.withColumns(
        {
            "total": window_aggregate(F.sum("people")),
            "row_total": window_aggregate(F.sum("people"), row_var),
            "column_total": window_aggregate(F.sum("people"), col_var),
        }
    ).withColumn("expected", F.expr("double(row_total) * column_total / total"))
    # An empty cell adds its expected count to chi-squared, so one term covers all of a row's missing cells.
    empty_cells_sql = (
        "double(max(row_total)) * (max(total) - sum(column_total)) / max(total)"
    )
    row_stats = (
        marginals.withColumn("labels", F.size(window_aggregate(F.collect_set(col_var))))
        .groupBy(row_var, "total", "labels")
        .agg(
            commonest(col_var).alias("majority"),
            F.expr("max(people) AS in_majority"),
            F.expr(
                f"sum(pow(people - expected, 2) / expected) + {empty_cells_sql} AS chi_squared"
            ),
            F.expr("sum(people) AS people"),
        )
    )
    min_dof = F.least(window_aggregate(F.count("*")), "labels") - 1
    return row_stats.select(
        row_var,
        "people",
        "majority",
        safe_divide("in_majority", "people").alias("purity"),
        safe_divide(window_aggregate(F.sum("in_majority")), "total").alias(
            "overall_purity"
        ),
        F.sqrt(
            safe_divide(
                window_aggregate(F.sum("chi_squared")), min_dof * F.col("total")
            )
        ).alias("cramers_v"),
    )


def information_gain(counts: DataFrame, label_col: str, digits: int = 6) -> DataFrame:
    """Compute ``categories``, ``information_gain`` and ``gain_ratio`` for each variable.

    ``counts`` is the output of ``value_counts`` grouped by ``label_col``. The gain is the mutual information
    of variable and label in bits; the ratio divides it by the variable's entropy to correct the bias towards
    high-cardinality variables.
    """
    marginals = counts.withColumns(
        {
            "total": window_aggregate(F.sum("people"), "variable_name"),
            "in_bucket": window_aggregate(F.sum("people"), "variable_name", "bucket"),
            "with_label": window_aggregate(F.sum("people"), "variable_name", label_col),
        }
    )
    variable_stats = marginals.groupBy("variable_name").agg(
        F.expr("count(DISTINCT struct(bucket)) AS categories"),
        F.expr(
            "greatest(0D, sum(people / total * log2(people / in_bucket / (with_label / total)))) AS gain"
        ),
        F.expr("sum(people / total * log2(total / in_bucket)) AS entropy"),
    )
    return variable_stats.select(
        "variable_name",
        "categories",
        round_half_up("gain", digits).alias("information_gain"),
        round_half_up(safe_divide("gain", "entropy"), digits).alias("gain_ratio"),
    )
