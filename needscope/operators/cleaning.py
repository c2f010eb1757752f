"""Parse, decode and deduplicate versions of manually entered registry records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needscope.functions import flags, text
from needscope.schema import FLAGS, PERSON_FIELDS, POVERTY_CUTOFF
from needscope.sources.tables import TableCatalog

# The natural key used to look up each dimension.
DIMENSION_CODES = {
    "municipality": "municipality_code",
    "area": "area_code",
    "tier": "subtier",
}

# Sort keys for a record's versions. A null timestamp sorts as the oldest.
VERSION_ORDER = ("updated_at", "change_id")

_NUMBER_PARSERS = {
    "survey_year": text.parse_year,
    "age": text.parse_age,
    **dict.fromkeys(FLAGS, text.parse_flag),
}


def parse_numeric_fields(
    names: Sequence[str] = tuple(_NUMBER_PARSERS),
) -> dict[str, Column]:
    """Map each numeric field to an expression that parses it as an integer. Invalid values become null."""
    return {name: _NUMBER_PARSERS[name](name) for name in names}


def clean_changes(changes: DataFrame) -> DataFrame:
    """Trim every field, replace missing-value placeholders with null, upper-case codes and parse numbers.

    ``invalid_fields`` counts the numeric fields that have a value but fail validation.
    """
    text_exprs = {
        name: text.normalize_code(name)
        for name in (*DIMENSION_CODES.values(), *PERSON_FIELDS)
    }
    text_exprs["remarks"] = text.trim_whitespace("remarks")
    numeric_exprs = {
        f"typed_{name}": expr for name, expr in parse_numeric_fields().items()
    }
    # Parse in the first projection and only validate in the second, so no field is trimmed twice.
    unparsed_sql = [
        f"IF(typed_{name} IS NULL, {name}, NULL)" for name in _NUMBER_PARSERS
    ]
    validated_exprs = {
        **{name: text.nullify_placeholders(name) for name in text_exprs},
        **{name: F.expr(f"typed_{name}") for name in _NUMBER_PARSERS},
        "invalid_fields": text.count_non_missing(unparsed_sql),
    }
    return (
        changes.withColumns(text_exprs | numeric_exprs)
        .withColumns(validated_exprs)
        .drop(*numeric_exprs)
    )


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest version for each non-null ``record_id``.

    Spark also applies the limit of one row per record in every task before the shuffle, so a record with
    very many versions does not skew its window partition.
    """
    window = Window.partitionBy("record_id").orderBy(
        *map(F.desc_nulls_last, VERSION_ORDER)
    )
    ranked_df = changes.filter("record_id IS NOT NULL").withColumn(
        "recency", F.row_number().over(window)
    )
    return ranked_df.filter("recency = 1").drop("recency")


def with_dimension_columns(
    changes: DataFrame,
    tables: TableCatalog,
    dimension_cols: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Replace raw codes with the columns listed for each dimension. Unmatched codes give nulls.

    If a dimension has duplicate codes, the lowest surrogate key is used, so the join cannot duplicate records.
    """
    for dimension, columns in dimension_cols.items():
        code_col = DIMENSION_CODES[dimension]
        agg_exprs = [
            F.expr(f"min_by({name}, {dimension}_sk) AS {name}") for name in columns
        ]
        lookup_df = (
            tables.lookup(f"dim_{dimension}")
            .groupBy(F.expr(f"{code_col} AS known_code"))
            .agg(*agg_exprs)
        )
        keyed_df = changes.withColumn("known_code", text.normalize_code(code_col)).drop(
            code_col
        )
        changes = keyed_df.join(lookup_df, "known_code", "left").drop("known_code")
    return changes


def decode_person_fields(changes: DataFrame, code_book: DataFrame) -> DataFrame:
    """Replace each person field's code with its label from the code book. Unmatched codes give null."""
    for name in PERSON_FIELDS:
        lookup_df = code_book.filter(F.col("field_name") == name).selectExpr(
            "field_code", f"meaning AS {name}"
        )
        keyed_df = changes.withColumn("field_code", text.normalize_code(name)).drop(
            name
        )
        changes = keyed_df.join(lookup_df, "field_code", "left").drop("field_code")
    return changes


def with_poverty_measures(
    records: DataFrame, cutoff: int = POVERTY_CUTOFF
) -> DataFrame:
    """Add ``score``, the number of deprivations, and ``is_poor``. Both are null if any flag is null."""
    count = flags.deprivation_count()
    return records.withColumns(
        {"score": count.cast("double"), "is_poor": (count >= cutoff).cast("int")}
    )
