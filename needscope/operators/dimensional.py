"""Build a star schema from flat records and validate its referential integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.runtime import collect_small


def surrogate_key(attributes: Sequence[str]) -> Column:
    """Hash a dimension member's attributes into a 64-bit surrogate key.

    The key is computed directly on the fact rows, so it needs no sequence or dimension join and is
    stable across builds. Null markers distinguish (null, x) from (x, null).
    """
    return F.expr(
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in attributes)})"
    )


def build_star_schema(
    records: DataFrame, dimensions: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split flat ``records`` into a fact table and a mapping from key column to dimension table.

    ``dimensions`` maps each key column to the attributes that move into its dimension. Null
    attributes form a regular dimension member, so foreign keys are never null.
    """
    keyed_df = records.withColumns(
        {key: surrogate_key(attributes) for key, attributes in dimensions.items()}
    )
    facts = keyed_df.drop(
        *(name for attributes in dimensions.values() for name in attributes)
    )
    return facts, {
        key: keyed_df.select(key, *attributes).distinct()
        for key, attributes in dimensions.items()
    }


def validate_referential_integrity(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ``ValueError`` unless dimension keys are unique and every foreign key matches a dimension row."""
    keys = facts.unpivot([], list(dimensions), "key_name", "key").withColumn(
        "members", F.lit(0)
    )
    for name, dimension in dimensions.items():
        keys = keys.unionByName(
            dimension.selectExpr(
                f"'{name}' AS key_name", f"{name} AS key", "1 AS members"
            )
        )
    invalid_keys = (
        keys.groupBy("key_name", "key")
        .agg(F.expr("sum(members) AS members"))
        .filter("members <> 1")
    )
    violation_counts = dict(collect_small(invalid_keys.groupBy("key_name").count()))
    if violation_counts:
        raise ValueError(f"Keys without exactly one dimension row: {violation_counts}")
