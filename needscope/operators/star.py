"""Star schema joins that enrich facts with only the dimension attributes a report requests."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.operators.membership import filter_by_dimension_keys
from needscope.operators.skew import detect_hot_keys, salted_join
from needscope.schema import DIMENSIONS, FACT_TABLE, FLAGS, TABLE_SCHEMAS, Vocabulary
from needscope.sources.tables import TableCatalog

# The dashboard shows only facts that have a matching row in each of these dimensions.
DASHBOARD_DIMENSIONS = ("municipality", "person", "tier", "area")

# Distinguishes even exact duplicates in different file splits, and is deterministic across retries.
_SALT_SOURCE_EXPR = (
    "hash(record_id, _metadata.file_size, _metadata.file_block_start) AS scatter"
)

_FACT_COLUMNS = TABLE_SCHEMAS[FACT_TABLE].names
_DIMENSION_BY_COLUMN = {
    column: dimension
    for dimension in DIMENSIONS
    for column in (*TABLE_SCHEMAS[f"dim_{dimension}"].names, f"{dimension}_rows")
    if column not in _FACT_COLUMNS
}


def deduplicate_periods(calendar_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``line_no`` per period, adding the period's row count as ``period_rows``."""
    first_row_exprs = [
        f"min_by({name}, line_no) AS {name}"
        for name in calendar_df.columns
        if name != "period_sk"
    ]
    return calendar_df.groupBy("period_sk").agg(
        *map(F.expr, first_row_exprs), F.expr("count(*) AS period_rows")
    )


class StarSchema:
    """Reads and joins the fact table and its five dimensions from a data directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableCatalog(spark, folder)

    @property
    def facts(self) -> DataFrame:
        """The fact table: one row per interview, including duplicates."""
        return self.tables.read(FACT_TABLE)

    @property
    def catalog(self) -> DataFrame:
        """The lookup table of each flag's label and domain."""
        return self.tables.lookup("indicator_catalog")

    @property
    def vocabulary(self) -> Vocabulary:
        """The labels of the tiers, the area types and the placeholder municipality."""
        return self.tables.vocabulary

    def dimension(self, name: str, *columns: str) -> DataFrame:
        """Return a dimension's surrogate key and ``columns`` for joining, with one row per key.

        In addition to stored columns, callers can select ``NAME_rows``, the source row count for the key.
        """
        source_df = self.tables.lookup(f"dim_{name}")
        dimension_df = (
            deduplicate_periods(source_df)
            if name == "period"
            else source_df.selectExpr("*", f"1 AS {name}_rows")
        )
        return dimension_df.selectExpr(f"{name}_sk", *columns)

    def rows(self, *columns: str, matching: Collection[str] = ()) -> DataFrame:
        """Return one row per fact with the requested fact and dimension columns.

        Dimensions in ``matching`` are inner joined and the rest are left joined. Dimensions that are
        neither selected from nor in ``matching`` are not read.

        The person dimension scales with the facts, so its join is normally the only one that shuffles
        them. Inner joins, which can drop facts, therefore run before it, and left joins run after.
        """
        attributes = {
            name: [c for c in columns if _DIMENSION_BY_COLUMN.get(c) == name]
            for name in DIMENSIONS
        }
        used_dims = [
            name for name in DIMENSIONS if attributes[name] or name in matching
        ]
        large_dims = [
            name for name in used_dims if not self.tables.is_small(f"dim_{name}")
        ]

        # Merged facts are not a direct file scan and lack _metadata, but they have no duplicates either.
        salt_source_sql = (
            "hash(record_id) AS scatter"
            if self.tables.has_changes(FACT_TABLE)
            else _SALT_SOURCE_EXPR
        )
        df = self.facts.selectExpr("*", salt_source_sql) if large_dims else self.facts
        for name in sorted(
            used_dims,
            key=lambda name: 1 if name == "person" else 0 if name in matching else 2,
        ):
            how = "inner" if name in matching else "left"
            if name in large_dims:
                df = self._join_large(
                    df,
                    name,
                    attributes[name],
                    how,
                    pack_flags=set(FLAGS) <= set(columns),
                )
            else:
                df = df.join(self.dimension(name, *attributes[name]), f"{name}_sk", how)
        return df.selectExpr(*columns)

    def matched(self, *columns: str) -> DataFrame:
        """Return ``columns`` for the facts that match every dimension in ``DASHBOARD_DIMENSIONS``."""
        return self.rows(*columns, matching=DASHBOARD_DIMENSIONS)

    def _join_large(
        self,
        df: DataFrame,
        name: str,
        attributes: list[str],
        how: str,
        pack_flags: bool,
    ) -> DataFrame:
        """Join a dimension that is too large to broadcast, minimizing shuffle size and skew."""
        join_key = f"{name}_sk"
        if not attributes:
            filtered_df = filter_by_dimension_keys(
                df, self.tables.read(f"dim_{name}"), join_key
            )
            if filtered_df is not None:
                return filtered_df

        hot_keys = detect_hot_keys(
            self.tables.scan(FACT_TABLE), join_key, self.tables.plain_bytes(FACT_TABLE)
        )
        packed_df = df.select("*", flags.pattern()) if pack_flags else df
        joined_df = salted_join(
            packed_df,
            self.dimension(name, *attributes),
            join_key,
            how,
            hot_keys,
            "scatter",
        )
        return (
            joined_df.withColumns(flags.unpack_flags()).drop("pattern")
            if pack_flags
            else joined_df
        )
