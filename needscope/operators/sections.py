"""Multi-section reports, computed with grouping sets in a single pass over the facts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needscope.operators import listing, measures

MEASURE_TYPES = {
    "people": "bigint",
    "poor": "bigint",
    "avg_score": "double",
    "rate": "double",
}


@dataclass(frozen=True)
class Section:
    """Definition of one aggregated table in a report.

    Attributes:
        name: Section name in the report.
        groups: One or two grouping columns, also used for sorting and as tiebreakers.
        shows: Measures to include in the output.
        ranked_by: Measure to sort by, descending, ahead of the grouping columns.
        top: Maximum number of groups to return.
        where: SQL predicate on the grouping columns.
        verdicts_required: Whether ``poor`` is null, rather than zero, when a group's ``is_poor`` is all null.
        rate_of_verdicts: Whether the rate's denominator excludes people with a null ``is_poor``.
    """

    name: str
    groups: tuple[str, ...]
    shows: tuple[str, ...] = tuple(MEASURE_TYPES)
    ranked_by: str | None = None
    top: int | None = None
    where: str = "true"
    verdicts_required: bool = True
    rate_of_verdicts: bool = False

    def measure_sql(self, name: str | None) -> str:
        """Return SQL that derives a measure from a group's aggregates, or ``NULL`` if it is not in ``shows``."""
        is_reportable = "verdicts > 0" if self.verdicts_required else "true"
        measure_exprs = {
            "people": "people",
            "poor": f"IF({is_reportable}, poor, NULL)",
            "avg_score": "avg_score",
            "rate": (
                "verdict_rate"
                if self.rate_of_verdicts
                else f"IF({is_reportable}, poverty_rate, NULL)"
            ),
        }
        return measure_exprs[name] if name in self.shows else "NULL"


def get_grouping_columns(sections: Sequence[Section]) -> list[str]:
    """Return the distinct grouping columns of ``sections``."""
    return list(dict.fromkeys(name for section in sections for name in section.groups))


def compute_sections(df: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Compute all ``sections`` as one table of ``section_name``, ``row_rank``, grouping columns and measures.

    Grouping columns and measures that a section does not use are null in its rows.
    """
    group_cols = get_grouping_columns(sections)
    aggregated_df = df.groupingSets(
        [list(section.groups) for section in sections], *group_cols
    ).agg(F.grouping_id().alias("grouping"), *measures.base_aggregates())
    section_rows = F.array_compact(
        F.array(*(_section_row_struct(section, group_cols) for section in sections))
    )
    rank_window = Window.partitionBy("section_name").orderBy(
        F.desc_nulls_last("standing"), "group_1", "group_2"
    )
    return (
        _with_measures(aggregated_df)
        .select(*group_cols, F.inline(section_rows))
        .withColumn("row_rank", F.row_number().over(rank_window))
        .filter("last_rank IS NULL OR row_rank <= last_rank")
        .drop("standing", "last_rank")
    )


def compute_section_table(df: DataFrame, section: Section) -> DataFrame:
    """Compute a single section, returning only its own columns and ``row_rank``."""
    measure_exprs = [f"{section.measure_sql(name)} AS {name}" for name in section.shows]
    aggregated_df = measures.tally(df.filter(section.where), *section.groups)
    section_df = _with_measures(aggregated_df).selectExpr(
        *section.groups, *measure_exprs
    )
    order_by = (
        [F.desc_nulls_last(section.ranked_by), *section.groups]
        if section.ranked_by
        else section.groups
    )
    return (
        listing.with_row_rank(section_df, *order_by)
        if section.top is None
        else listing.top(section_df, section.top, *order_by)
    )


def to_document(
    rows: Sequence[dict], sections: Sequence[Section]
) -> dict[str, list[dict]]:
    """Convert collected ``compute_sections`` rows to one list of records per section, sorted by rank."""
    sorted_rows = sorted(rows, key=lambda row: row["row_rank"])
    return {
        section.name: [
            {name: row[name] for name in section.groups + section.shows}
            for row in sorted_rows
            if row["section_name"] == section.name
        ]
        for section in sections
    }


def _with_measures(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.withColumns(
        {
            "avg_score": measures.avg_score(),
            "poverty_rate": measures.poverty_rate(),
            "verdict_rate": measures.verdict_rate(),
        }
    )


def _section_row_struct(section: Section, group_cols: Sequence[str]) -> Column:
    """Build a group's output struct for ``section``, or null if it is in another grouping set or filtered out."""
    group_1, group_2 = (*section.groups, "NULL")[:2]
    fields = [
        f"'{section.name}' AS section_name",
        f"string({group_1}) AS group_1",
        f"string({group_2}) AS group_2",
        *(
            f"{data_type}({section.measure_sql(name)}) AS {name}"
            for name, data_type in MEASURE_TYPES.items()
        ),
        f"double({section.measure_sql(section.ranked_by)}) AS standing",
        f"int({'NULL' if section.top is None else section.top}) AS last_rank",
    ]
    grouping_id = int(
        "".join("0" if name in section.groups else "1" for name in group_cols), 2
    )
    return F.expr(
        f"IF(grouping = {grouping_id} AND ({section.where}), struct({', '.join(fields)}), NULL)"
    )
