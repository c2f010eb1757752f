"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in its package's ``sql`` directory, is named after its query, and shares no logic with the
Spark code. The tests compare the two implementations, and analysts can read the SQL as metric definitions.
"""

import re
from pathlib import Path

from needscope.schema import FLAGS, TIERS

_FLAG_VALUES = ", ".join(
    f"({number}, '{flag}', {flag})" for number, flag in enumerate(FLAGS, 1)
)
_TIER_VALUES = ", ".join(f"('{tier}', {order})" for order, tier in enumerate(TIERS, 1))

# Common table expressions that a statement can reference by name. Each may depend on those above it.
SHARED_VIEWS = {
    "official_tiers": f"SELECT * FROM (VALUES {_TIER_VALUES}) AS listed(tier, tier_order)",
    "flag_names": f"SELECT n AS flag_no, 'i' || n AS indicator_code FROM generate_series(1, {len(FLAGS)}) s(n)",
    "calendar": "SELECT * FROM dim_period QUALIFY line_no = min(line_no) OVER (PARTITION BY period_sk)",
    "wide_facts": """
        SELECT * FROM survey_facts
        LEFT JOIN dim_municipality USING (municipality_sk)
        LEFT JOIN dim_person USING (person_sk)
        LEFT JOIN dim_tier USING (tier_sk)
        LEFT JOIN dim_area USING (area_sk)
        LEFT JOIN calendar USING (period_sk)""",
    "matched_facts": """
        SELECT * FROM survey_facts
        JOIN dim_municipality USING (municipality_sk)
        JOIN dim_person USING (person_sk)
        JOIN dim_tier USING (tier_sk)
        JOIN dim_area USING (area_sk)
        LEFT JOIN calendar USING (period_sk)""",
    "wide_flags": f"SELECT * FROM wide_facts, LATERAL (VALUES {_FLAG_VALUES}) f(flag_no, indicator_code, flag)",
    "matched_flags": (
        f"SELECT * FROM matched_facts, LATERAL (VALUES {_FLAG_VALUES}) f(flag_no, indicator_code, flag)"
    ),
    "trimmed_changes": r"""
        SELECT DISTINCT change_id, record_id, updated_at, regexp_replace(
            COLUMNS(* EXCLUDE (change_id, record_id, updated_at, received_at)),
            '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FROM registry_extract""",
    "newest_changes": """
        SELECT * FROM trimmed_changes WHERE record_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY record_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1""",
}


def load_sql_definitions(*packages: Path) -> dict[str, str]:
    """Load executable SQL from the given packages, keyed by query name. Defaults to the registry packages."""
    packages = packages or tuple(
        Path(__file__).parent / name for name in ("plans", "jobs", "streaming")
    )
    paths = sorted(path for package in packages for path in package.glob("sql/*.sql"))
    return {
        path.stem: prepend_shared_views(path.read_text(encoding="utf-8"))
        for path in paths
    }


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared views that ``statement`` depends on, as CTEs."""
    ctes: list[str] = []
    for name, body in reversed(SHARED_VIEWS.items()):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS ({body})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
