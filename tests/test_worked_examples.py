"""Test report outputs on small datasets against hand-calculated expected values."""

import json
from pathlib import Path

import pytest
from pytest import approx

from needscope.catalog import discover_jobs
from needscope.schema import FLAGS, TIERS
from tests.registries import DIMENSION_ROWS, make_change, fact
from tests.support import to_sorted_rows

QUERIES = discover_jobs()
POOR_FLAGS = ("i1", "i2", "i3")


@pytest.fixture
def report(spark, registry):
    return lambda name, *facts, **tables: QUERIES[name](
        spark, registry(survey_facts=facts, **tables)
    )


def test_clean_records(report):
    # The malformed field values are synthetic test data.
    raw_record = make_change(
        1,
        None,
        area_code="\xa0t\t",
        sex="n/a",
        age="121",
        survey_year=" 2022",
        i1="1.0",
        i2="",
    )
    raw_record["remarks"] = " a  B "
    cleaned_df = report("clean_records", registry_extract=[raw_record, raw_record])
    columns = "record_id area_code sex pension age survey_year i1 i2 i3 remarks invalid_fields".split()
    assert to_sorted_rows(cleaned_df.select(*columns)) == [
        (None, "T", None, None, None, 2022, None, None, 0, "a  B", 2)
    ]


def test_deprivation_score(report):
    facts = [
        fact(1, *POOR_FLAGS),
        fact(1, *POOR_FLAGS),
        fact(2, "i5", "i7", "i9", "i11"),
        fact(3, "i5", "i6"),
    ]
    assert to_sorted_rows(
        report("deprivation_score", *facts, fact(4, *POOR_FLAGS, i15=None))
    ) == [
        (1, 3, 1, approx(0.15), 0),
        (2, 4, 1, approx(0.34), 1),
        (3, 2, 0, approx(0.2), 0),
        (4, None, None, None, None),
    ]


def test_regional_poverty_index(report):
    facts = [
        fact(1, "i1", "i2", "i7", "i11"),
        fact(2, "i1"),
        fact(3, municipality_sk=None),
        fact(4, *POOR_FLAGS, i9=None),
    ]
    shares = (0.5, 0, 0.25, 0, 0.25)
    no_poverty_metrics = (1, 0, None, 0, *[None] * 5)
    assert to_sorted_rows(report("regional_poverty_index", *facts)) == [
        approx(("all", None, 3, 1 / 3, 4 / 15, 4 / 45, *shares)),
        ("department", None, *no_poverty_metrics),
        approx(("department", "M", 2, 0.5, 4 / 15, 2 / 15, *shares)),
        ("municipality", None, *no_poverty_metrics),
        approx(("municipality", "M1", 2, 0.5, 4 / 15, 2 / 15, *shares)),
    ]


def test_slicer_cube(report):
    cube_df = report(
        "slicer_cube",
        fact(1, *POOR_FLAGS),
        fact(2, score=0.25),
        fact(3, area_sk=9, score=None, is_poor=None),
    )
    assert to_sorted_rows(
        cube_df.filter("sliced_by IN ('', 'area,stored_cluster')")
    ) == [
        ("", None, None, None, None, 3, 1, 33.33, 1.63),
        ("area,stored_cluster", None, None, 0, None, 1, 0, 0.0, None),
        ("area,stored_cluster", "Town centre", None, 0, None, 2, 1, 50.0, 1.63),
    ]


def test_cluster_tier_agreement(report):
    facts = [
        fact(1),
        fact(2, tier_sk=2),
        *[fact(3, tier_sk=2, stored_cluster=1)] * 2,
        fact(4, stored_cluster=None),
    ]
    assert to_sorted_rows(report("cluster_tier_agreement", *facts)) == [
        (0, 2, TIERS[0], 0.5, 0.75, approx(3**-0.5)),
        (1, 2, TIERS[1], 1.0, 0.75, approx(3**-0.5)),
    ]


def test_feature_ranking(report):
    facts = [
        fact(1, "i4", is_poor=1, i2=None),
        fact(2, "i2", "i4", is_poor=1),
        fact(3),
        fact(4, "i9"),
    ]
    facts += [fact(5, "i1", is_poor=None)]
    assert list(
        map(tuple, report("feature_ranking", *facts).orderBy("row_rank").take(4))
    ) == [
        ("i2", 3, 1.0, 0.666667, 1),
        ("i4", 2, 1.0, 1.0, 2),
        ("i9", 2, 0.311278, 0.383689, 3),
        ("i1", 1, 0.0, None, 4),
    ]


def test_municipality_summary(report):
    facts = [
        fact(1, *POOR_FLAGS, tier_sk=2),
        fact(2, area_sk=2, score=0.25),
        fact(3, area_sk=None, tier_sk=None, score=None),
    ]
    facts += [
        fact(4, municipality_sk=3, area_sk=None, tier_sk=None, score=None, is_poor=None)
    ]
    assert to_sorted_rows(
        report("municipality_summary", *facts, fact(5, municipality_sk=9))
    ) == [
        (1, "SAN ALBA", "NORTH", 3, 1, 33.3, 1.63, "Rural", TIERS[0]),
        (3, "SAN ALBA", "SOUTH", 1, 0, 0.0, None, None, None),
    ]


def test_indicator_area_gap(report):
    rural_facts = [
        fact(2, "i1", "i3", area_sk=2),
        fact(3, "i3", area_sk=3),
        fact(4, "i3", area_sk=3),
    ]
    gaps_df = report("indicator_area_gap", fact(1, "i2", "i3", i4=None), *rural_facts)
    assert to_sorted_rows(gaps_df.filter(gaps_df.indicator_code.isin(*FLAGS[:4]))) == [
        ("i1", 0.0, 33.3, 33.3, "rural", "wide", 33.3),
        ("i2", 100.0, 0.0, -100.0, "urban", "wide", 100.0),
        ("i3", 100.0, 100.0, 0.0, "none", "narrow", 0.0),
        ("i4", None, 0.0, None, None, None, None),
    ]


def test_top_contributors(report):
    facts = [
        fact(1, *FLAGS[:6], "i10"),
        fact(2, "i10", is_poor=1, i1=None),
        fact(3, "i15", is_poor=None),
    ]
    assert to_sorted_rows(report("top_contributors", *facts)) == [
        (1, "i10", 2, 25.0, 25.0, 100.0),
        (2, "i1", 1, 12.5, 37.5, 50.0),
        (3, "i2", 1, 12.5, 50.0, 50.0),
        (4, "i3", 1, 12.5, 62.5, 50.0),
        (5, "i4", 1, 12.5, 75.0, 50.0),
        (6, "rest", 2, 25.0, 100.0, 100.0),
    ]


def test_priority_records(report):
    tied_facts = [fact(22, "i1", score=5.0), fact(21, "i1", score=5.0, i2=None)]
    tied_facts += [fact(23, "i1", "i2", score=5.0, tier_sk=None)]
    facts = [
        *map(fact, range(8)),
        *tied_facts,
        tied_facts[2],
        fact(30, score=None),
        fact(31, municipality_sk=2),
    ]
    assert to_sorted_rows(report("priority_records", *facts)) == [
        (21, 1, 5.0, 1, TIERS[0], 2, 11),
        (23, 1, 5.0, 2, None, 1, 11),
        (31, 2, 0.0, 0, TIERS[0], 1, 1),
    ]


def test_single_and_joint_interventions(report):
    facts = [
        fact(1, "i2", "i3", "i10"),
        fact(2, "i2", "i3", "i10", "i11"),
        fact(3, "i2"),
        fact(4, *POOR_FLAGS, i4=None),
    ]
    assert to_sorted_rows(
        report("intervention_impact", *facts).filter("row_rank <= 4")
    ) == [
        ("M", "i1", 0, 0, None, 4),
        ("M", "i10", 2, 1, 50.0, 3),
        ("M", "i2", 3, 1, 33.33, 1),
        ("M", "i3", 2, 1, 50.0, 2),
    ]
    joint_impact_df = report("joint_intervention_impact", *facts)
    assert to_sorted_rows(
        joint_impact_df.filter("region_kind = 'all' AND row_rank IN (1, 2, 455)")
    ) == [
        ("all", None, "i1,i2,i10", 3, 2, 2, 1, 0.0, 2),
        ("all", None, "i1,i2,i3", 3, 2, 2, 1, 0.0, 1),
        ("all", None, "i13,i14,i15", 3, 2, 0, 0, 66.67, 455),
    ]


def test_poverty_change_decomposition(report):
    # The urban poverty rate rises from 0% to 50% and the urban share of interviews from 1/2 to 2/3.
    # The rural poverty rate stays at 100%.
    previous_facts = [fact(1), fact(2, *POOR_FLAGS, area_sk=2)]
    current_facts = [
        fact(3, period_sk=2),
        fact(4, *POOR_FLAGS, period_sk=2),
        fact(5, *POOR_FLAGS, area_sk=2, period_sk=2),
    ]
    excluded_facts = [
        fact(6, period_sk=2, is_poor=None),
        fact(7, period_sk=3),
        fact(8, period_sk=None),
    ]
    changes_df = report(
        "poverty_change_decomposition", *previous_facts, *current_facts, *excluded_facts
    )
    assert to_sorted_rows(changes_df) == [(2022, 66.67, 16.67, 29.17, -12.5)]


def test_poverty_transitions_orders_by_month_before_record_id(report):
    period_rows = [
        (1, 1, 2021, 1),
        (2, 2, 2021, 9),
        (3, 3, 2023, 2),
        (4, 4, 2023, None),
    ]
    exit_facts = [
        fact(9, *POOR_FLAGS),
        fact(1, period_sk=2),
        fact(2, period_sk=3),
        fact(8, *POOR_FLAGS, period_sk=4),
    ]
    entry_facts = [
        fact(11, person_sk=2),
        fact(12, *POOR_FLAGS, person_sk=2),
        fact(13, *POOR_FLAGS, person_sk=2, period_sk=4),
    ]
    null_status_fact = fact(14, person_sk=2, period_sk=3, is_poor=None)
    transitions_df = report(
        "poverty_transitions",
        *exit_facts,
        *entry_facts,
        null_status_fact,
        dim_period=period_rows
    )
    assert to_sorted_rows(transitions_df) == [(2021, 2023, 0, 1, 1, 0, 100.0, 100.0)]


def test_custom_vocabulary_produces_same_metrics(spark, registry):
    vocabulary = {
        "tiers": ["Extrema", "Moderada", "Media", "Ninguna"],
        "urban": "U",
        "rural": "R",
        "placeholder": "l'attente",
    }
    label_map = dict(zip(TIERS, vocabulary["tiers"], strict=True)) | {
        "Urban": "U",
        "Rural": "R",
        "Pending code": "l'attente",
    }

    def translate_labels(rows):
        return [tuple(label_map.get(value, value) for value in row) for row in rows]

    tables = {name: DIMENSION_ROWS[name] for name in ("dim_tier", "dim_area")}
    placeholder_row = (2, "M2", "M", "NORTH", "Pending code", None, None, None)
    tables["dim_municipality"] = [
        DIMENSION_ROWS["dim_municipality"][0],
        placeholder_row,
    ]
    facts = [
        fact(
            n,
            *FLAGS[: n % 5],
            tier_sk=1 + n % 4,
            area_sk=1 + n % 3,
            municipality_sk=1 + n % 2
        )
        for n in range(30)
    ]
    default_dir = registry(survey_facts=facts, **tables)
    custom_dir = registry(
        survey_facts=facts,
        **{name: translate_labels(rows) for name, rows in tables.items()}
    )
    Path(custom_dir, "vocabulary.json").write_text(
        json.dumps(vocabulary), encoding="utf-8"
    )
    for name in (
        *(
            "tier_distribution",
            "score_boxplot",
            "area_tier_crosstab",
            "indicator_rates_by_tier",
        ),
        *(
            "targeting_errors",
            "area_gap_trend",
            "indicator_area_gap",
            "poorest_named_municipalities",
        ),
    ):
        assert set(to_sorted_rows(QUERIES[name](spark, custom_dir))) == set(
            translate_labels(to_sorted_rows(QUERIES[name](spark, default_dir)))
        )
