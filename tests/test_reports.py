"""Test reports against hand-computed cases and with non-default parameters."""

import pytest

from needscope.operators import payloads
from needscope.plans import (
    dashboard,
    deprivations,
    municipalities,
    poverty,
    preparation,
)
from needscope.schema import FLAGS, TIERS
from tests.registries import DIMENSION_ROWS, make_change, fact
from tests.support import to_sorted_rows


def places(names):
    return [
        {"municipality_sk": key, "municipality_code": f"M{key}", "municipality": name}
        for key, name in enumerate(names)
    ]


def test_null_is_poor_counts_in_batch_rate_but_not_dashboard_rate(spark, registry):
    data_dir = registry(
        survey_facts=[
            fact(key, is_poor=is_poor) for key, is_poor in enumerate([1, 0, None])
        ]
    )
    assert poverty.poverty_by_area(spark, data_dir).first().rate == 33.33
    assert poverty.poverty_by_activity(spark, data_dir).first().rate == 50.0


def test_all_null_group_has_null_rate_and_ranks_last(spark, registry):
    data_dir = registry(
        survey_facts=[fact(1, is_poor=None, score=None), fact(2, area_sk=99)]
    )
    assert to_sorted_rows(poverty.poverty_by_area(spark, data_dir)) == [
        (None, 1, 0, 0.0, 0.0, 1),
        ("Town centre", 1, None, None, None, 2),
    ]


def test_whiskers_are_clamped_to_fences_and_score_on_fence_is_not_outlier(
    spark, registry
):
    facts = [fact(key, score=score) for key, score in enumerate([1.0, 2.0, 3.0, 100.0])]
    facts += [
        fact(10 + key, tier_sk=2, score=score)
        for key, score in enumerate([-2.5, 1.0, 2.0, 3.0, 6.0])
    ]
    data_dir = registry(survey_facts=facts)
    assert to_sorted_rows(dashboard.score_boxplot(spark, data_dir))[0] == (
        TIERS[0],
        1,
        1.75,
        2.5,
        27.25,
        65.5,
        26.5,
    )
    assert to_sorted_rows(dashboard.score_outliers(spark, data_dir)) == [
        (3, TIERS[0], 100.0, "high", 65.5),
        (10, TIERS[1], -2.5, "low", -2.0),
    ]


def test_top_indicator_breaks_ties_by_lowest_flag_number(spark, registry):
    data_dir = registry(survey_facts=[fact(1, "i10", "i2")])
    assert dashboard.headline_stats(spark, data_dir).first().top_indicator == "i2"


def test_poverty_ranking_uses_rounded_scores_and_dashboard_uses_full_precision(
    spark, registry
):
    facts = [
        fact(1, municipality_sk=0, score=5.001),
        fact(2, municipality_sk=1, score=5.004),
    ]
    data_dir = registry(survey_facts=facts, dim_municipality=places("XY"))
    assert (
        poverty.poorest_municipalities(spark, data_dir, count=1).first().municipality
        == "X"
    )
    assert (
        dashboard.top_municipality_scores(spark, data_dir, count=1).first().municipality
        == "Y"
    )


def test_correlation_is_null_for_constant_flag(spark, registry):
    data_dir = registry(
        survey_facts=[
            fact(1),
            fact(2, "i2"),
            fact(3, "i1", "i2"),
            fact(4, "i1", "i2", i9=None),
        ]
    )
    matrix = {
        (a, b): value
        for a, b, value in dashboard.indicator_correlation(spark, data_dir).collect()
    }
    assert (matrix["i1", "i2"], matrix["i2", "i1"], matrix["i1", "i1"]) == (
        0.577,
        0.577,
        1.0,
    )
    assert matrix["i1", "i3"] is None


def test_duplicate_period_key_fans_out_only_in_left_join(spark, registry):
    data_dir = registry(
        survey_facts=[fact(1)], dim_period=[(2, 1, 2022, 1), (1, 1, 2021, 1)]
    )
    assert to_sorted_rows(
        preparation.star_join_left(spark, data_dir).select("survey_year")
    ) == [(2021,), (2022,)]
    assert to_sorted_rows(
        preparation.star_join_inner(spark, data_dir).select("survey_year")
    ) == [(2021,)]


def test_duplicate_lookup_code_does_not_duplicate_change_records(spark, registry):
    areas = [*DIMENSION_ROWS["dim_area"], (9, "T", "Old town", "Urban")]
    data_dir = registry(registry_extract=[make_change(1, 1)], dim_area=areas)
    assert to_sorted_rows(preparation.decode_codes(spark, data_dir).select("area")) == [
        ("Town centre",)
    ]


def test_names_sort_by_spanish_collation(spark, registry):
    names = ["A Z", "AB", "Nz", "Ñ", "O", "ua", "Ua", "Úa", "Ub", "Z", None]
    facts = [fact(key, municipality_sk=key) for key in range(len(names))]
    data_dir = registry(survey_facts=facts, dim_municipality=places(reversed(names)))
    ranked_df = municipalities.municipality_rankings(spark, data_dir).orderBy("by_name")
    assert [row.municipality for row in ranked_df.collect()] == names


def test_pagination_returns_each_match_once_and_out_of_range_page_falls_back_to_first(
    spark, registry
):
    names = [f"San {number:02}" for number in range(31)] + ["Sán Blas"]
    facts = [
        fact(2 * key + poor, municipality_sk=key, is_poor=poor)
        for key in range(32)
        for poor in (0, 1)
    ]
    data_dir = registry(survey_facts=facts, dim_municipality=places(names))

    def get_page(page_no):
        df = municipalities.municipality_explorer_page(
            spark, data_dir, search="SAN", sort="name", page=page_no
        )
        return to_sorted_rows(
            df.select(
                "row_rank",
                "municipality",
                "rate_level",
                "page_no",
                "page_count",
                "matches",
            )
        )

    expected = [
        (index + 1, name, "low", index // 15 + 1, 3, 31)
        for index, name in enumerate(names[:31])
    ]
    assert get_page(1) + get_page(2) + get_page(3) == expected
    assert get_page(4) == expected[:15]


def test_explorer_without_filters_lists_all_municipalities(spark, awkward_dir):
    page = municipalities.municipality_explorer_page(
        spark, awkward_dir, search="", band=None, page=1, page_size=99
    )
    assert (
        page.count() == municipalities.municipality_rankings(spark, awkward_dir).count()
    )


@pytest.mark.parametrize("options", [{"sort": "size"}, {"band": "grave"}, {"page": 0}])
def test_explorer_rejects_invalid_options(spark, empty_dir, options):
    with pytest.raises(ValueError, match="not"):
        municipalities.municipality_explorer_page(spark, empty_dir, **options)


def test_slice_records_ignores_unset_filters(spark, registry):
    data_dir = registry(
        survey_facts=[
            fact(1),
            fact(2, municipality_sk=2),
            fact(3, municipality_sk=2, score=None),
        ]
    )
    filtered_df = dashboard.slice_records(
        spark, data_dir, None, None, None, municipality="ÑUBLE"
    )
    assert to_sorted_rows(filtered_df.select("record_id")) == [(2,)]


def test_frequent_itemsets_have_no_size_limit(spark, registry):
    itemsets_df = deprivations.frequent_deprivation_sets(
        spark, registry(survey_facts=[fact(1, *FLAGS), fact(2)])
    )
    rows_by_itemset = {row.flag_set: row for row in itemsets_df.collect()}
    assert len(rows_by_itemset) == 2 ** len(FLAGS) - 1
    assert tuple(rows_by_itemset[",".join(FLAGS)])[1:] == (15, 1, 1, 0.5, 2.0**14)


def test_oversized_payload_raises_instead_of_truncating(spark):
    with pytest.raises(Exception, match="at most 5 rows"):
        payloads.aggregate_entries(spark.range(6), ["id"], limit=5).collect()
