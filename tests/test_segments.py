"""Test segmentation against row-level NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from needscope.jobs import cluster_mining
from needscope.jobs.model_reports import segmentation_report_job
from needscope.ml import kmodes
from needscope.plans import dashboard, segments
from needscope.runtime import session_settings, create_small_dataframe
from needscope.schema import FLAGS
from needscope.sources.documents import read_document
from needscope.sources.store import TableStore
from tests.registries import fact
from tests.support import (
    load_complete_facts,
    to_sorted_rows,
    run_sql,
    squared_distances,
    standardised,
)


def lloyd(points, centres, iterations):
    for _ in range(iterations):
        labels = squared_distances(points, centres).argmin(axis=1)
        previous_centres, centres = centres, np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else centre
                for i, centre in enumerate(centres)
            ]
        )
        if np.array_equal(previous_centres, centres):
            break
    return labels, centres


def reference_kmeans_cost(points, k):
    costs = []
    for rng in map(np.random.default_rng, range(20)):
        centres = [rng.choice(points)]
        while len(centres) < k:
            min_distances = squared_distances(points, centres).min(axis=1)
            centres.append(rng.choice(points, p=min_distances / min_distances.sum()))
        costs.append(
            squared_distances(points, lloyd(points, centres, 20)[1]).min(axis=1).sum()
        )
    return min(costs)


def pairwise_silhouette(points, labels):
    scores = []
    for point, label in zip(points, labels, strict=True):
        distances = ((points - point) ** 2).sum(axis=1)
        intra = distances[labels == label]
        inter = [
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        ]
        intra_mean = intra.sum() / max(len(intra) - 1, 1)
        scores.append(
            (min(inter) - intra_mean) / max(intra_mean, min(inter))
            if inter and len(intra) > 1
            else 0
        )
    return np.mean(scores)


def test_segmentation_report_is_consistent_with_centres(
    spark, populated_dir, output_dir
):
    facts = load_complete_facts(populated_dir).merge(
        pd.read_parquet(f"{populated_dir}/dim_tier.parquet"), how="left"
    )
    points = standardised(facts)
    report = segmentation_report_job(spark, populated_dir, output_dir).collect()
    section = read_document(spark, f"{output_dir}/kmeans.json")["kmeans"]
    distances = squared_distances(points, section["centres"])
    facts["segment"] = distances.argmin(axis=1)

    assert (section["k"], section["records"]) == (4, len(facts))
    assert section["fit_seconds"] > 0
    assert section["cost"] == pytest.approx(distances.min(axis=1).sum(), abs=0.005)
    assert section["cost"] <= 1.15 * reference_kmeans_cost(points, 4)
    assert sum(row.tier_people for row in report) == len(facts)
    for row in report:
        members = facts[facts.segment == row.segment]
        assert (row.people, row.cost, row.centre) == (
            len(members),
            section["cost"],
            section["centres"][row.segment],
        )
        assert (
            row.tier_people
            == (
                members.tier.isna() if row.tier is None else members.tier == row.tier
            ).sum()
        )
        assert row.avg_score == pytest.approx(members.score.mean(), abs=0.00501)
        assert row.poor_pct == pytest.approx(100 * members.is_poor.mean(), abs=0.00501)
        for flag in FLAGS[:5]:
            assert row[f"avg_{flag}"] == pytest.approx(
                members[flag].mean(), abs=0.000501
            )


def test_segments_do_not_depend_on_partitioning(spark, small_dir):
    baseline = to_sorted_rows(segmentation_report_job(spark, small_dir).drop("centre"))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "11", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            to_sorted_rows(segmentation_report_job(spark, small_dir).drop("centre"))
            == baseline
        )


def test_choose_k_reports_exact_costs_and_silhouettes(spark, populated_dir):
    points = standardised(load_complete_facts(populated_dir))
    candidates = segments.choose_k(spark, populated_dir).orderBy("k").collect()
    assert [(row.k, len(row.centres)) for row in candidates] == [
        (k, k) for k in range(2, 9)
    ]
    for row in candidates:
        distances = squared_distances(points, row.centres)
        assert row.cost == pytest.approx(distances.min(axis=1).sum(), rel=1e-10)
        assert row.cost <= 1.3 * reference_kmeans_cost(points, row.k)
        assert row.silhouette == pytest.approx(
            pairwise_silhouette(points, distances.argmin(axis=1)), abs=1e-10
        )
    assert [row for row in candidates if row.chosen] == [
        max(candidates, key=lambda row: row.silhouette)
    ]


def test_choose_k_with_fewer_patterns_than_centres(spark, registry):
    data_dir = registry(survey_facts=[fact(1), fact(2), fact(3, "i1")])
    candidates = segments.choose_k(spark, data_dir, sizes=[3, 2]).orderBy("k").collect()
    assert [(len(row.centres), row.chosen) for row in candidates] == [
        (2, True),
        (3, False),
    ]
    for row in candidates:
        assert (row.cost, row.silhouette) == pytest.approx((0, 2 / 3))


def test_refinement_matches_row_level_lloyds_algorithm(spark, populated_dir):
    facts = load_complete_facts(populated_dir)
    points = standardised(facts)
    cluster_ids = np.sort(facts.stored_cluster.dropna().unique())
    labels, centres = lloyd(
        points,
        [points[facts.stored_cluster == i].mean(axis=0) for i in cluster_ids],
        20,
    )
    assignments = facts.assign(
        segment=cluster_ids[labels], cost=((points - centres[labels]) ** 2).sum(axis=1)
    )
    keys = ["stored_cluster", "segment"]
    expected = (
        assignments.groupby(keys, dropna=False).cost.agg(["size", "sum"]).reset_index()
    )
    actual = (
        segments.refine_stored_clusters(spark, populated_dir)
        .toPandas()
        .sort_values(keys)
    )
    np.testing.assert_allclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-10, atol=1e-10
    )


def test_identical_centres_break_ties_by_lowest_cluster_id(spark, registry):
    facts = [
        fact(10 * cluster + n, *FLAGS[:n], stored_cluster=cluster)
        for cluster in (5, 2)
        for n in (0, 1)
    ]
    transitions_df = segments.refine_stored_clusters(
        spark, registry(survey_facts=facts)
    ).drop("cost")
    assert to_sorted_rows(transitions_df) == [(2, 2, 2), (5, 2, 2)]


def test_refinement_is_empty_without_stored_clusters(spark, registry):
    assert segments.refine_stored_clusters(
        spark, registry(survey_facts=[fact(1, stored_cluster=None)])
    ).isEmpty()


def test_mined_labels_are_numbered_by_size_and_validated(
    spark, populated_dir, output_dir
):
    labels = cluster_mining.cluster_mining_job(
        spark, populated_dir, output_dir
    ).toPandas()
    distinct_facts = pd.read_parquet(
        f"{populated_dir}/survey_facts.parquet"
    ).drop_duplicates()
    assert (
        len(distinct_facts.merge(labels, validate="1:1"))
        == len(distinct_facts)
        == len(labels)
    )

    records = load_complete_facts(populated_dir).drop_duplicates().merge(labels)
    assert labels.segment.count() == labels.distance.count() == len(records)
    points = standardised(records)
    segment_ids = records.segment.to_numpy(int)
    sizes = np.bincount(segment_ids).tolist()
    assert sizes == sorted(sizes, reverse=True)
    distances = squared_distances(
        points, [points[segment_ids == i].mean(axis=0) for i in range(4)]
    )
    np.testing.assert_allclose(
        records.distance, distances[np.arange(len(records)), segment_ids], atol=1e-9
    )
    assert (distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert records.distance.sum() <= 1.15 * reference_kmeans_cost(points, 4)

    store = TableStore(spark, output_dir)
    expected = (
        len(records),
        records.distance.sum(),
        pairwise_silhouette(points, segment_ids),
    )
    assert tuple(store.read(cluster_mining.VALIDATION).first()) == pytest.approx(
        expected
    )
    segment_counts_df = (
        store.read(cluster_mining.SEGMENT_TIERS).groupBy("segment").sum("records")
    )
    assert to_sorted_rows(segment_counts_df) == list(enumerate(sizes))


def test_single_pattern_produces_single_segment(spark, registry):
    data_dir = registry(survey_facts=[fact(1, "i2"), fact(2, "i2"), fact(3, i5=None)])
    labels = cluster_mining.cluster_mining_job(spark, data_dir)
    assert to_sorted_rows(labels) == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 0, None, None)]
    assert to_sorted_rows(segments.hamming_segments(spark, data_dir)) == [
        (0, "010000000000000", 2, 0)
    ]


def assert_converged(flag_matrix, modes):
    distances = squared_distances(flag_matrix, modes)
    labels = distances.argmin(axis=1)
    for i, mode in enumerate(modes):
        assert i in labels
        assert (abs(flag_matrix[labels == i] - mode).mean(axis=0) <= 0.5).all()
    return labels, distances.min(axis=1)


def test_hamming_profiles_are_segment_modes(spark, populated_dir):
    flag_matrix = load_complete_facts(populated_dir)[list(FLAGS)].to_numpy()
    rows = segments.hamming_segments(spark, populated_dir).orderBy("segment").collect()
    labels, mismatches = assert_converged(
        flag_matrix, [[int(flag) for flag in row.profile] for row in rows]
    )
    assert [(row.people, row.mismatches) for row in rows] == [
        ((labels == i).sum(), mismatches[labels == i].sum()) for i in range(4)
    ]
    patterns, counts = np.unique(flag_matrix, axis=0, return_counts=True)
    top_patterns = patterns[np.argsort(-counts, kind="stable")[:4]]
    assert (
        mismatches.sum()
        <= squared_distances(flag_matrix, top_patterns).min(axis=1).sum()
    )


def test_kmodes_reseeds_duplicate_modes(spark):
    # Both initial modes collapse to all zeros, the majority profile of their assigned records.
    counts = {0b11110000: 3, 0b00001111: 3} | {1 << bit: 2 for bit in range(8)}
    modes = kmodes.fit_modes(
        create_small_dataframe(
            spark, list(counts.items()), "pattern int, people bigint"
        ),
        2,
    )

    def unpack_bits(patterns):
        return np.array(
            [[pattern >> bit & 1 for bit in range(8)] for pattern in patterns]
        )

    assert len(set(modes)) == 2
    assert_converged(
        np.repeat(unpack_bits(counts), list(counts.values()), axis=0),
        unpack_bits(modes),
    )


@pytest.mark.parametrize(
    "query",
    [
        segmentation_report_job,
        cluster_mining.cluster_mining_job,
        segments.hamming_segments,
        segments.refine_stored_clusters,
    ],
)
def test_empty_registry_has_no_segments(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def make_clustered_registry(registry, seed, hot_copies=0, typical=None):
    """Build a registry of four synthetic segments of unequal size, with 2% of the flags flipped."""
    rng = np.random.default_rng(seed)
    typical = rng.random((4, len(FLAGS))) < 0.4 if typical is None else typical
    flag_matrix = typical[rng.choice(4, 3000, p=[0.4, 0.3, 0.2, 0.1])] ^ (
        rng.random((3000, len(FLAGS))) < 0.02
    )
    facts = [fact(key, *np.compress(row, FLAGS)) for key, row in enumerate(flag_matrix)]
    return registry(survey_facts=facts + [fact(-1, *FLAGS[::2])] * hot_copies)


@pytest.mark.parametrize(
    ("seed", "hot_copies"), [*((seed, 0) for seed in range(8)), (5, 1500)]
)
def test_kmeans_cost_stays_near_reference_despite_rare_patterns(
    spark, registry, seed, hot_copies
):
    data_dir = make_clustered_registry(registry, seed, hot_copies)
    reference_cost = reference_kmeans_cost(
        standardised(load_complete_facts(data_dir)), 4
    )
    assert (
        segmentation_report_job(spark, data_dir).first().cost <= 1.02 * reference_cost
    )


def test_choose_k_finds_four_segments_with_disjoint_flags(spark, registry):
    profiles = np.arange(len(FLAGS)) % 4 == np.arange(4)[:, None]
    assert (
        segments.choose_k(spark, make_clustered_registry(registry, 5, typical=profiles))
        .where("chosen")
        .first()
        .k
        == 4
    )


def test_choose_k_minimises_cost_by_assigning_extra_centres_to_rare_flags(
    spark, registry
):
    # With this seed, two flags are in no segment profile. After standardisation, the 2% of rows with one are outliers.
    data_dir = make_clustered_registry(registry, 5)
    points = standardised(load_complete_facts(data_dir))
    for row in segments.choose_k(spark, data_dir, sizes=[4, 6]).collect():
        assert row.cost <= 1.02 * reference_kmeans_cost(points, row.k)


def test_segment_dashboard_and_downstream_reports_use_stored_labels(
    spark, awkward_dir, empty_dir, output_dir
):
    assert (
        cluster_mining.segment_dashboard_job(spark, empty_dir, output_dir).collect()
        == []
    )
    rows = (
        cluster_mining.segment_dashboard_job(spark, awkward_dir, output_dir)
        .orderBy("segment")
        .collect()
    )
    records = load_complete_facts(awkward_dir).drop_duplicates()
    records["segment"] = squared_distances(
        standardised(records), [row.centre for row in rows]
    ).argmin(axis=1)
    matched = records.merge(
        run_sql(
            awkward_dir, "SELECT DISTINCT record_id, tier FROM matched_facts"
        ).to_pandas()
    )
    sizes = records.groupby("segment").size().tolist()
    assert [row.records for row in rows] == sizes == sorted(sizes, reverse=True)
    for row in rows:
        members = matched[matched.segment == row.segment]
        assert (row.people, row.tiers) == (
            len(members),
            sorted(matched.tier.dropna().unique()),
        )
        assert row.tier_people == [(members.tier == tier).sum() for tier in row.tiers]
        assert row.avg_score == pytest.approx(members.score.mean(), abs=0.00501)
        assert row.poor_pct == pytest.approx(100 * members.is_poor.mean(), abs=0.0501)
        assert row.flag_means == pytest.approx(
            members[list(FLAGS)].mean().tolist(), abs=0.000501
        )

    expected_stats = [
        (row.segment, row.people, row.avg_score, row.poor_pct) for row in rows
    ]
    assert to_sorted_rows(dashboard.cluster_stats(spark, output_dir)) == expected_stats
    radar = read_document(spark, f"{output_dir}/segments.json")["cluster_radar"]
    assert (radar["values"], radar["labels"][:2]) == (
        [row.flag_means for row in rows],
        [None, "Label of i2"],
    )
