"""Test approximate nearest neighbour search against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from needscope.llm import neighbours, queries
from needscope.llm.projection_forest import ProjectionForest, l2_normalize
from needscope.runtime import create_small_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def test_first_leaf_contains_query_point_and_each_tree_covers_all_points():
    points = np.random.default_rng(0).standard_normal((333, 8))
    forest = ProjectionForest.from_bytes(
        ProjectionForest.grow(points, trees=3, leaf_size=10, seed=1).to_bytes()
    )
    assert all(i in next(forest.leaves(point)) for i, point in enumerate(points))
    leaves = list(forest.leaves(points[0]))
    assert max(map(len, leaves)) <= 10
    assert np.bincount(np.concatenate(leaves)).tolist() == [3] * len(points)


def evaluate_search(
    points: np.ndarray, query_vectors: np.ndarray, k: int
) -> tuple[float, float]:
    """Return the mean recall@k on a shard of ``points`` and the mean fraction of the shard that was scored."""
    forest = ProjectionForest.grow(
        points, neighbours.TREES, neighbours.LEAF_SIZE, seed=0
    )
    candidates = [
        forest.candidates(points, query, k, neighbours.MISS_TOLERANCE)[0]
        for query in query_vectors
    ]
    hits = [
        np.isin(np.argsort(points @ -query)[:k], indices)
        for query, indices in zip(query_vectors, candidates)
    ]
    return np.mean(hits), np.mean(list(map(len, candidates))) / len(points)


@pytest.mark.parametrize(
    ("dimension", "k"), [(3, 20), (64, 1), (64, 20), (64, 200), (768, 20)]
)
def test_meets_recall_target_on_full_shard_of_random_vectors(dimension, k):
    points = l2_normalize(
        np.random.default_rng(1).standard_normal(
            (neighbours.SHARD_SIZE + 50, dimension)
        )
    )
    recall, _ = evaluate_search(*np.split(points, [-50]), k)
    assert recall >= 0.95


def test_scores_small_fraction_of_shard_for_clustered_vectors():
    rng = np.random.default_rng(3)
    size = neighbours.SHARD_SIZE + 50
    centroids = rng.choice(rng.standard_normal((100, 64)), size)
    recall, scored_fraction = evaluate_search(
        *np.split(l2_normalize(rng.normal(centroids, 0.4)), [-50]), k=20
    )
    assert recall >= 0.95
    assert scored_fraction < 0.2


def test_near_duplicates_do_not_terminate_search_early():
    rng = np.random.default_rng(4)
    near_duplicates = rng.normal(
        rng.standard_normal((400, 64)).repeat(20, axis=0), 0.001
    )
    recall, _ = evaluate_search(
        l2_normalize(near_duplicates), rng.standard_normal((200, 64)), k=20
    )
    assert recall >= 0.9


def test_search_across_shards_and_blocks_finds_top_inner_products_with_unequal_norms(
    spark,
):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((1500, 12)) * rng.lognormal(0, 0.3, (1500, 1))
    vectors = create_small_dataframe(spark, list(enumerate(points.tolist())), SCHEMA)
    index = neighbours.build_index(vectors, trees=8, leaf_size=8, shard_size=150)
    query_vectors = vectors.filter("vec_id < 40")
    results = neighbours.search(index, query_vectors, k=10, block=15).collect()

    scores = points[:40] @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert sorted((row.query_id, row.rank) for row in results) == [
        (q, r) for q in range(40) for r in range(1, 11)
    ]
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in results]
    )
    recall = np.mean(
        [row.vec_id in np.argsort(-scores[row.query_id])[:10] for row in results]
    )
    assert recall >= 0.9
    assert neighbours.recall(index, query_vectors, k=10) == pytest.approx(recall)


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (50, [3.0, 0.0]),
        (50, [3.0, 0.0]),
    ]
    rows += [(vec_id, [1.0, 2.0]) for vec_id in range(400, 100, -1)]
    vectors = create_small_dataframe(spark, rows, SCHEMA).withColumn(
        "dimension", F.lit("mine")
    )
    results = neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id <= 101"), k=3
    )
    expected = [(50, rank, 100 + rank, 3.0) for rank in (1, 2, 3)]
    expected += [(101, rank, 101 + rank, 5.0) for rank in (1, 2, 3)]
    assert sorted(map(tuple, results.collect())) == expected


def test_empty_input_returns_no_neighbours(spark, tmp_path):
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.nearest_embeddings(spark, str(tmp_path)).collect() == []
