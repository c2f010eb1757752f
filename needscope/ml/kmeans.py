"""K-means segmentation of standardised flags: fitting, refinement, assignment and evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.functions import flags
from needscope.functions.chance import SEED
from needscope.ml.features import FlagScaler, flag_sums, flag_totals
from needscope.runtime import collect_small, typed_literal
from needscope.schema import FLAGS

# Hyperparameters of the published segmentation. The segment count matches the number of official tiers.
NUM_SEGMENTS = 4
MAX_ITERATIONS = 20

# Rare flags become outliers once standardised, which gives k-means many local optima.
NUM_STARTS = 20

# Distances within this relative tolerance differ only by floating-point error and count as tied.
_TIE_TOLERANCE = 1e-12


class SegmentStats(NamedTuple):
    """The number of people in a segment and the fraction with each flag set."""

    people: int
    shares: np.ndarray


def collect_segment_stats(
    patterns: DataFrame, segment_col: str = "segment"
) -> dict[int, SegmentStats]:
    """Collect the statistics for each non-null value of ``segment_col``."""
    totals = patterns.groupBy(segment_col).agg(*flag_totals())
    return {
        segment_id: SegmentStats(size, np.array(flag_counts) / size)
        for segment_id, size, flag_counts in collect_small(totals)
        if segment_id is not None
    }


@dataclass(frozen=True)
class Centroids:
    """Centroids keyed by segment ID, in the standardised feature space of ``scaler``."""

    scaler: FlagScaler
    points: Mapping[int, list[float]]

    def moved_to(self, segment_stats: Mapping[int, SegmentStats]) -> Self:
        """Return the centroids updated to their segment means. An empty segment keeps its centroid."""
        means = {
            segment_id: self.scaler.standardise(stats.shares).tolist()
            for segment_id, stats in segment_stats.items()
        }
        return replace(self, points=dict(sorted({**self.points, **means}.items())))

    def assign(self, patterns: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``segment`` and squared ``distance``, breaking ties by lowest ID."""
        is_nearest = f"transform(distances, one -> one <= array_min(distances) * {1 + _TIE_TOLERANCE}D)"
        return self._with_centre(patterns, f"array_position({is_nearest}, true)")

    def measure(self, assigned_df: DataFrame) -> DataFrame:
        """Set ``distance`` to the squared distance from each row to the centroid of its assigned ``segment``."""
        return self._with_centre(assigned_df, "array_position(numbers, segment)")

    def _with_centre(self, patterns: DataFrame, position_sql: str) -> DataFrame:
        """Add all ``distances``, and the index (``place``), ``segment`` and ``distance`` at ``position_sql``."""
        ones = self.scaler.standardise(1)
        zeros = self.scaler.standardise(0)
        terms = [
            ((zeros - centroid) ** 2, (ones - centroid) ** 2)
            for centroid in self.points.values()
        ]
        segment_ids = typed_literal(list(self.points), "array<int>")
        return (
            patterns.withColumns(
                {"distances": flag_sums(terms), "numbers": segment_ids}
            )
            .withColumn("place", F.expr(f"int({position_sql}) - 1"))
            .withColumns(
                {
                    "segment": F.get("numbers", "place"),
                    "distance": F.get("distances", "place"),
                }
            )
            .drop("numbers")
        )


class WeightedPoints:
    """The distinct standardised patterns of a registry, weighted by person count."""

    def __init__(self, points: np.ndarray, weights: np.ndarray):
        self.points = points
        self._weights = weights.astype(float)
        self._coordinates = np.ascontiguousarray(points.T)
        self._norms = (points**2).sum(axis=1)

    def seeds(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Choose initial centroids with greedy k-means++, sampling candidates by weight times squared distance."""
        indices = rng.choice(
            len(self.points), 1, p=self._weights / self._weights.sum()
        ).tolist()
        min_distances = self._distances(self.points[indices])[0]
        while len(indices) < k:
            costs = self._weights * min_distances
            candidates = rng.choice(
                len(costs), 2 + int(np.log(k)), p=costs / costs.sum()
            )
            candidate_distances = np.minimum(
                min_distances, self._distances(self.points[candidates])
            )
            best = (candidate_distances * self._weights).sum(axis=1).argmin()
            indices = [*indices, candidates[best]]
            min_distances = candidate_distances[best]
        return self.points[indices]

    def lloyd(self, centroids: np.ndarray, max_iterations: int) -> np.ndarray:
        """Run Lloyd's algorithm until convergence or ``max_iterations``. An empty cluster keeps its centroid."""
        for _ in range(max_iterations):
            membership = (
                self._distances(centroids).argmin(axis=0)
                == np.arange(len(centroids))[:, None]
            ) * self._weights
            sizes = membership.sum(axis=1, keepdims=True)
            totals = np.einsum("cp,fp->cf", membership, self._coordinates)
            previous = centroids
            centroids = np.divide(totals, sizes, out=centroids.copy(), where=sizes > 0)
            if np.array_equal(centroids, previous):
                break
        return centroids

    def cost(self, centroids: np.ndarray) -> float:
        """Return the weighted sum of squared distances to the nearest centroid."""
        return float((self._distances(centroids).min(axis=0) * self._weights).sum())

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        dot_products = np.einsum("cf,fp->cp", centroids, self._coordinates)
        return np.maximum(
            self._norms - 2 * dot_products + (centroids**2).sum(axis=1, keepdims=True),
            0,
        )


def compute_stored_centroids(patterns: DataFrame) -> Centroids:
    """Compute the centroid of each stored cluster in a pattern table, standardised over the whole table."""
    return Centroids(FlagScaler.fit(patterns), {}).moved_to(
        collect_segment_stats(patterns, "stored_cluster")
    )


def fit_centroids(
    patterns: DataFrame,
    k_values: Sequence[int] = (NUM_SEGMENTS,),
    num_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> dict[int, Centroids]:
    """Fit k-means for each of ``k_values``, keeping the lowest-cost result of ``num_starts`` seeded runs.

    Spark aggregates the registry to a count per pattern, which is all that k-means needs and never exceeds
    32,768 rows. The centroids are fitted on the driver because MLlib ignores weights during initialisation.
    With fewer patterns than segments, the extra centroids duplicate the first and their segments stay empty.
    """
    histogram = (
        patterns.groupBy("pattern")
        .agg(F.expr("sum(people) AS people"))
        .toArrow()
        .sort_by("pattern")
    )
    weights = histogram["people"].to_numpy()
    flag_matrix = (
        histogram["pattern"].to_numpy()[:, None]
        & [flags.flag_bitmask(flag) for flag in FLAGS]
    ) > 0
    scaler = FlagScaler.from_counts(
        int(weights.sum()), (weights @ flag_matrix).tolist()
    )
    points = WeightedPoints(scaler.standardise(flag_matrix), weights)

    def fit(k: int) -> list[list[float]]:
        if len(weights) <= k:
            return points.points.tolist() + points.points[:1].tolist() * (
                k - len(weights)
            )
        rng = np.random.default_rng([seed, k])
        runs = (
            points.lloyd(points.seeds(k, rng), max_iterations)
            for _ in range(num_starts)
        )
        return min(runs, key=points.cost).tolist()

    return {k: Centroids(scaler, dict(enumerate(fit(k)))) for k in k_values}


def refine_clusters(
    patterns: DataFrame, centroids: Centroids, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run Lloyd's algorithm from the given centroids, keeping their IDs. MLlib does not accept initial centroids.

    Returns the patterns with their last ``segment`` and the squared ``distance`` to its final centroid.
    """
    if max_iterations < 1:
        raise ValueError(f"max_iterations must be at least 1, not {max_iterations}")
    for _ in range(max_iterations):
        assigned_df = centroids.assign(patterns)
        previous = centroids
        centroids = centroids.moved_to(collect_segment_stats(assigned_df))
        if centroids == previous:
            break
    return centroids.measure(assigned_df)


def with_silhouette(
    assigned_df: DataFrame,
    scaler: FlagScaler,
    segment_stats: Mapping[int, SegmentStats],
) -> DataFrame:
    """Add each pattern's exact ``silhouette`` under squared Euclidean distance, without pairwise comparisons.

    The mean squared distance from a point to a segment's members is its squared distance to their centroid
    plus their variance. The intra-segment mean excludes the person but includes others with the same pattern.
    ``distance`` is set to the squared distance to the centroid of the pattern's segment.
    """
    centroids = Centroids(scaler, {}).moved_to(segment_stats)
    segment_summaries = [
        {"people": size, "variance": float(shares * (1 - shares) @ scaler.scales**2)}
        for size, shares in (
            segment_stats[segment_id] for segment_id in centroids.points
        )
    ]
    return (
        centroids.measure(assigned_df)
        .withColumn(
            "groups",
            typed_literal(
                segment_summaries, "array<struct<people: bigint, variance: double>>"
            ),
        )
        .selectExpr(
            "*",
            "zip_with(distances, groups, (distance, other) -> distance + other.variance) AS to_people",
            "try_divide(to_people[place] * groups[place].people, groups[place].people - 1) AS inside",
            "array_min(filter(to_people, (distance, other) -> other <> place)) AS outside",
            "coalesce(try_divide(outside - inside, greatest(inside, outside)), 0) AS silhouette",
        )
        .drop("groups", "to_people", "inside", "outside")
    )


def total_cost(distance_col: str = "distance") -> Column:
    """Return the ``cost`` aggregate: the sum of the squared distances in ``distance_col``, weighted by ``people``."""
    return F.expr(f"coalesce(sum(people * {distance_col}), 0) AS cost")


def mean_silhouette() -> Column:
    """Return the ``silhouette`` aggregate: the mean weighted by ``people``."""
    return F.expr("sum(people * silhouette) / sum(people) AS silhouette")
