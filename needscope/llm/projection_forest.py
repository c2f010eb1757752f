"""A forest of random-projection trees over one shard of vectors.

Each tree level has a random direction, and each node splits its points at the median of their projections onto
it (Dasgupta and Freund, 2008; Hyvönen et al., 2016). The result is a complete binary tree: node ``n`` has
children ``2n`` and ``2n + 1``, and each leaf is a contiguous range of the tree's point ordering.
"""

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np

_LEAF_BATCH_SIZE = 24

# With fewer candidates, the fraction seen only once would be too noisy to use as a stopping criterion.
_MIN_TRACKED_CANDIDATES = 64


@dataclass(frozen=True)
class ProjectionForest:
    """Stores each tree's per-level ``directions``, per-node split ``medians`` and point ``orderings``."""

    directions: np.ndarray
    medians: np.ndarray
    orderings: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, trees: int, leaf_size: int, seed: int) -> Self:
        """Build a forest by splitting the normalized ``points`` until no leaf exceeds ``leaf_size`` (must be >= 2)."""
        n_points = len(points)
        depth = ((n_points - 1) // leaf_size).bit_length()
        directions = l2_normalize(
            np.random.default_rng(seed).standard_normal((trees, depth, points.shape[1]))
        )
        projections = directions @ l2_normalize(points).T
        medians = np.zeros((trees, 1 << depth))
        orderings = np.tile(np.arange(n_points, dtype=np.int32), (trees, 1))
        for node in range(1, 1 << depth):
            level = node.bit_length() - 1
            start, middle, end = (
                (2 * (node - (1 << level)) + half) * n_points >> level + 1
                for half in range(3)
            )
            members = orderings[:, start:end]
            node_projections = np.take_along_axis(
                projections[:, level], members, axis=1
            )
            split_order = np.argpartition(
                node_projections, [middle - start - 1, middle - start], axis=1
            )
            orderings[:, start:end] = np.take_along_axis(members, split_order, axis=1)
            medians[:, node] = np.take_along_axis(
                node_projections, split_order[:, middle - start - 1 :][:, :2], axis=1
            ).mean(axis=1)
        return cls(directions, medians, orderings)

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of every leaf in the forest, in best-first order.

        All trees share one priority queue. A branch's cost is the sum of squared margins at the splits where the
        query falls on the other side.
        """
        (trees, n_points), depth = self.orderings.shape, self.directions.shape[1]
        projections = (self.directions @ l2_normalize(query)).tolist()
        get_median = self.medians.item
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - get_median(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - (1 << depth)
            yield self.orderings[
                tree, leaf * n_points >> depth : (leaf + 1) * n_points >> depth
            ]

    def candidates(
        self, points: np.ndarray, query: np.ndarray, k: int, doubt: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the top ``k`` inner products and return the visited points' sorted indices and exact scores.

        Leaves are scanned until the fraction of top candidates seen only once is at most ``doubt``. Once nearly
        all of them have also appeared in another tree, few equally good points remain unseen (Good, 1953).
        """
        hit_counts = np.zeros(len(points), np.int32)
        scores = np.empty(len(points))
        leaves = self.leaves(query)
        top_indices = np.empty(0, int)
        n_tracked = max(k, _MIN_TRACKED_CANDIDATES)
        while not hit_counts.all():
            batch_hits = np.bincount(
                np.concatenate(list(islice(leaves, _LEAF_BATCH_SIZE))),
                minlength=len(points),
            )
            new_indices = np.flatnonzero((batch_hits > 0) & (hit_counts == 0))
            hit_counts += batch_hits
            scores[new_indices] = inner_products(
                points.take(new_indices, axis=0), query
            )
            if (
                len(top_indices := np.concatenate([top_indices, new_indices]))
                >= n_tracked
            ):
                top_indices = top_indices[
                    np.argpartition(scores[top_indices], -n_tracked)[-n_tracked:]
                ]
                if np.count_nonzero(hit_counts[top_indices] == 1) <= doubt * n_tracked:
                    break
        visited = np.flatnonzero(hit_counts)
        return visited, scores[visited]

    def to_bytes(self) -> bytes:
        """Serialize the forest to NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a forest written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))


def inner_products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner product of each point with ``query``.

    Unlike with matrix multiplication, the rounding of each result does not depend on the other points.
    """
    return np.einsum("ij,j->i", points, query)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale nonzero vectors to unit length along the last axis, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
