"""Distance bounds for a Voronoi kNN join (Lu et al., 2012), applied to inner product search.

An extra coordinate maps all data vectors onto the unit sphere, and queries are normalized onto its
equator. A higher inner product is then a shorter distance, for which the triangle inequality holds.
"""

from dataclasses import dataclass

import numpy as np

# Well above the rounding error of distances (which are at most 2), so bounds never over-prune.
DISTANCE_TOLERANCE = 1e-6


def lift_data(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / (longest or 1.0)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def lift_queries(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
    )


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ pivots.T, 0))


@dataclass(frozen=True)
class Bounds:
    """Pruning bounds per query cell: its ``radius`` and a kNN distance upper bound, ``reach``."""

    pivots: np.ndarray
    cells: np.ndarray
    radius: np.ndarray
    reach: np.ndarray

    @classmethod
    def from_summaries(
        cls,
        pivots: np.ndarray,
        query_radii: tuple[np.ndarray, np.ndarray],
        closest_data: tuple[np.ndarray, np.ndarray],
        k: int,
    ) -> "Bounds":
        """Build bounds from query and data summaries, each ``(cells, distances to pivot)``."""
        (cells, radius), (data_cells, data_distances) = query_radii, closest_data
        if len(data_distances) < k:
            return cls(pivots, cells, radius, np.full(len(cells), 2.0))
        kth_distance_bounds = [
            np.partition(pivot_distances[data_cells] + data_distances, k - 1)[k - 1]
            for pivot_distances in distances(pivots[cells], pivots)
        ]
        return cls(pivots, cells, radius, radius + kth_distance_bounds)

    def gaps(self) -> np.ndarray:
        """Return the distance from every pivot (rows) to each query cell's pivot (columns)."""
        return distances(self.pivots, self.pivots[self.cells])

    def needed_by(self, points: np.ndarray, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a mask of the data points (rows) that are candidates per query cell (columns).

        A point is pruned if it is too far from the bounding ball of the cell's queries, or from
        the hyperplane separating that cell from its own.
        """
        to_pivots = distances(points, self.pivots)
        to_nearest = to_pivots.min(axis=1)[:, None]
        to_cells = to_pivots[:, self.cells]
        pivot_distance = pivot_distances[to_pivots.argmin(axis=1)]
        within_ball_bound = to_cells - self.radius <= self.reach + DISTANCE_TOLERANCE
        return within_ball_bound & (
            to_cells**2 - to_nearest**2
            <= 2 * pivot_distance * self.reach + DISTANCE_TOLERANCE
        )
