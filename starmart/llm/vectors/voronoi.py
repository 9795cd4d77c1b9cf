"""Geometry for the Voronoi kNN join: pivot cells, cell statistics and distance bounds.

Based on Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Inner product search is reduced to nearest neighbour search by projecting all vectors onto
a unit sphere with one extra dimension (Neyshabur and Srebro, 2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import to_matrix

# Added to every bound. It is far above the rounding error of a distance, so no tie is pruned.
DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SphereProjection:
    """Projection onto the unit sphere for data vectors with a norm of at most ``radius``."""

    dimension: int
    radius: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        """Scale data vectors uniformly and append a coordinate that gives each unit length."""
        scaled = to_matrix(vectors, self.dimension) / max(self.radius, 1.0)
        residual = np.maximum(1 - np.square(scaled).sum(axis=1), 0)
        return np.column_stack([scaled, np.sqrt(residual)])

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        """L2-normalize queries. A zero vector stays at the origin, equidistant from all data."""
        matrix = to_matrix(vectors, self.dimension + 1).astype(np.float64)
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1.0)


@dataclass(frozen=True)
class DataCells:
    """Per-cell statistics: row count, radius and the smallest row-to-pivot distances."""

    pivots: np.ndarray
    rows: np.ndarray
    radius: np.ndarray
    nearest: np.ndarray

    def neighbour_bounds(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Upper-bound each query's k-th neighbour distance, where k is the width of ``nearest``."""
        k = self.nearest.shape[1]
        cells = np.argpartition(pivot_distances, min(k, len(self.pivots)) - 1)[:, :k]
        upper_bounds = (
            np.take_along_axis(pivot_distances, cells, axis=1)[:, :, None]
            + self.nearest[cells]
        )
        return np.partition(upper_bounds.reshape(len(cells), -1), k - 1)[:, k - 1]

    def rows_within(self, cells: np.ndarray, search_radii: np.ndarray) -> int:
        """Upper-bound the number of rows within the search radius of any given cell's pivot."""
        lower_bounds = (
            compute_pivot_distances(self.pivots, self.pivots[cells])
            - self.radius[:, None]
        )
        return int(self.rows[(lower_bounds <= search_radii).any(axis=1)].sum())


@dataclass(frozen=True)
class QueryGroup:
    """Neighbouring cells whose queries are processed together, with their block counts.

    ``reach`` is each cell's search radius around its pivot, covering all its queries' neighbours.
    """

    cells: np.ndarray
    reach: np.ndarray
    query_blocks: int
    data_blocks: int

    def needs(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a mask of data rows that are candidate neighbours for any query in the group."""
        return (pivot_distances[:, self.cells] <= self.reach).any(axis=1)


def compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot. Pivots must have unit length."""
    squared_distances = (
        np.square(points).sum(axis=1, keepdims=True) + 1 - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def partition_nearby_cells(
    pivots: np.ndarray, loads: np.ndarray, max_load: int
) -> list[np.ndarray]:
    """Partition non-empty cells by repeatedly bisecting along their widest spread.

    A group is split until it is a single cell or its total load is at most ``max_load``.
    """
    groups, stack = [], [np.flatnonzero(loads)]
    while stack:
        cells = stack.pop()
        if len(cells) == 1 or loads[cells].sum() <= max_load:
            groups.append(cells)
            continue
        points = pivots[cells]
        endpoint_a = points[np.argmin(points @ points[0])]
        endpoint_b = points[np.argmin(points @ endpoint_a)]
        stack += np.array_split(
            cells[np.argsort(points @ (endpoint_a - endpoint_b))], 2
        )
    return groups
