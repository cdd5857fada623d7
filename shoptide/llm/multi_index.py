"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit-length vectors.

Each half of the dimensions has its own codebook. A grid cell is a pair of centroids, one per codebook. A
vector's squared distance to a cell is the sum of its subvectors' squared distances to those centroids.
"""

from dataclasses import dataclass, replace

import numpy as np

from shoptide.llm.arrays import lengths_to_offsets

_KMEANS_ITERATIONS = 10
_SAMPLE_PAIRS = 20_000
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Two equal-sized codebooks and a search radius (``reach``), measured beyond a vector's nearest cell."""

    row_codes: np.ndarray
    column_codes: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, min_cosine: float, recall: float
    ) -> "MultiIndex":
        """Train the codebooks with k-means and calibrate ``reach`` to achieve ``recall`` for pairs at ``min_cosine``.

        Real pairs are too rare in a sample, so pairs are synthesized by rotating one vector toward another by exactly
        the threshold angle. A pair is found if either vector probes the other's cell. Closer pairs have higher recall.
        """
        rng = np.random.default_rng(0)
        index = cls(
            *(
                _k_means(half, min(n_centroids, len(sample)), rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )
        required_radii = []
        for _ in range(_SAMPLE_PAIRS // _ROWS_PER_BATCH):
            vectors, directions = sample[
                rng.integers(len(sample), size=(2, _ROWS_PER_BATCH))
            ]
            directions = directions + 1e-3 * l2_normalize(
                rng.normal(size=directions.shape)
            )
            orthogonal = l2_normalize(
                directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
            )
            rotated = l2_normalize(
                min_cosine * vectors + np.sqrt(1 - min_cosine**2) * orthogonal
            )
            required_radii.append(
                np.minimum(
                    index._detour(vectors, rotated), index._detour(rotated, vectors)
                )
            )
        return replace(
            index,
            reach=float(
                np.quantile(np.concatenate(required_radii), recall, method="higher")
            )
            + 1e-9,
        )

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells within each vector's search radius, nearest first, and the per-vector offsets.

        A cell's id is ``row * len(column_codes) + column``. Each vector is stored in its first cell.
        """
        batches = [
            self._traverse(vectors[i : i + _ROWS_PER_BATCH])
            for i in range(0, len(vectors), _ROWS_PER_BATCH)
        ]
        cells, counts = map(np.concatenate, zip(*batches))
        return cells, lengths_to_offsets(counts)

    def _traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the vectorized multi-sequence algorithm: each step probes the nearest of the grid rows' next cells."""
        distances = self._distances(vectors)
        row_order, column_order = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_distances, column_distances = (np.sort(half, axis=1) for half in distances)
        row_distances = row_distances[
            :, : np.count_nonzero(row_distances.min(axis=0) <= self.reach)
        ]
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )
        frontier = row_distances.copy()
        next_columns = np.zeros(row_distances.shape, np.intp)
        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        while len(active):
            row = frontier[active].argmin(axis=1)
            in_radius = frontier[active, row] <= self.reach
            active, row = active[in_radius], row[in_radius]
            column = next_columns[active, row]
            vector_indices.append(active)
            cells.append(
                row_order[active, row] * len(self.column_codes)
                + column_order[active, column]
            )
            next_columns[active, row] += 1
            frontier[active, row] = (
                row_distances[active, row] + column_distances[active, column + 1]
            )
        vector_indices = np.concatenate(vector_indices)
        return np.concatenate(cells)[
            np.argsort(vector_indices, kind="stable")
        ], np.bincount(vector_indices)

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each subvector's squared distance to every centroid, minus that to its nearest centroid."""
        halves = zip(
            np.array_split(vectors, 2, axis=1), (self.row_codes, self.column_codes)
        )
        return [_excess_distances(half, centroids) for half, centroids in halves]

    def _detour(self, vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the search radius each vector needs to probe its target's cell."""
        halves = zip(self._distances(vectors), self._distances(targets))
        return sum(
            distances[np.arange(len(vectors)), target_distances.argmin(axis=1)]
            for distances, target_distances in halves
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _excess_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
        assignments = np.concatenate(
            [_excess_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
