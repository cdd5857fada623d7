"""Detect dense vector clusters (``Crowds``) whose members all match without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of a centroid match each other.
A vector more than 1.5 times the threshold angle from the centroid matches no member of the cluster.
"""

from dataclasses import dataclass

import numpy as np

NO_CROWD = -1
_MAX_CENTRES = 256
# Minimum number of neighbouring sample vectors required to form a cluster.
_MIN_SAMPLED = 32
# Tolerance that keeps floating-point error from misclassifying a vector near a boundary.
_SAFETY = 1e-6


@dataclass(frozen=True)
class Crowds:
    """Unit-norm centroids of dense clusters. Only an optimization: unassigned vectors are compared pairwise."""

    centres: np.ndarray
    angle: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float) -> "Crowds":
        """Find clusters seeded by the first vectors of a shuffled sample, which should cover every large cluster."""
        angle = float(np.arccos(min_cosine))
        centroids = []
        unassigned = np.ones(len(sample), bool)
        for is_neighbour in sample[:_MAX_CENTRES] @ sample.T >= min_cosine:
            if np.count_nonzero(is_neighbour & unassigned) >= _MIN_SAMPLED:
                centroid = sample[is_neighbour & unassigned].sum(axis=0)
                centroids.append(centroid / np.linalg.norm(centroid))
                unassigned &= ~is_neighbour
        return cls(np.reshape(centroids, (-1, sample.shape[1])), angle)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cluster label and a mask of the other clusters it must be compared with."""
        angles = np.arccos((vectors @ self.centres.T).clip(-1, 1))
        cluster_ids = np.arange(len(self.centres))
        labels = np.where(
            angles <= self.angle / 2 - _SAFETY, cluster_ids, NO_CROWD
        ).max(axis=1, initial=NO_CROWD)
        return labels, (angles <= 1.5 * self.angle + _SAFETY) & (
            cluster_ids != labels[:, None]
        )
