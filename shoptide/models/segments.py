"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, stddev_pop, struct, when

FEATURES = ("orders", "amount", "recency_days")
SEED = 7


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for the log-transformed features, and the centroids in that standardized space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, buyers: DataFrame, num_segments: int) -> Self:
        """Fit up to ``num_segments`` segments, numbered in ascending order of spending."""
        log_features = [_log_transform(name) for name in FEATURES]
        moments = (
            struct(avg(x), when(F.min(x) < F.max(x), 1 / stddev_pop(x)))
            for x in log_features
        )
        means, scales = zip(*buyers.agg(*moments).first(), strict=True)
        scaler = cls(
            [mean or 0.0 for mean in means],
            [scale or 0.0 for scale in scales],
            [[0.0] * len(FEATURES)],
        )
        if not any(scaler.scales):
            return scaler
        points = buyers.select(
            array_to_vector(array(*scaler._point())).alias("features")
        )
        # The default solver fails when there are fewer distinct points than segments.
        centroids = (
            KMeans(k=num_segments, seed=SEED, maxIter=50, tol=0.02, solver="row")
            .fit(points)
            .clusterCenters()
        )
        sorted_centroids = sorted(
            centroids, key=lambda centroid: centroid[FEATURES.index("amount")]
        )
        return replace(
            scaler, centres=[centroid.tolist() for centroid in sorted_centroids]
        )

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Assign each buyer to the ``segment`` with the nearest centroid."""
        squared_diffs = (
            [
                f"pow(_point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centroid)
            ]
            for centroid in self.centres
        )
        distances_expr = f"array({', '.join(' + '.join(terms) for terms in squared_diffs)}) AS _distances"
        with_distances = buyers.withColumn("_point", array(*self._point())).selectExpr(
            "*", distances_expr
        )
        segment_expr = (
            "int(array_position(_distances, array_min(_distances)) - 1) AS segment"
        )
        return with_distances.selectExpr(*buyers.columns, segment_expr)

    def _point(self) -> list[Column]:
        scaling_params = zip(FEATURES, self.means, self.scales, strict=True)
        return [
            (_log_transform(name) - mean) * scale
            for name, mean, scale in scaling_params
        ]


def _log_transform(feature: str) -> Column:
    return expr(f"log1p(greatest(double({feature}), 0))")
