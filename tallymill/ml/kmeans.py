"""K-means clustering on min-max scaled points.

Each iteration is one Spark job: tasks compute partial sums per cluster, and a small shuffle combines
them. Multiple runs with different ``k`` or initial centres share each scan, whereas Spark ML's
``KMeans`` scans the points separately for each run and does not accept initial centres.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import all_finite
from tallymill.ml import grid, kernels, seeding
from tallymill.ml.cluster_model import ClusterModel
from tallymill.ml.distances import (
    MAX_INLINED_COORDINATES,
    get_assigned_center,
    with_nearest_center,
)
from tallymill.ml.features import MinMaxScaling
from tallymill.workspace import cached

DEFAULT_K = 5
DEFAULT_SEED = 1
DEFAULT_ATTEMPTS = 12

# A run has converged when another iteration would move no centre further than SETTLED_SHIFT (in scaled
# units) and the relative cost reduction would be at most CONVERGENCE_TOLERANCE.
SETTLED_SHIFT = 0.0025
CONVERGENCE_TOLERANCE = 0.0025
MAX_STEPS = 10_000

_GRID_CELLS = 4096
_MAX_CELL_SHARE = 0.125


@dataclass(frozen=True, eq=False)
class Clustering:
    """Scaled centres with each cluster's size, sum of squared distances and mean offset from its centre."""

    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_totals(cls, centers: np.ndarray, totals: np.ndarray) -> Clustering:
        """Build a clustering from the output of :func:`~tallymill.ml.kernels.cluster_totals`."""
        return cls(
            centers,
            totals[:, 0].astype(np.int64),
            totals[:, 1],
            totals[:, 2:] / np.maximum(totals[:, :1], 1),
        )

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its current centre if the cluster is empty."""
        return self.centers + self.offsets

    @property
    def shifts(self) -> np.ndarray:
        """The distance from each centre to its cluster mean."""
        return np.linalg.norm(self.means - self.centers, axis=1)

    @property
    def variances(self) -> np.ndarray:
        """The mean squared distance from each cluster's points to the cluster mean."""
        return np.maximum(self.costs / np.maximum(self.sizes, 1) - self.shifts**2, 0)

    @property
    def cost(self) -> float:
        """The total squared distance from all points to their centres."""
        return float(self.costs.sum())

    @property
    def is_settled(self) -> bool:
        """Whether the run has converged: centre shifts and cost reduction are both within tolerance."""
        cost_reduction = self.sizes @ self.shifts**2
        return bool(
            (self.shifts <= SETTLED_SHIFT).all()
            and cost_reduction <= CONVERGENCE_TOLERANCE * self.cost
        )


@contextmanager
def point_cloud(frame: DataFrame, columns: Sequence[str]) -> Iterator[PointCloud]:
    """Yield a scaled point cloud of the rows with finite ``columns``, cached until the context exits."""
    with cached(frame.select(*columns).filter(all_finite(columns))) as valid_df:
        yield PointCloud.of(valid_df, columns)


class PointCloud:
    """Scaled points to cluster. Only the points and their grid summary are shared between fits."""

    def __init__(self, frame: DataFrame, scaling: MinMaxScaling) -> None:
        self.scaling = scaling
        self.columns = scaling.scaled_columns
        self.points = scaling.transform(frame).select(*self.columns)

    @classmethod
    def of(cls, frame: DataFrame, columns: Sequence[str]) -> PointCloud:
        """Fit and apply min-max scaling to the finite rows of ``frame``. Each iteration rescans ``frame``."""
        return cls(frame, MinMaxScaling.fit(frame, columns))

    @cached_property
    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """The means and weights of the grid summary, limited to a few thousand rows regardless of input size."""
        summary_df = grid.summarize_grid(
            self.points, self.columns, _GRID_CELLS, _MAX_CELL_SHARE
        )
        rows = sorted(summary_df.select("mean", "weight").collect())
        means = np.reshape([mean for mean, _ in rows], (-1, len(self.columns)))
        return np.asfortranarray(means), np.array(
            [weight for _, weight in rows], dtype=float
        )

    def fit(self, k: int, seed: int = DEFAULT_SEED) -> Clustering:
        """Fit ``k`` non-empty clusters, sorted by centre. ``k`` is capped at the number of distinct points."""
        return self.fit_many([(k, seed)])[0]

    def fit_model(self, k: int, seed: int = DEFAULT_SEED) -> ClusterModel:
        """Run :meth:`fit` and return a model that assigns points to clusters."""
        return ClusterModel(self.scaling, self.fit(k, seed).centers)

    def fit_many(
        self, runs: Iterable[tuple[int, int]], attempts: int = DEFAULT_ATTEMPTS
    ) -> list[Clustering]:
        """Fit one clustering per ``(k, seed)``, each from the best of ``attempts`` random initialisations."""
        runs = list(runs)
        if any(k < 1 for k, _ in runs):
            raise ValueError("k must be at least 1")
        active = {
            run: seeding.choose_initial_centers(*self.cells, k, seed, attempts)
            for run, (k, seed) in enumerate(runs)
        }
        results = {}
        for _ in range(MAX_STEPS):
            results.update(
                zip(
                    active,
                    self.evaluate(
                        [_sort_centers(centers) for centers in active.values()]
                    ),
                )
            )
            next_centers = {
                run: self._next_centers(results[run], k=runs[run][0]) for run in active
            }
            active = {
                run: centers
                for run, centers in next_centers.items()
                if centers is not None
            }
            if not active:
                return list(results.values())
        raise ArithmeticError(
            f"{len(active)} k-means runs had not settled after {MAX_STEPS} steps"
        )

    def refine(
        self, start: np.ndarray, tolerance: float, max_iterations: int
    ) -> tuple[Clustering, int]:
        """Run standard k-means from the centres in ``start`` and return the clustering and iteration count.

        Preserves centre order. Stops after the first iteration in which no centre moves further than ``tolerance``.
        """
        (clustering,) = self.evaluate([start])
        iterations, max_shift = 0, np.inf
        while iterations < max_iterations and max_shift > tolerance:
            iterations = iterations + 1
            max_shift = clustering.shifts.max()
            (clustering,) = self.evaluate([clustering.means])
        return clustering, iterations

    def evaluate(self, center_sets: Sequence[np.ndarray]) -> list[Clustering]:
        """Assign each point to its nearest centre in each set and return the cluster statistics."""
        return list(
            map(Clustering.from_totals, center_sets, self.cluster_totals(center_sets))
        )

    def cluster_totals(self, center_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Compute :func:`~tallymill.ml.kernels.cluster_totals` over all points for each set of centres.

        Aggregates in the JVM if there are few enough centres to inline; otherwise all sets share one NumPy scan.
        """
        if sum(centers.size for centers in center_sets) <= MAX_INLINED_COORDINATES:
            return [self._aggregate_clusters(centers) for centers in center_sets]
        return self.sum_up(
            [
                partial(kernels.cluster_totals, centers=centers)
                for centers in center_sets
            ]
        )

    def sum_up(self, statistics: Sequence[kernels.Statistic]) -> list[np.ndarray]:
        """Sum each statistic over all points in one scan. A statistic maps points to a fixed-shape array."""
        templates = [
            statistic(np.empty((0, len(self.columns)))) for statistic in statistics
        ]
        offsets = np.cumsum([0, *(template.size for template in templates)])
        sum_partition = partial(kernels.sum_statistics, statistics=statistics)
        partial_sums_df = self.points.mapInArrow(
            sum_partition, "slot bigint, total double"
        )
        totals = np.zeros(offsets[-1])
        for slot, total in partial_sums_df.groupBy("slot").sum("total").collect():
            totals[slot] = total
        return [
            totals[start:end].reshape(template.shape)
            for start, end, template in zip(offsets, offsets[1:], templates)
        ]

    def _aggregate_clusters(self, centers: np.ndarray) -> np.ndarray:
        offsets = (
            F.col(name) - center
            for name, center in zip(self.columns, get_assigned_center(centers))
        )
        sums = map(F.sum, (F.lit(1), F.col("distance") * F.col("distance"), *offsets))
        totals = np.zeros((len(centers), 2 + len(self.columns)))
        for cluster, *row in (
            with_nearest_center(self.points, self.columns, centers)
            .groupBy("cluster")
            .agg(*sums)
            .collect()
        ):
            totals[cluster] = row
        return totals

    def _next_centers(self, clustering: Clustering, k: int) -> np.ndarray | None:
        """Return the updated centres, or None on convergence. A missing cluster is seeded at the farthest point."""
        non_empty = clustering.sizes > 0
        if non_empty.sum() < k and clustering.cost > 0:
            assigned_df = with_nearest_center(
                self.points, self.columns, clustering.centers
            )
            farthest = (
                assigned_df.orderBy(F.desc("distance"), *self.columns)
                .select(*self.columns)
                .first()
            )
            return np.vstack([clustering.centers[non_empty], list(farthest)])
        return (
            None
            if clustering.is_settled and non_empty.all()
            else clustering.means[non_empty]
        )


def _sort_centers(centers: np.ndarray) -> np.ndarray:
    return centers[np.lexsort(centers.T[::-1])]
