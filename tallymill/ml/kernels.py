"""The NumPy arithmetic that tasks apply to their Arrow batches of points.

It serves where there are too many centres for the column expressions in :mod:`tallymill.ml.distances`.
This module travels to the executors by value, so they don't need the package. It must import nothing
else from the package.

Arrays of points and of centres have one row per point.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Statistic = Callable[[np.ndarray], np.ndarray]

_DISTANCES_PER_BATCH = 2**15


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """One row per centre and one column per point."""
    distances = np.zeros((len(centers), len(points)))
    for axis in range(points.shape[1]):
        differences = np.subtract.outer(centers[:, axis], points[:, axis])
        distances += np.square(differences, out=differences)
    return distances


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, ties going to the first, and its squared distance from it."""
    distances = squared_distances(points, centers)
    least = distances.min(axis=0)
    return (distances == least).argmax(axis=0), least


def cluster_totals(
    points: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Per centre, sums over its nearest points: their number, squared distance, and offset along each axis.

    Offsets are small, so they keep digits that sums of the coordinates themselves would lose.
    """
    cluster, distance = nearest(points, centers)
    offsets = (
        points[:, axis] - centers[:, axis].take(cluster)
        for axis in range(points.shape[1])
    )
    terms = (np.ones(len(points)), distance, *offsets)
    return np.column_stack(
        [np.bincount(cluster, weights * term, len(centers)) for term in terms]
    )


def overlap_counts(
    points: np.ndarray, centers: np.ndarray, other_centers: np.ndarray
) -> np.ndarray:
    """The number of points in each combination of a cluster (row) and one of the other clusters (column)."""
    combination = (
        nearest(points, centers)[0] * len(other_centers)
        + nearest(points, other_centers)[0]
    )
    return np.bincount(
        combination, minlength=len(centers) * len(other_centers)
    ).reshape(len(centers), -1)


def silhouette_total(
    points: np.ndarray,
    centers: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """The sum of the squared-distance silhouettes of points that belong to their nearest centre."""
    cluster = nearest(points, centers)[0]
    point = np.arange(len(points))
    to_clusters = squared_distances(points, means) + variances[:, None]
    within = to_clusters[cluster, point] * (sizes / np.maximum(sizes - 1, 1))[cluster]
    to_clusters[cluster, point] = np.inf
    between = to_clusters.min(axis=0)
    is_scored = (sizes[cluster] > 1) & (within != between)
    return (
        (between - within)[is_scored] / np.maximum(between, within)[is_scored]
    ).sum()


def sum_statistics(
    batches: Iterable[pa.RecordBatch], statistics: Sequence[Statistic]
) -> Iterator[pa.RecordBatch]:
    """Add up ``statistics`` over a task's points, as one ``(slot, total)`` row per number in them."""
    totals = None
    for batch in batches:
        points = _batch_to_points(batch, batch.schema.names)
        values = np.concatenate(
            [np.ravel(statistic(points)) for statistic in statistics], dtype=float
        )
        totals = values if totals is None else totals + values
    if totals is not None:
        yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})


def update_group_distances(
    probes: pa.RecordBatch, columns: Sequence[str], groups: pa.Table
) -> pa.RecordBatch:
    """Update the probes' ``own``, ``own_size`` and ``other`` with their mean squared distances to ``groups``."""
    points = _batch_to_points(probes, columns)
    own = pc.index_in(probes["member_of"], groups["member_of"]).fill_null(-1).to_numpy()
    sizes = groups["weight"].to_numpy()
    variances = groups["variance"].to_numpy()
    means = pc.list_flatten(groups["mean"]).to_numpy().reshape(-1, len(columns))
    to_own = np.square(points - means[own]).sum(axis=1) + variances[own]
    to_other = _nearest_other_group_distance(
        points, own, np.arange(len(groups)), means, variances
    )
    updates = {
        "own": np.where(own >= 0, to_own, probes["own"]),
        "own_size": np.where(own >= 0, sizes[own], probes["own_size"]),
        "other": np.minimum(to_other, probes["other"]),
    }
    return pa.record_batch(
        [updates.get(name, probes[name]) for name in probes.schema.names],
        schema=probes.schema,
    )


def _nearest_other_group_distance(
    points: np.ndarray,
    own: np.ndarray,
    groups: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Each point's least mean squared distance to one of ``groups`` that isn't its ``own``.

    Many points are halved again and again. The difference between two groups' distances is linear in the place, so
    it is plain which groups lose to the two best throughout the box around the points, and those are dropped.
    """
    if (
        len(points) * len(groups) <= _DISTANCES_PER_BATCH
        or min(len(points), len(groups)) <= 2
    ):
        distances = squared_distances(points, means) + variances[:, None]
        return np.where(np.equal.outer(groups, own), np.inf, distances).min(axis=0)
    low, high = points.min(axis=0), points.max(axis=0)
    at_middle = np.square(means - (low + high) / 2).sum(axis=1) + variances
    two_best = np.argpartition(at_middle, 1)[:2]
    kept = np.any(
        [
            at_middle - at_middle[b] <= np.abs(means - means[b]) @ (high - low)
            for b in two_best
        ],
        axis=0,
    )
    least = np.empty(len(points))
    for half in np.array_split(np.argsort(points[:, np.argmax(high - low)]), 2):
        least[half] = _nearest_other_group_distance(
            points[half], own[half], groups[kept], means[kept], variances[kept]
        )
    return least


def _batch_to_points(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stored axis by axis, which is the order in which distances read them."""
    return np.array([batch[name].to_numpy() for name in columns]).T
