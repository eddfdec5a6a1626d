"""Streaming k-means updates, with earlier points represented by their weighted centers.

Incremental updates track gradual drift but cannot detect a new cluster far from every existing center.
Each batch is therefore also clustered from reinitialized centers, which are used if their cost is much lower.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallymill.ml import seeding
from tallymill.ml.kernels import cluster_totals, squared_distances
from tallymill.ml.kmeans import DEFAULT_ATTEMPTS, DEFAULT_SEED, PointCloud

# Use the reinitialized centers if their cost is below this fraction of the incremental update's cost.
_REINIT_COST_RATIO = 0.5


class CenterUpdate(NamedTuple):
    """Centers after a batch, with their cumulative ``weights`` and their ``new_points`` counts."""

    centers: np.ndarray
    weights: np.ndarray
    new_points: np.ndarray
    cost: float


def update_centers(
    batch: PointCloud, centers: np.ndarray, weights: np.ndarray, k: int
) -> CenterUpdate:
    """Run one k-means step over the points in ``batch`` and the existing ``centers``, weighted by ``weights``.

    If there are fewer than ``k`` centers, add as many of the missing ones as the points allow.
    """
    cells, cell_weights = batch.cells
    if not len(cells):
        return CenterUpdate(centers, weights, np.zeros(len(centers), np.int64), 0.0)
    points, inverse_indices = np.unique(
        np.vstack([cells, centers]), axis=0, return_inverse=True
    )
    point_weights = np.bincount(
        inverse_indices.ravel(), np.concatenate([cell_weights, weights])
    )
    reinit_centers = _align_centers(
        centers,
        seeding.choose_initial_centers(
            points, point_weights, k, DEFAULT_SEED, DEFAULT_ATTEMPTS
        ),
    )
    center_sets = (
        [reinit_centers]
        if len(reinit_centers) > len(centers)
        else [centers, reinit_centers]
    )
    baseline, *alternatives = (
        _compute_update(
            initial_centers, totals, cluster_totals(centers, initial_centers, weights)
        )
        for initial_centers, totals in zip(
            center_sets, batch.cluster_totals(center_sets)
        )
    )
    return next(
        (
            update
            for update in alternatives
            if update.cost < _REINIT_COST_RATIO * baseline.cost
        ),
        baseline,
    )


def _compute_update(
    initial_centers: np.ndarray, new_totals: np.ndarray, old_totals: np.ndarray
) -> CenterUpdate:
    totals = new_totals + old_totals
    weights = totals[:, 0]
    offsets = totals[:, 2:] / np.where(weights > 0, weights, 1)[:, None]
    cost = totals[:, 1].sum() - weights @ np.square(offsets).sum(axis=1)
    return CenterUpdate(
        initial_centers + offsets,
        weights,
        new_totals[:, 0].astype(np.int64),
        max(cost, 0.0),
    )


def _align_centers(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Greedily match new centers to old ones, closest pairs first, to keep cluster IDs stable."""
    aligned = old.copy()
    distances = squared_distances(new, old)
    is_unmatched = np.ones(len(new), bool)
    for _ in range(min(distances.shape)):
        old_index, new_index = np.unravel_index(distances.argmin(), distances.shape)
        aligned[old_index], is_unmatched[new_index] = new[new_index], False
        distances[old_index, :] = distances[:, new_index] = np.inf
    return np.vstack([aligned, new[is_unmatched]])
