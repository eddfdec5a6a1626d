"""K-means initialisation using the weighted cells of a grid summary.

K-means converges to a local optimum that depends on its initial centres, so a single initialisation
often merges two clusters while splitting a third. Trying many initialisations on a few thousand cells
takes milliseconds, after which only a few scans of the full dataset are needed.
"""

from __future__ import annotations

import numpy as np

from tallymill.ml.kernels import cluster_totals, squared_distances

_MAX_STEPS = 100
_MIN_GAIN = 1e-4


def choose_initial_centers(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int, attempts: int
) -> np.ndarray:
    """Return the best ``k`` centres from ``attempts`` random initialisations, or all cells if there are at most ``k``."""
    if len(cells) <= k:
        return cells
    rng = np.random.default_rng([seed, k])
    results = [
        _refine_centers(cells, weights, _init_kmeans_plus_plus(cells, weights, k, rng))
        for _ in range(attempts)
    ]
    return min(results, key=lambda result: result[0])[1]


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007): sample distant cells and pick the one that minimises cost."""
    center_indices = [rng.choice(len(cells), p=weights / weights.sum())]
    costs = weights * squared_distances(cells, cells[center_indices])[0]
    while len(center_indices) < k and costs.any():
        candidates = rng.choice(
            len(cells), size=2 + int(np.log(k)), p=costs / costs.sum()
        )
        candidate_costs = np.minimum(
            costs, weights * squared_distances(cells, cells[candidates])
        )
        best = candidate_costs.sum(axis=1).argmin()
        center_indices.append(candidates[best])
        costs = candidate_costs[best]
    return cells[center_indices]


def _refine_centers(
    cells: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the cells until the cost converges, and return ``(cost, centers)``."""
    cost = np.inf
    for _ in range(_MAX_STEPS):
        totals = cluster_totals(cells, centers, weights)
        previous_cost, cost = cost, totals[:, 1].sum()
        if cost >= previous_cost * (1 - _MIN_GAIN):
            break
        centers = centers + totals[:, 2:] / np.maximum(totals[:, :1], 1)
    return cost, centers
