"""Brute-force reference implementations of the clustering metrics."""

import numpy as np

from tests.support import read_rows


def filter_finite_rows(rows, column_indices):
    return [
        row
        for row in rows
        if all(row[i] is not None and np.isfinite(row[i]) for i in column_indices)
    ]


def coordinates(rows, column_indices):
    return np.array(
        [[row[i] for i in column_indices] for row in rows], dtype=float
    ).reshape(-1, len(column_indices))


def min_max_scale(points):
    if not len(points):
        return points
    ranges = np.ptp(points, axis=0)
    return np.where(
        ranges > 0, (points - points.min(axis=0)) / np.where(ranges > 0, ranges, 1), 0.5
    )


def load_valid_points(data_dir, dimensions):
    """Return the rows of the 2D or 3D points table with finite features, and their scaled coordinates."""
    column_indices = range(1, dimensions + 1)
    rows = filter_finite_rows(
        read_rows(data_dir, f"points_{dimensions}d"), column_indices
    )
    return rows, min_max_scale(coordinates(rows, column_indices))


def squared_distances(points, others):
    return sum(
        np.subtract.outer(points[:, axis], others[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def nearest(points, centers):
    return squared_distances(points, np.asarray(centers)).argmin(axis=1)


def cost(points, centers):
    return squared_distances(points, np.asarray(centers)).min(axis=1).sum()


def means(points, labels):
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
    )


def find_best_centers(points, k, starts=60):
    """Return the lowest-cost centers from ``starts`` randomly initialized k-means runs."""
    rng = np.random.default_rng(0)
    distinct_points = np.unique(points, axis=0)
    candidates = []
    for _ in range(starts):
        centers = rng.choice(
            distinct_points, min(k, len(distinct_points)), replace=False
        )
        for _ in range(25):
            centers = means(points, nearest(points, centers))
        candidates.append(centers)
    return min(candidates, key=lambda centers: cost(points, centers))


def silhouettes(points, labels, squared=True):
    """Compute each point's silhouette coefficient from all pairwise distances."""
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    distances = squared_distances(points, points) ** (1 if squared else 0.5)
    membership = np.eye(len(sizes), dtype=bool)[cluster_ids]
    distance_sums = distances @ membership
    within = distance_sums[membership] / np.maximum(sizes[cluster_ids] - 1, 1)
    between = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_ids] > 1,
        (between - within) / np.maximum(np.maximum(within, between), 1e-300),
        0,
    )


def assert_good_clustering(points, centers, k=5):
    """Assert ``min(k, distinct points)`` centers, each at its cluster mean, with cost within 10% of the best found."""
    centers = np.asarray(centers)
    assert len(centers) == min(k, len(np.unique(points, axis=0)))
    assert (
        np.linalg.norm(means(points, nearest(points, centers)) - centers, axis=1).max()
        <= 0.005
    )
    assert (
        0.9 * cost(points, centers)
        <= cost(points, find_best_centers(points, k)) + 1e-20
    )


def assert_converged(points, centers):
    """Assert that no cluster is empty and that recomputing the centers would reduce the cost by at most 1%."""
    labels = nearest(points, centers)
    assert len(np.unique(labels)) == len(centers)
    assert ((points - means(points, labels)[labels]) ** 2).sum() >= 0.99 * cost(
        points, centers
    )
