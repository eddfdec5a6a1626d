"""Rand index for measuring agreement between two clusterings of the same points."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np

from tallymill.ml.kernels import overlap_counts
from tallymill.ml.kmeans import PointCloud


def rand_indexes(
    cloud: PointCloud, center_sets: Sequence[np.ndarray], baseline: np.ndarray
) -> list[float]:
    """Return the Rand index of the clustering given by each set of centers, compared with ``baseline``.

    Pair counts are derived from contingency tables built in a single scan, so point pairs are never
    materialized. The index is 1 when there are no pairs.
    """
    if not len(baseline):
        return [1.0] * len(center_sets)
    statistics = [
        partial(overlap_counts, centers=centers, other_centers=baseline)
        for centers in center_sets
    ]
    return [_rand_index(contingency) for contingency in cloud.sum_up(statistics)]


def _rand_index(contingency: np.ndarray) -> float:
    total_pairs = _count_pairs_within(contingency.sum())
    discordant_pairs = (
        _count_pairs_within(contingency.sum(axis=0))
        + _count_pairs_within(contingency.sum(axis=1))
        - 2 * _count_pairs_within(contingency)
    )
    return 1 - discordant_pairs / total_pairs if total_pairs else 1.0


def _count_pairs_within(sizes: np.ndarray) -> int:
    """Count within-group pairs using Python integers, since a few billion points would overflow 64 bits."""
    return sum(math.comb(int(size), 2) for size in sizes.flat)
