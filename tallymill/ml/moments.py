"""Sufficient statistics for linear regression: counts, means and covariances."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymill.functions.numeric import all_finite


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, population covariance matrix, and per-column mean, minimum and maximum."""

    count: int
    means: np.ndarray
    covariance: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for a constant column, regardless of rounding error."""
        return np.where(
            self.lows < self.highs, np.sqrt(np.abs(np.diag(self.covariance))), 0.0
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments in one scan, using only rows where all of ``columns`` are finite."""
    return _moments_from_row(
        df.filter(all_finite(columns)).agg(*_moment_aggregates(columns)).first()
    )


def compute_fold_moments(
    df: DataFrame, columns: Sequence[str], fold: Column
) -> dict[Hashable, Moments]:
    """Compute moments per non-empty fold, as in :func:`compute_moments`. ``fold`` should have low cardinality."""
    rows = (
        df.filter(all_finite(columns))
        .groupBy(fold.alias("fold"))
        .agg(*_moment_aggregates(columns))
        .collect()
    )
    return {row.fold: _moments_from_row(row) for row in sorted(rows)}


def merge_moments(parts: Iterable[Moments]) -> Moments:
    """Combine the moments of several non-empty sets of rows."""
    parts = list(parts)
    counts = [part.count for part in parts]
    means = np.average([part.means for part in parts], axis=0, weights=counts)
    recentered_covariances = [
        part.covariance + np.outer(part.means - means, part.means - means)
        for part in parts
    ]
    return Moments(
        count=sum(counts),
        means=means,
        covariance=np.average(recentered_covariances, axis=0, weights=counts),
        lows=np.min([part.lows for part in parts], axis=0),
        highs=np.max([part.highs for part in parts], axis=0),
    )


def _moment_aggregates(columns: Sequence[str]) -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(
            *(F.covar_pop(*pair) for pair in combinations_with_replacement(columns, 2))
        ).alias("triangle"),
        F.array(*map(F.min, columns)).alias("lows"),
        F.array(*map(F.max, columns)).alias("highs"),
    ]


def _moments_from_row(row: Row) -> Moments:
    means, triangle, mins, maxs = (
        np.array(row[name], dtype=float)
        for name in ("means", "triangle", "lows", "highs")
    )
    covariance = np.empty((len(means), len(means)))
    upper_indices = np.triu_indices(len(means))
    covariance[upper_indices] = covariance.T[upper_indices] = triangle
    return Moments(row.size, means, covariance, mins, maxs)
