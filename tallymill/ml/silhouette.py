"""Silhouette scores without computing pairwise distances between points.

A point's silhouette is ``(B - A) / max(A, B)``, where A is its mean distance to the other points in
its group and B is the minimum mean distance to another group. It is 0 for a singleton group.

The mean *squared* distance from a point to a group is its squared distance to the group's mean plus
the group's variance, so that silhouette can be computed exactly from one summary row per group. Euclidean
distance has no such identity, and is estimated from a fine grid summary of each group instead.

Distances are computed per sample: either a point or a weighted grid cell representing its points. Each
sample gets the columns ``own`` (mean distance to its own group, including itself), ``own_size`` (that
group's size) and ``other`` (minimum mean distance to any other group).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallymill.ml import grid, kernels
from tallymill.ml.distances import MAX_INLINED_COORDINATES, squared_distance
from tallymill.ml.group_distances import compute_cell_distances
from tallymill.ml.kernels import update_group_distances
from tallymill.ml.kmeans import Clustering, PointCloud
from tallymill.workspace import materialize

# Group summaries are broadcast in pages of about this many cells (a few MB), with one scan per page.
CELLS_PER_PAGE = 100_000

_GRID_CELLS = 1024
_MAX_CELL_SHARE = 0.1
_MAX_SITE_SHARE = 0.05

_CELLS_PER_TASK = 16_384


def clustering_silhouettes(
    cloud: PointCloud, clusterings: Sequence[Clustering]
) -> list[float]:
    """Compute the mean squared-distance silhouette of each clustering of ``cloud`` in one shared scan."""
    if not clusterings:
        return []
    statistics = [
        partial(
            kernels.silhouette_total,
            centers=c.centers,
            sizes=c.sizes,
            means=c.means,
            variances=c.variances,
        )
        for c in clusterings
    ]
    return [
        float(total / c.sizes.sum())
        for total, c in zip(cloud.sum_up(statistics), clusterings)
    ]


def squared_silhouettes(
    points: DataFrame,
    columns: Sequence[str],
    group: str,
    cells_per_page: int = CELLS_PER_PAGE,
) -> DataFrame:
    """Compute exact ``(group, points, silhouette)`` using squared distance. The score is null if there is only one group."""
    members_df = _select_group_members(points, columns, group)
    groups_df = materialize(
        members_df.groupBy("member_of").agg(*grid.cell_aggregates(columns)), "groups"
    )
    samples_df = members_df.withColumn("weight", F.lit(1))
    group_rows = groups_df.take(MAX_INLINED_COORDINATES + 1)
    if 0 < len(group_rows) * len(columns) <= MAX_INLINED_COORDINATES:
        return _aggregate_silhouettes(
            _compute_distances_inline(samples_df, group_rows, columns), group
        )
    return _aggregate_silhouettes(
        _compute_distances_paged(samples_df, groups_df, columns, cells_per_page), group
    )


def euclidean_silhouettes(
    points: DataFrame,
    columns: Sequence[str],
    group: str,
    cells_per_page: int = _CELLS_PER_TASK,
) -> DataFrame:
    """Estimate ``(group, points, silhouette)`` using Euclidean distance, for points in the unit cube.

    Apart from the scans that build the grids, the cost scales with the number of groups rather than the number
    of points. The error stays below about 0.01 in two dimensions and grows with dimensionality, as the
    cells get coarser.
    """
    members_df = _select_group_members(points, columns, group)
    cells_df = grid.summarize_grid(
        members_df, columns, _GRID_CELLS, _MAX_CELL_SHARE, by=["member_of"]
    )
    sites_df = grid.summarize_grid(members_df, columns, _GRID_CELLS, _MAX_SITE_SHARE)
    return _aggregate_silhouettes(
        compute_cell_distances(cells_df, sites_df, cells_per_page), group
    )


def _select_group_members(
    points: DataFrame, columns: Sequence[str], group: str
) -> DataFrame:
    return points.filter(F.isnotnull(group)).select(
        F.col(group).alias("member_of"), *columns
    )


def _aggregate_silhouettes(distances_df: DataFrame, group: str) -> DataFrame:
    within = F.try_divide(F.col("own") * F.col("own_size"), F.col("own_size") - 1)
    between = F.col("other")
    score = F.when(
        within != between, (between - within) / F.greatest(within, between)
    ).otherwise(0.0)
    point_count = F.sum("weight")
    total_score = F.sum(F.when(between < math.inf, F.col("weight") * score))
    grouped = distances_df.groupBy(F.col("member_of").alias(group))
    return grouped.agg(
        point_count.alias("points"), (total_score / point_count).alias("silhouette")
    )


def _compute_distances_inline(
    points: DataFrame, group_rows: Sequence[Row], columns: Sequence[str]
) -> DataFrame:
    own, own_size, others = [], [], []
    for group_id, size, mean, variance in group_rows:
        is_member = F.col("member_of") == group_id
        distance = squared_distance(columns, mean) + variance
        own.append(F.when(is_member, distance))
        own_size.append(F.when(is_member, size))
        others.append(F.when(~is_member, distance))
    nearest_other = F.least(F.lit(math.inf), *others)
    return points.withColumns(
        {
            "own": F.coalesce(*own),
            "own_size": F.coalesce(*own_size),
            "other": nearest_other,
        }
    )


def _compute_distances_paged(
    samples_df: DataFrame,
    groups_df: DataFrame,
    columns: Sequence[str],
    cells_per_page: int,
) -> DataFrame:
    samples_df = samples_df.withColumns(
        {"own": F.lit(0.0), "own_size": F.lit(0.0), "other": F.lit(math.inf)}
    )
    num_pages = math.ceil(groups_df.count() / cells_per_page)
    for page_index in range(num_pages):
        page = groups_df.filter(
            F.pmod(F.xxhash64("member_of"), F.lit(num_pages)) == page_index
        ).toArrow()
        samples_df = (
            _compute_page_distances(samples_df, page, columns)
            if len(page)
            else samples_df
        )
    return samples_df


def _compute_page_distances(
    samples_df: DataFrame, page: pa.Table, columns: Sequence[str]
) -> DataFrame:
    """Update distances for one page, materialising them so executors can release the broadcast before the next."""
    broadcast_page = samples_df.sparkSession.sparkContext.broadcast(page)

    def update_partition(batches):
        return (
            update_group_distances(batch, columns, broadcast_page.value)
            for batch in batches
        )

    distances_df = materialize(
        samples_df.mapInArrow(update_partition, samples_df.schema), "silhouettes"
    )
    broadcast_page.destroy()
    return distances_df
