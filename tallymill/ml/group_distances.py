"""Mean Euclidean distances from grid cells to their own group and the nearest other group, for many groups.

Comparing every cell with the cells of every group is quadratic in the number of groups. Instead, each group is
evaluated once at the sites of a shared grid. Its mean distance is a convex function of position, so near a site the
value and gradient give a lower bound and the curvature gives an upper bound. For most cells, these bounds are
either tight or allow the group to be pruned. Only the remaining (cell, group) pairs are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.ml.kernels import nearest, squared_distances
from tallymill.session import get_shuffle_partitions
from tallymill.shipping import ship_package
from tallymill.workspace import materialize

# Bounds within this relative tolerance of each other are replaced by their midpoint.
_TOLERANCE = 0.01

_DISTANCES_PER_BATCH = 2**18

_CELL_SCHEMA = "cell long, group long, weight long, mean array<double>, variance double"
_BOUNDS_SCHEMA = (
    "site long, group long, value double, slope array<double>, bend double, near double"
)


def compute_cell_distances(
    cells_df: DataFrame, sites: DataFrame, cells_per_task: int
) -> DataFrame:
    """Return each cell's ``member_of``, ``weight``, mean distances (``own``, ``other``) and group size (``own_size``).

    ``cells_df`` is the per-group grid summary and ``sites`` the global one, whose size is bounded by the grid. To limit
    skew, a group that is nearest to many cells is salted across tasks, about ``cells_per_task`` cells at a time.
    """
    ship_package(cells_df.sparkSession)
    sites = sites.toArrow()
    row_id = F.monotonically_increasing_id()
    groups_df = materialize(
        cells_df.select("member_of").distinct().withColumn("group", row_id), "groups"
    )
    cells_df = materialize(
        cells_df.join(groups_df, "member_of").withColumn("cell", row_id), "cells"
    )
    stats_df = cells_df.select("cell", "group", "weight", "mean", "variance")

    by_group = _repartition_and_group(stats_df, "group")
    bounds_df = by_group.applyInArrow(
        lambda group: _compute_distance_bounds(group, sites), _BOUNDS_SCHEMA
    )
    assigned_df = by_group.applyInArrow(
        lambda group: _assign_sites(group, sites),
        f"{_CELL_SCHEMA}, site long, offset array<double>",
    )
    requests = _repartition_and_group(assigned_df, "site").cogroup(
        _repartition_and_group(bounds_df, "site")
    )
    requests = materialize(
        requests.applyInArrow(
            _build_distance_requests, f"{_CELL_SCHEMA}, target long, other double"
        ),
        "requests",
    )

    salt_counts_df = requests.groupBy("target").agg(
        F.ceil(F.count("*") / cells_per_task).alias("pages")
    )
    salted_df = requests.join(salt_counts_df, "target").withColumn(
        "page", F.pmod(F.xxhash64("cell"), "pages")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    targets_df = (
        stats_df.withColumnRenamed("group", "target")
        .join(salt_counts_df, "target")
        .withColumn("page", all_salts)
    )
    cogrouped = _repartition_and_group(salted_df, "target", "page").cogroup(
        _repartition_and_group(targets_df, "target", "page")
    )
    distances_df = cogrouped.applyInArrow(
        _compute_requested_distances,
        "cell long, own double, own_size double, other double",
    )
    agg_exprs = [
        F.sum("own").alias("own"),
        F.sum("own_size").alias("own_size"),
        F.min("other").alias("other"),
    ]
    return cells_df.select("cell", "member_of", "weight").join(
        distances_df.groupBy("cell").agg(*agg_exprs), "cell"
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count to prevent coalescing, as cells are small but compute-heavy."""
    return (
        df.toDF(*df.columns)
        .repartition(get_shuffle_partitions(df.sparkSession), *keys)
        .groupBy(*keys)
    )


def _assign_sites(cells: pa.Table, sites: pa.Table) -> pa.Table:
    means = _column_to_matrix(cells, "mean")
    site_means = _column_to_matrix(sites, "mean")
    site_ids = np.concatenate(
        [
            nearest(means[batch], site_means)[0]
            for batch in _iter_batch_slices(len(cells), len(sites))
        ]
    )
    return cells.append_column("site", [site_ids]).append_column(
        "offset", _matrix_to_list_array(means - site_means[site_ids])
    )


def _compute_distance_bounds(group: pa.Table, sites: pa.Table) -> pa.Table:
    """Compute the coefficients that bound a group's mean distance around each site.

    At radius r from a site, the mean distance is within ``near * r`` of its tangent, plus up to ``bend * r^2``.
    """
    means = _column_to_matrix(group, "mean")
    site_means = _column_to_matrix(sites, "mean")
    weights = group["weight"].to_numpy() / group["weight"].to_numpy().sum()
    group_scatter = _scatter_correction(group)
    site_scatter = _scatter_correction(sites)
    results = []
    for batch in _iter_batch_slices(len(sites), len(group)):
        distances = np.sqrt(squared_distances(means, site_means[batch]) + group_scatter)
        is_near = distances <= np.sqrt(site_scatter[batch, None]) / 4
        inv_distances = 1 / np.where(is_near, np.inf, distances)
        gradient = [
            (np.subtract.outer(x, y) * inv_distances) @ weights
            for x, y in zip(site_means[batch].T, means.T)
        ]
        results.append(
            np.column_stack(
                [
                    distances @ weights,
                    inv_distances @ weights / 2,
                    is_near @ weights,
                    *gradient,
                ]
            )
        )
    coefs = np.vstack(results)
    keys = {
        "site": np.arange(len(sites)),
        "group": pa.repeat(group["group"][0], len(sites)),
    }
    value, curvature, near_weight = coefs[:, :3].T
    return pa.table(
        {
            **keys,
            "value": value,
            "slope": _matrix_to_list_array(coefs[:, 3:]),
            "bend": curvature,
            "near": near_weight,
        }
    )


def _build_distance_requests(cells: pa.Table, bounds: pa.Table) -> pa.Table:
    """Emit one row per cell of a site and ``target`` group to evaluate, with ``other`` estimated from the bounds."""
    group_ids, value, curvature, near_weight = (
        bounds[name].to_numpy() for name in ("group", "value", "bend", "near")
    )
    gradients = _column_to_matrix(bounds, "slope")
    results = [(np.zeros(0, int), group_ids[:0], np.zeros(0))]
    for batch in _iter_batch_slices(len(cells), len(bounds)):
        offsets = _column_to_matrix(cells[batch], "offset")
        radius = np.sqrt(
            np.square(offsets).sum(axis=1) + _scatter_correction(cells[batch])
        )[:, None]
        tangent = value + offsets @ gradients.T
        lower = tangent - near_weight * radius
        upper = tangent + near_weight * radius + curvature * radius**2
        is_own = np.equal.outer(cells[batch]["group"].to_numpy(), group_ids)
        is_tight = upper - lower <= _TOLERANCE * lower
        other_distances = np.where(
            is_own, np.inf, np.where(is_tight, (lower + upper) / 2, upper)
        ).min(axis=1)
        cell_rows, targets = np.nonzero(
            is_own
            | ~is_tight & (lower < other_distances[:, None] * (1 - _TOLERANCE / 2))
        )
        results.append(
            (batch.start + cell_rows, group_ids[targets], other_distances[cell_rows])
        )
    cell_rows, targets, other_distances = map(np.concatenate, zip(*results))
    requests = cells.drop_columns(["site", "offset"]).take(cell_rows)
    return requests.append_column("target", [targets]).append_column(
        "other", [other_distances]
    )


def _compute_requested_distances(requests: pa.Table, group: pa.Table) -> pa.Table:
    weights = group["weight"].to_numpy().astype(float)
    means = _column_to_matrix(group, "mean")
    scatter = _scatter_correction(group)
    distances = np.zeros(len(requests))
    for batch in _iter_batch_slices(len(requests), len(group)):
        sq_distances = squared_distances(
            means, _column_to_matrix(requests[batch], "mean")
        )
        sq_distances += np.add.outer(_scatter_correction(requests[batch]), scatter)
        distances[batch] = np.sqrt(sq_distances) @ weights / weights.sum()
    is_own = requests["group"].to_numpy() == requests["target"].to_numpy()
    other_distances = np.where(is_own, requests["other"].to_numpy(), distances)
    own_cols = {"own": distances * is_own, "own_size": weights.sum() * is_own}
    return pa.table({"cell": requests["cell"], **own_cols, "other": other_distances})


def _column_to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _scatter_correction(cells: pa.Table) -> np.ndarray:
    """Return the portion of each cell's variance to add to squared distances between cells.

    Variance perpendicular to the line between two cells increases their mean distance; variance along it cancels out.
    """
    return max(1 - 1 / len(cells["mean"][0]), 0.5) * cells["variance"].to_numpy()


def _iter_batch_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    batch_size = max(_DISTANCES_PER_BATCH // max(n_columns, 1), 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
