"""Compact weighted grid summaries of any number of points in the unit cube.

Every point is binned into a grid cell, so unlike a sample, the summary covers all outliers and rare
groups and is independent of row order. Cells are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.broadcasting import broadcast_if_small
from tallymill.workspace import materialize

# Each axis has at least two bins, so the cell count grows exponentially with the number of axes. Higher-dimensional
# points are binned on this many fixed random projections, which can reveal groups along any original dimension.
_MAX_AXES = 6


def summarize_grid(
    points_df: DataFrame,
    columns: Sequence[str],
    n_cells: int,
    max_share: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, weight, mean, variance)`` for the non-empty cells of each group's grid.

    ``mean`` is an array of coordinates, and ``variance`` is the mean squared distance from it.

    The first level divides the unit cube into about ``n_cells`` cells. A cell holding more than
    ``max_share`` of its group (e.g. when an outlier compresses all other points into a corner) is
    subdivided over the bounding box of its points. Each level costs one scan and adds at most about
    ``n_cells`` cells per group. Refinement stops when no cell with distinct points exceeds ``max_share``.
    """
    projections = _projections(columns) if len(columns) > _MAX_AXES else {}
    axes = list(projections or columns)
    box_cols = {
        "low": F.lit([0.0] * len(axes)),
        "high": F.lit([1.0] * len(axes)),
        "share": F.lit(1.0),
    }
    remaining_df = points_df.select(*by, *columns).withColumns(box_cols | projections)
    is_dense = (F.col("share") > max_share) & (F.col("low") != F.col("high"))
    keys, leaf_dfs = list(by), []
    for level in count():
        keys.append(f"cell_{level}")
        remaining_df = remaining_df.withColumn(
            keys[-1], _cell_index_in_box(axes, n_cells)
        )
        summary_df = _materialize_cells(
            _aggregate_cells(remaining_df, columns, axes, keys), is_single_grid=not by
        )
        dense_df = summary_df.filter(is_dense)
        if dense_df.isEmpty():
            leaf_dfs.append(summary_df)
            break
        leaf_dfs.append(summary_df.filter(~is_dense))
        remaining_df = remaining_df.drop(*box_cols).join(
            broadcast_if_small(dense_df.select(*keys, *box_cols)), keys
        )
    return reduce(
        DataFrame.union,
        (df.select(*by, "weight", "mean", "variance") for df in leaf_dfs),
    )


def cell_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the ``weight``, ``mean`` and ``variance`` of points.

    Identical points yield an exact mean and zero variance, which floating-point sums do not guarantee.
    """
    varies = {name: f"min(`{name}`) < max(`{name}`)" for name in columns}
    means = ", ".join(
        f"if({varies[name]}, avg(`{name}`), min(`{name}`))" for name in columns
    )
    variance = " + ".join(
        f"if({varies[name]}, var_pop(`{name}`), 0)" for name in columns
    )
    return [
        F.expr("count(*) AS weight"),
        F.expr(f"array({means}) AS mean"),
        F.expr(f"{variance} AS variance"),
    ]


def _projections(columns: Sequence[str]) -> dict[str, Column]:
    """Project points onto fixed random orthogonal directions, mapping the center of the unit cube to 0.5."""
    directions, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(columns), _MAX_AXES))
    )
    terms = (
        [f"{coef!r}D * (`{name}` - 0.5)" for name, coef in zip(columns, coefs)]
        for coefs in directions.T.tolist()
    )
    return {
        f"_axis_{axis}": F.expr(" + ".join(["0.5", *axis_terms]))
        for axis, axis_terms in enumerate(terms)
    }


def _cell_index_in_box(columns: Sequence[str], n_cells: int) -> Column:
    """Return a point's cell index in its bounding box, whose cell count scales with its share of the points.

    Points outside the box are clamped to the nearest cell.
    """
    n_bins = f"greatest(2, floor(pow({n_cells} * share, 1 / {len(columns)}) + 1e-9))"
    cell_index = "0"
    for axis, name in enumerate(columns):
        normalized = f"coalesce(try_divide(`{name}` - low[{axis}], high[{axis}] - low[{axis}]), 0)"
        cell_index = f"({cell_index}) * {n_bins} + floor(least(greatest({normalized}, 0) * {n_bins}, {n_bins} - 1))"
    return F.expr(cell_index)


def _aggregate_cells(
    df: DataFrame, columns: Sequence[str], axes: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    cells_df = df.groupBy(*keys).agg(
        *cell_aggregates(columns),
        F.array(*map(F.min, axes)).alias("low"),
        F.array(*map(F.max, axes)).alias("high"),
        F.max("share").alias("share"),
    )
    # Each window partition holds the cells of one box, so its size is bounded by the grid size.
    box_weight = F.sum("weight").over(Window.partitionBy(*keys[:-1]))
    return cells_df.withColumn("share", F.expr("share * weight") / box_weight)


def _materialize_cells(cells_df: DataFrame, is_single_grid: bool) -> DataFrame:
    """Materialize cells to avoid recomputation. A single grid fits in memory, but the number of groups is unbounded."""
    return (
        cells_df.sparkSession.createDataFrame(cells_df.toArrow())
        if is_single_grid
        else materialize(cells_df, "grid")
    )
