"""Column expressions for distances from DataFrame rows to cluster centers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import constant

# Up to this many center coordinates, these expressions are several times faster than NumPy over Arrow
# batches. Beyond that, the generated method soon becomes too large for the JVM to compile.
MAX_INLINED_COORDINATES = 32


def squared_distance(columns: Sequence[str], center: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from the point in ``columns`` to ``center``."""
    offsets = (
        f"(`{name}` - {float(value)!r}D)" for name, value in zip(columns, center)
    )
    return F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))


def with_nearest_center(
    points_df: DataFrame, columns: Sequence[str], centers: np.ndarray
) -> DataFrame:
    """Add the nearest center's index as ``cluster`` and the ``distance`` to it. Ties go to the lowest index."""
    sq_distances = F.array(
        *(squared_distance(columns, center) for center in centers)
    ).cast("array<double>")
    nearest_cols = {
        "cluster": F.expr("int(array_position(_squares, array_min(_squares)) - 1)"),
        "distance": F.expr("sqrt(array_min(_squares))"),
    }
    return (
        points_df.withColumn("_squares", sq_distances)
        .withColumns(nearest_cols)
        .drop("_squares")
    )


def get_assigned_center(centers: np.ndarray) -> list[Column]:
    """Return the center coordinates of each row's ``cluster``, one column per dimension."""
    return [
        F.get(constant(axis_values, "array<double>"), "cluster")
        for axis_values in centers.T.tolist()
    ]
