"""A fitted model that assigns batch or streaming rows to clusters without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallymill.ml.distances import get_assigned_center, with_nearest_center
from tallymill.ml.features import MinMaxScaling
from tallymill.sinks.files import write_files
from tallymill.sources.memory import from_records

_MODEL_SCHEMA = "columns array<string>, lows array<double>, highs array<double>, centers array<array<double>>"


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Min-max scaling parameters and the cluster centers fitted in the scaled feature space."""

    scaling: MinMaxScaling
    centers: np.ndarray

    @property
    def center_columns(self) -> list[str]:
        """Names of the columns that :meth:`assign` adds for the assigned center's scaled coordinates."""
        return [f"center_{name}" for name in self.scaling.columns]

    def assign(self, df: DataFrame, keep_unusable: bool = False) -> DataFrame:
        """Add the scaled columns, the nearest ``cluster``, its ``center_*`` coordinates and the ``distance``.

        Rows with a non-finite value are dropped. With ``keep_unusable``, they get nulls in the added columns instead.
        """
        scaled_df = self.scaling.transform(df, keep_unusable)
        center_cols = [
            expr.alias(name)
            for name, expr in zip(
                self.center_columns, get_assigned_center(self.centers)
            )
        ]
        assigned_df = with_nearest_center(
            scaled_df, self.scaling.scaled_columns, self.centers
        )
        return assigned_df.select(
            *scaled_df.columns, "cluster", *center_cols, "distance"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table. Fails if ``path`` already exists."""
        record = (
            self.scaling.columns,
            self.scaling.lows,
            self.scaling.highs,
            self.centers.tolist(),
        )
        write_files(from_records(spark, [record], _MODEL_SCHEMA), path, "parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load a model written by :meth:`save`."""
        columns, lows, highs, centers = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(
            MinMaxScaling(tuple(columns), tuple(lows), tuple(highs)),
            np.reshape(centers, (-1, len(columns))),
        )
