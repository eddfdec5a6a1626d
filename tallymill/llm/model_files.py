"""Save and load the bounded-size parts of a fitted model as Parquet tables, preserving row order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallymill.sinks.files import write_parquet


def save_part(spark: SparkSession, path: str, **columns: Sequence) -> None:
    """Write equal-length ``columns`` to a new directory at ``path``."""
    table = pa.table(columns)
    write_parquet(
        spark.createDataFrame(table.append_column("position", [np.arange(len(table))])),
        path,
    )


def load_part(spark: SparkSession, path: str) -> pa.RecordBatch:
    """Read the columns written by :func:`save_part`, in their original row order."""
    table = (
        spark.read.parquet(path).toArrow().sort_by("position").drop_columns("position")
    )
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )
