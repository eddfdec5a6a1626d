"""Create DataFrames from in-memory records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``records``, each a tuple in ``schema`` order.

    Rows are sent to the JVM through Arrow, so the planner knows their size and no Python worker is started.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
