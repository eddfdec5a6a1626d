"""Exactly-once output for micro-batches: each batch is committed atomically as one Parquet directory."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill import folders
from tallymill.sinks.files import write_files
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import BIGINT, columns, concat_schemas


def write_atomically(
    df: DataFrame, parent_dir: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Atomically write ``df`` as Parquet to ``parent_dir/name``.

    Files are written to a staging directory that readers ignore, which is then renamed atomically.
    An interrupted write leaves no visible output and is safe to retry.
    """
    staging_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    write_files(df, staging_path, "parquet", partition_by)
    folders.rename(df.sparkSession, staging_path, f"{parent_dir}/{name}")


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table at ``path``, partitioned by ``batch``, to which each batch is appended exactly once."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def publish(self, df: DataFrame, batch_id: int) -> bool:
        """Commit ``df`` as batch ``batch_id``. If that batch already exists, do nothing and return False."""
        if folders.exists(self.spark, f"{self.path}/batch={batch_id}"):
            return False
        write_atomically(df, self.path, f"batch={batch_id}", self.partition_by)
        return True

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in folders.children(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        schema = concat_schemas(self.schema, columns(batch=BIGINT))
        if not folders.exists(self.spark, self.path):
            return from_records(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def latest(self) -> DataFrame:
        """Read only the latest batch."""
        batch_ids = self.batches()
        if not batch_ids:
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/batch={batch_ids[-1]}"
        )
