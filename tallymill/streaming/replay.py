"""Replay a stored table through a streaming job, for backfills or to test checkpoint recovery.

The table is staged in a single parallel write, partitioned by delivery. Each partition folder is then moved
atomically into the input folder, so a delivery produces exactly one micro-batch regardless of its file count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import folders
from tallymill.sinks.files import write_csv, write_files
from tallymill.sources.inbox import Inbox
from tallymill.sources.schemas import ORDER_DELIMITER, ORDER_FILE_SCHEMA
from tallymill.sources.tables import is_multiline
from tallymill.streaming.job import StreamJob
from tallymill.workspace import create_scratch_folder

NUM_DELIVERIES = 3


def assign_deliveries_by_range(
    df: DataFrame, column: str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Return a delivery ID expression that splits ``column`` into equal-width ranges in ascending order."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return F.lit(0)
    return F.floor(
        (F.col(column).cast("double") - min_value)
        * (num_deliveries / (max_value - min_value + 1))
    )


def assign_deliveries_by_file(num_deliveries: int = NUM_DELIVERIES) -> Column:
    """Return a delivery ID expression that hashes ``path``, keeping each archived file's lines together."""
    return F.pmod(F.xxhash64("path"), F.lit(num_deliveries))


@dataclass(frozen=True)
class Replay:
    """Parquet or CSV deliveries staged in a scratch ``folder``, listed in arrival order."""

    spark: SparkSession
    folder: str
    deliveries: list[int]
    parquet: bool

    @classmethod
    def stage(
        cls,
        df: DataFrame,
        delivery_id: Column,
        columns: Sequence[str] = ("*",),
        delimiter: str | None = None,
    ) -> Replay:
        """Stage ``columns`` partitioned by the integer ``delivery_id``: CSV if ``delimiter`` is set, else Parquet."""
        spark = df.sparkSession
        folder = create_scratch_folder(spark, "replay")
        staging_df = df.select(*columns, delivery_id.alias("delivery"))
        if delimiter:
            write_csv(
                staging_df, f"{folder}/waiting", delimiter, partition_by=["delivery"]
            )
        else:
            write_files(
                staging_df, f"{folder}/waiting", "parquet", partition_by=["delivery"]
            )
        delivery_ids = [
            int(name.removeprefix("delivery="))
            for name in folders.children(spark, f"{folder}/waiting")
        ]
        return cls(spark, folder, sorted(delivery_ids), parquet=not delimiter)

    @classmethod
    def of_orders(cls, orders: DataFrame, delivery_id: Column | None = None) -> Replay:
        """Stage order lines with the full order file schema, by default partitioned into ascending ``chunk`` ranges."""
        delivery_id = (
            assign_deliveries_by_range(orders, "chunk")
            if delivery_id is None
            else delivery_id
        )
        return cls.stage(orders, delivery_id, ORDER_FILE_SCHEMA.names, ORDER_DELIMITER)

    def run(
        self,
        build_job: Callable[[SparkSession, Inbox, str], StreamJob],
        restart: bool = False,
    ) -> DataFrame:
        """Replay all deliveries through ``build_job(spark, inbox, output)`` and return the job's final result.

        If ``restart`` is set, the job is stopped halfway. A new job then resumes from the checkpoint
        and picks up the delivery that arrived during the downtime.
        """
        multiline = is_multiline(self.spark, f"{self.folder}/waiting")
        inbox = Inbox(f"{self.folder}/inbox", self.parquet, multiline=multiline)
        output = f"{self.folder}/output"
        folders.create(self.spark, inbox.path)
        restart_index = len(self.deliveries) // 2 if restart else 0
        if restart_index:
            self._feed(
                build_job(self.spark, inbox, output), self.deliveries[:restart_index]
            )
        job = build_job(self.spark, inbox, output)
        if self.deliveries:
            self._feed(job, self.deliveries[restart_index:])
        return job.result()

    def _feed(self, job: StreamJob, delivery_ids: list[int]) -> None:
        first_id, *remaining_ids = delivery_ids
        self._deliver(first_id)
        with job.running() as query:
            for delivery_id in remaining_ids:
                query.processAllAvailable()
                self._deliver(delivery_id)

    def _deliver(self, delivery_id: int) -> None:
        partition_dir = f"delivery={delivery_id}"
        folders.rename(
            self.spark,
            f"{self.folder}/waiting/{partition_dir}",
            f"{self.folder}/inbox/{partition_dir}",
        )
