"""Shared streaming job infrastructure: checkpointing, exactly-once output and graceful shutdown.

A job stores all of its state under its output directory. Recreating it with the same directories
resumes from the checkpoint and picks up any files that arrived in the meantime.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill import folders, report
from tallymill.session import temporary_settings
from tallymill.sinks.batch_log import BatchLog
from tallymill.sources.memory import from_records
from tallymill.streaming.settings import (
    get_checkpoint_settings,
    get_small_state_settings,
)
from tallymill.workspace import scratch_scope


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a ``result`` callable that reads its current output."""

    spark: SparkSession
    output: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    @contextmanager
    def running(self, interval: str = "0 seconds") -> Iterator[StreamingQuery]:
        """Poll for new files every ``interval`` during a ``with`` block, then drain pending input and stop."""
        with self._started(processingTime=interval) as query:
            yield query
            query.processAllAvailable()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result. Suitable for scheduled runs."""
        with self._started(availableNow=True) as query:
            query.awaitTermination()
        return self.result()

    @contextmanager
    def _started(self, **trigger_options) -> Iterator[StreamingQuery]:
        """Run the query in a context. It copies the session config on start, so job settings affect only this query."""
        checkpoint_dir = f"{self.output}/checkpoint"
        with temporary_settings(
            self.spark,
            {**get_checkpoint_settings(self.spark, checkpoint_dir), **self.settings},
        ):
            query = self.writer.trigger(**trigger_options).start(
                checkpointLocation=checkpoint_dir
            )
        try:
            yield query
        finally:
            query.stop()


def build_batch_writer(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``write_batch``, which returns False for already committed batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            is_new = write_batch(batch_df, batch_id)
        if not is_new:
            # A batch replayed after a failure must still be executed so that Spark can rebuild its state.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def snapshot_job(
    aggregate: DataFrame,
    output: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    history: bool = False,
) -> StreamJob:
    """Build a job that writes a small aggregate, transformed by ``finish``, to ``output/snapshots`` after each batch.

    The result is the latest full snapshot or, with ``history``, all snapshots with a ``batch`` column.
    """
    spark = aggregate.sparkSession
    snapshot_log = BatchLog(spark, f"{output}/snapshots", finish(aggregate).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        is_new = snapshot_log.publish(finish(batch_df), batch_id)
        if is_new:
            report.preview(f"Batch {batch_id}", snapshot_log.latest())
        return is_new

    read_result = snapshot_log.read if history else snapshot_log.latest
    return StreamJob(
        spark,
        output,
        build_batch_writer(aggregate, write_batch, "complete"),
        read_result,
        get_small_state_settings(spark),
    )


def append_job(stream: DataFrame, output: str) -> StreamJob:
    """Build a job that appends rows to ``output/rows`` as Parquet. Spark's file sink guarantees exactly-once output."""
    spark = stream.sparkSession
    path = f"{output}/rows"

    def read_result() -> DataFrame:
        if not folders.exists(spark, path):
            return from_records(spark, [], stream.schema)
        return spark.read.schema(stream.schema).parquet(path)

    return StreamJob(
        spark,
        output,
        stream.writeStream.format("parquet").option("path", path),
        read_result,
    )
