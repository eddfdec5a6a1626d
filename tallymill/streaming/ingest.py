"""Streaming ingestion of raw order files into a typed table, with malformed records quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.ingest import LOADED, VALIDATED_ORDERS_SCHEMA, validate_orders
from tallymill.sinks.batch_log import BatchLog
from tallymill.sources.inbox import Inbox
from tallymill.sources.lines import read_lines, stream_lines
from tallymill.sources.tables import table_path
from tallymill.streaming.job import StreamJob, build_batch_writer
from tallymill.streaming.replay import Replay, assign_deliveries_by_file


def ingest_job(spark: SparkSession, inbox: Inbox | str, output: str) -> StreamJob:
    """Build a job that appends valid records from incoming order files to a table and quarantines the rest.

    Both outputs of a batch are committed atomically, so a failure can't leave one without the other.
    The result reports loaded and quarantined record counts per file.
    """
    ingest_log = get_ingest_log(spark, output)

    def write_batch(lines_df: DataFrame, batch_id: int) -> bool:
        return ingest_log.publish(validate_orders(lines_df), batch_id)

    writer = build_batch_writer(stream_lines(spark, inbox), write_batch)
    return StreamJob(
        spark, output, writer, lambda: _count_records_per_file(ingest_log.read())
    )


def get_ingest_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the batch log of :func:`ingest_job`, partitioned into ``outcome=loaded`` and ``outcome=quarantined``."""
    return BatchLog(
        spark, f"{output}/records", VALIDATED_ORDERS_SCHEMA, partition_by=["outcome"]
    )


def _count_records_per_file(records_df: DataFrame) -> DataFrame:
    is_loaded = F.col("outcome") == LOADED
    return records_df.groupBy("path").agg(
        F.count_if(is_loaded).alias("loaded"),
        F.count_if(~is_loaded).alias("quarantined"),
        F.coalesce(F.sum(F.when(is_loaded, F.col("quantityordered"))), F.lit(0)).alias(
            "total_quantity"
        ),
    )


def stream_order_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived order files with a mid-stream restart and return the ingestion counts per file."""
    lines_df = read_lines(spark, "orders/", archive=table_path(data_dir, "csv_lines"))
    return Replay.stage(lines_df, assign_deliveries_by_file()).run(
        ingest_job, restart=True
    )
