"""Streaming sales aggregations over incoming order files.

The jobs share aggregation code with their batch equivalents in :mod:`tallymill.plans.retail`. They use
no watermark, so late-arriving rows are always included.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import report
from tallymill.functions.columns import constant
from tallymill.operators.ranking import top_rows
from tallymill.plans.retail import (
    TOP_N,
    get_lines_with_date,
    sales_ranking_order,
    aggregate_sales_by_date,
)
from tallymill.sinks.keyed_table import KeyedTable, newest
from tallymill.sources.inbox import Inbox
from tallymill.sources.order_files import stream_order_files
from tallymill.sources.schemas import BIGINT, DOUBLE, ORDER_FILE_SCHEMA, STRING, columns
from tallymill.sources.tables import load_table
from tallymill.streaming.job import StreamJob, build_batch_writer, snapshot_job
from tallymill.streaming.replay import Replay, assign_deliveries_by_range
from tallymill.streaming.settings import LARGE_STATE_SETTINGS, get_small_state_settings

_VALUE_COLUMNS = ("orderdate", "quantityordered", "priceeach")
_TOTALS_SCHEMA = columns(orderdate=STRING, lines=BIGINT, total_sales=DOUBLE)

# Relative tolerance for reconciling totals, added to an absolute tolerance of half a cent.
_RELATIVE_TOLERANCE = 1e-9


def best_days_job(
    spark: SparkSession,
    inbox: Inbox | str,
    output: str,
    measure: str = "total_sales",
    top: int = TOP_N,
    history: bool = False,
) -> StreamJob:
    """Build a job that streams order files and publishes the top sales days after each micro-batch.

    ``measure`` is ``total_sales`` or ``largest_line``. The state holds one row per date, because a late or
    negative order line can move any day into or out of the top N.
    """
    totals = aggregate_sales_by_date(
        stream_order_files(spark, inbox, last_field="orderdate")
    ).select("orderdate", measure)
    select_top_days = partial(
        top_rows, order=sales_ranking_order(measure, "orderdate"), count=top
    )
    return snapshot_job(totals, output, select_top_days, history)


def daily_totals_job(spark: SparkSession, inbox: Inbox | str, output: str) -> StreamJob:
    """Build a job that streams order files and upserts the daily totals changed by each micro-batch."""
    table = KeyedTable(
        spark,
        f"{output}/totals",
        _TOTALS_SCHEMA,
        {"lines": newest, "total_sales": newest},
    )
    totals = aggregate_sales_by_date(
        stream_order_files(spark, inbox, last_field="orderdate")
    ).select(*_TOTALS_SCHEMA.names)
    return StreamJob(
        spark,
        output,
        build_batch_writer(totals, table.merge, "update"),
        table.read,
        get_small_state_settings(spark),
    )


def deduplicated_totals_job(
    spark: SparkSession, inbox: Inbox | str, output: str
) -> StreamJob:
    """Build a job that maintains daily totals of deduplicated order lines, however late duplicates arrive.

    The state stores a 32-byte SHA-256 digest of each distinct line instead of its 25 fields. The digest
    distributes a high-volume day across all state partitions, and prefixing the key with the date gives
    each micro-batch's lookups good disk locality.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    fields = [
        (F.col(f.name) + 0.0).alias(f.name) if f.dataType == DOUBLE else f.name
        for f in ORDER_FILE_SCHEMA
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
    lines = get_lines_with_date(stream_order_files(spark, inbox)).select(
        *_VALUE_COLUMNS, digest.alias("digest")
    )
    table = KeyedTable(
        spark,
        f"{output}/totals",
        _TOTALS_SCHEMA,
        {"lines": F.sum, "total_sales": F.sum},
    )

    def upsert_batch(new_lines: DataFrame, batch_id: int) -> bool:
        return table.merge(aggregate_sales_by_date(new_lines), batch_id)

    writer = build_batch_writer(
        lines.dropDuplicates(["orderdate", "digest"]), upsert_batch
    )
    return StreamJob(spark, output, writer, table.read, LARGE_STATE_SETTINGS)


def reconcile(
    stream_totals: DataFrame, orders: DataFrame, mismatch_path: str | None = None
) -> DataFrame:
    """Compare ``stream_totals`` with batch totals of ``orders`` for every date present in either.

    All mismatched dates are reported as a table, written to the new folder ``mismatch_path`` if given.
    """
    stream_df = stream_totals.select(
        "orderdate", F.col("total_sales").alias("stream_total")
    )
    batch_df = aggregate_sales_by_date(orders).select(
        "orderdate", F.col("total_sales").alias("batch_total")
    )
    difference = F.abs(F.col("stream_total") - F.col("batch_total"))
    within_tolerance = F.coalesce(
        difference <= 0.005 + _RELATIVE_TOLERANCE * F.abs("batch_total"), F.lit(False)
    )
    comparison_df = stream_df.join(batch_df, "orderdate", "full").withColumn(
        "agrees", within_tolerance
    )
    mismatched_df = comparison_df.filter(~F.col("agrees"))
    report.table(
        "Days that differ or that one side lacks",
        mismatched_df,
        "orderdate",
        mismatch_path,
    )
    return comparison_df


def stream_best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines as CSV files with a mid-stream restart and return the top ten days by sales."""
    return Replay.of_orders(load_table(spark, data_dir, "order_lines")).run(
        best_days_job, restart=True
    )


def stream_best_days_by_largest_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines and return the top ten days by largest order line value."""
    replay = Replay.of_orders(load_table(spark, data_dir, "order_lines"))
    return replay.run(partial(best_days_job, measure="largest_line"))


def stream_best_days_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines and return a snapshot of the top ten days by sales after each chunk."""
    replay = Replay.of_orders(
        load_table(spark, data_dir, "order_lines"), F.col("chunk")
    )
    snapshots = replay.run(partial(best_days_job, history=True))
    chunk = F.get(constant(replay.deliveries, "array<int>"), F.col("batch").cast("int"))
    return snapshots.select(
        chunk.alias("chunk"), "position", "orderdate", "total_sales"
    )


def stream_daily_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines with a mid-stream restart and return the daily totals table."""
    return Replay.of_orders(load_table(spark, data_dir, "order_lines")).run(
        daily_totals_job, restart=True
    )


def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order lines and return the daily totals after deduplication."""
    orders = load_table(spark, data_dir, "order_lines")
    replay = Replay.stage(orders, assign_deliveries_by_range(orders, "chunk"))
    return replay.run(deduplicated_totals_job)


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the streaming daily totals against a batch run over the same order lines."""
    orders = load_table(spark, data_dir, "order_lines")
    return reconcile(Replay.of_orders(orders).run(daily_totals_job), orders)
