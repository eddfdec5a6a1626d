"""Daily totals that are finalized after a grace period, with late-arriving orders tracked separately.

Spark's built-in watermark would also finalize days, but it silently drops late rows and depends on batch
boundaries. Here a row is late if its date precedes the latest date in all earlier chunks by more than the
grace period. Chunks must arrive in ascending order; a batch may contain several chunks or part of one.
A batch's files that belong to no chunk are treated as a single delivery ordered after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import prevent_inlining
from tallymill.functions.parsing import order_day
from tallymill.operators.broadcasting import broadcast_if_small
from tallymill.plans.retail import aggregate_sales_by_day, get_lines_with_value
from tallymill.sinks.batch_log import BatchLog
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.inbox import Inbox
from tallymill.sources.order_files import stream_order_files
from tallymill.sources.schemas import BIGINT, DATE, DOUBLE, TABLE_SCHEMAS, columns
from tallymill.sources.tables import load_table
from tallymill.streaming.job import StreamJob, build_batch_writer
from tallymill.streaming.replay import Replay, assign_deliveries_by_range
from tallymill.workspace import cached, materialize

GRACE_DAYS = 31

_TOTALS_SCHEMA = columns(
    day=DATE,
    on_time_lines=BIGINT,
    on_time_sales=DOUBLE,
    late_lines=BIGINT,
    late_sales=DOUBLE,
)
_DELIVERIES_SCHEMA = columns(delivery=BIGINT, latest_day=DATE)
_CHUNK_UPPER_BOUND = 2**31


def late_orders_job(
    spark: SparkSession, inbox: Inbox | str, output: str, grace_days: int = GRACE_DAYS
) -> StreamJob:
    """Build a job that maintains daily on-time and late sales totals and writes late order lines to a side output."""
    totals_table = KeyedTable(
        spark,
        f"{output}/totals",
        _TOTALS_SCHEMA,
        dict.fromkeys(_TOTALS_SCHEMA.names[1:], F.sum),
    )
    deliveries_table = KeyedTable(
        spark, f"{output}/deliveries", _DELIVERIES_SCHEMA, {"latest_day": F.max}
    )
    late_log = late_lines(spark, output)
    is_late = F.col("day") < F.col("first_open_day")

    def write_batch(orders_df: DataFrame, batch_id: int) -> bool:
        with cached(orders_df):
            return update_outputs(orders_df, batch_id)

    def update_outputs(orders_df: DataFrame, batch_id: int) -> bool:
        tagged_df = orders_df.withColumn(
            "delivery", F.coalesce("chunk", F.lit(_CHUNK_UPPER_BOUND + batch_id))
        )
        daily_df = materialize(
            aggregate_sales_by_day(tagged_df, "delivery").filter(F.isnotnull("day")),
            "days",
        )
        deliveries_table.merge(
            daily_df.groupBy("delivery").agg(F.max("day").alias("latest_day")), batch_id
        )
        watermarks_df = broadcast_if_small(
            _compute_watermarks(deliveries_table.read(), grace_days)
        )

        lines_df = get_lines_with_value(tagged_df).withColumn(
            "day", prevent_inlining(order_day(F.col("orderdate")))
        )
        late_log.publish(
            lines_df.join(watermarks_df, "delivery")
            .filter(is_late)
            .select(*orders_df.columns),
            batch_id,
        )
        return totals_table.merge(
            daily_df.join(watermarks_df, "delivery")
            .groupBy("day")
            .agg(*_daily_lateness_aggs(is_late)),
            batch_id,
        )

    return StreamJob(
        spark,
        output,
        build_batch_writer(stream_order_files(spark, inbox), write_batch),
        totals_table.read,
    )


def late_lines(spark: SparkSession, output: str) -> BatchLog:
    """Return the side output of :func:`late_orders_job`, which contains the unmodified late order lines."""
    return BatchLog(spark, f"{output}/late", TABLE_SCHEMAS["order_lines"])


def _compute_watermarks(deliveries_df: DataFrame, grace_days: int) -> DataFrame:
    """Compute each delivery's watermark, the earliest date still considered on time (null for the first delivery)."""
    # The unpartitioned window has one row per delivery, so its size doesn't depend on the number of orders.
    preceding_window = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.date_sub(F.max("latest_day").over(preceding_window), grace_days)
    return deliveries_df.select("delivery", watermark.alias("first_open_day"))


def _daily_lateness_aggs(is_late: Column) -> list[Column]:
    line_count = F.col("lines")
    sales = F.col("total_sales")
    return [
        F.sum(F.when(is_late, 0).otherwise(line_count)).alias("on_time_lines"),
        F.sum(F.when(is_late, 0).otherwise(sales)).alias("on_time_sales"),
        F.sum(F.when(is_late, line_count).otherwise(0)).alias("late_lines"),
        F.sum(F.when(is_late, sales).otherwise(0)).alias("late_sales"),
    ]


def stream_late_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all chunks of order lines and return the daily on-time and late sales totals."""
    orders_df = load_table(spark, data_dir, "order_lines")
    return Replay.stage(orders_df, assign_deliveries_by_range(orders_df, "chunk")).run(
        late_orders_job
    )
