"""Streaming yearly weather report over incoming readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.numeric import finite_or_null
from tallymill.plans.weather import (
    get_dated_readings,
    yearly_figures,
    compute_yearly_partial_aggregates,
)
from tallymill.sources.inbox import Inbox
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.tables import load_table, stream_table
from tallymill.streaming.job import StreamJob, snapshot_job
from tallymill.streaming.replay import Replay, assign_deliveries_by_range


def yearly_weather_job(
    spark: SparkSession, inbox: Inbox | str, output: str
) -> StreamJob:
    """Build a job that publishes the full yearly weather report after each micro-batch, including all late data."""
    readings = get_dated_readings(
        stream_table(spark, inbox, TABLE_SCHEMAS["weather_days"])
    )
    return snapshot_job(
        compute_yearly_partial_aggregates(readings, finite_or_null("avgwindspeed")),
        output,
        yearly_figures,
    )


def stream_weather_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all readings and return the final yearly weather report."""
    readings = load_table(spark, data_dir, "weather_days")
    replay = Replay.stage(readings, assign_deliveries_by_range(readings, "chunk"))
    return replay.run(yearly_weather_job)
