"""Streaming word counts over incoming text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.vocabulary import count_words
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.inbox import Inbox
from tallymill.sources.lines import stream_lines
from tallymill.sources.schemas import BIGINT, STRING, columns
from tallymill.sources.tables import load_table
from tallymill.streaming.job import StreamJob, build_batch_writer
from tallymill.streaming.replay import Replay, assign_deliveries_by_file

_COUNTS_SCHEMA = columns(word=STRING, occurrences=BIGINT)


def word_count_job(spark: SparkSession, inbox: Inbox | str, output: str) -> StreamJob:
    """Build a job that streams text files and upserts each micro-batch's word counts into a table.

    The vocabulary is unbounded, so it is stored only in that table and not duplicated in the state
    store. Each micro-batch is aggregated independently and added to the stored counts.
    """
    table = KeyedTable(spark, f"{output}/words", _COUNTS_SCHEMA, {"occurrences": F.sum})

    def upsert_batch(lines: DataFrame, batch_id: int) -> bool:
        return table.merge(count_words(lines), batch_id)

    return StreamJob(
        spark,
        output,
        build_batch_writer(stream_lines(spark, inbox).select("line"), upsert_batch),
        table.read,
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all text files with a mid-stream restart and return the word counts."""
    replay = Replay.stage(
        load_table(spark, data_dir, "text_lines"), assign_deliveries_by_file()
    )
    return replay.run(word_count_job, restart=True)
