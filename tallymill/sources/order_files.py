"""Readers for order files: ``;``-delimited CSV with a header, often with one ``chunk=N`` partition per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.delimited import RecordFormat
from tallymill.sources.inbox import Inbox
from tallymill.sources.lines import stream_record_lines
from tallymill.sources.schemas import ORDER_DELIMITER, ORDER_FILE_SCHEMA, TABLE_SCHEMAS
from tallymill.sources.tables import CSV_DIALECT, MULTILINE_CSV_OPTIONS, stream_table

_EXPORT_CSV_OPTIONS = {**CSV_DIALECT, **MULTILINE_CSV_OPTIONS, "sep": ORDER_DELIMITER}


def build_order_format(last_field: str = ORDER_FILE_SCHEMA.names[-1]) -> RecordFormat:
    """Build the order record format up to and including ``last_field``. Later fields are not split or parsed."""
    return RecordFormat(
        ORDER_FILE_SCHEMA[: ORDER_FILE_SCHEMA.names.index(last_field) + 1],
        ORDER_DELIMITER,
    )


def read_order_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the order lines in ``export_dir``, deriving ``chunk`` from each file's partition path."""
    return (
        spark.read.schema(TABLE_SCHEMAS["order_lines"])
        .options(**_EXPORT_CSV_OPTIONS)
        .csv(export_dir)
    )


def stream_order_files(
    spark: SparkSession,
    inbox: Inbox | str,
    last_field: str = ORDER_FILE_SCHEMA.names[-1],
) -> DataFrame:
    """Stream order lines from ``inbox``, with ``chunk`` and at least the fields through ``last_field``.

    Each CSV line is parsed as one record, exactly as in the batch jobs, so a malformed line doesn't affect others
    and large files are splittable. Only a ``multiline`` inbox supports line breaks in quoted fields; in that mode
    a malformed record fails the job. ``chunk`` is null for CSV files outside a ``chunk=N`` directory.
    """
    inbox = Inbox.of(inbox)
    if inbox.parquet:
        return stream_table(spark, inbox, TABLE_SCHEMAS["order_lines"])
    chunk = F.regexp_extract(
        "_metadata.file_path", r"/chunk=(-?[0-9]+)/[^/]*\z", 1
    ).try_cast("int")
    if inbox.multiline:
        reader = (
            inbox.reader(spark).schema(ORDER_FILE_SCHEMA).options(**_EXPORT_CSV_OPTIONS)
        )
        return reader.csv(inbox.path, mode="FAILFAST").withColumn("chunk", chunk)
    record_format = build_order_format(last_field)
    lines_df = stream_record_lines(spark, inbox).withColumn("chunk", chunk)
    return record_format.parse(lines_df, "chunk").select(
        *record_format.schema.names, "chunk"
    )
