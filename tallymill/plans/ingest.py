"""CSV ingestion and export: schema inference, validation, loading with a quarantine, and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sinks.files import write_csv, write_parquet
from tallymill.sources.delimited import RecordFormat
from tallymill.sources.inference import UntypedFiles
from tallymill.sources.lines import read_lines
from tallymill.sources.order_files import read_order_files
from tallymill.sources.schemas import (
    LABELLED_POINT_FILE_SCHEMA,
    LINE_KEY_SCHEMA,
    ORDER_DELIMITER,
    ORDER_FILE_SCHEMA,
    STRING,
    TABLE_SCHEMAS,
    columns,
    concat_schemas,
)
from tallymill.sources.tables import TableSource, as_table, table_path
from tallymill.workspace import new_output_path

ORDER_RECORD_FORMAT = RecordFormat(ORDER_FILE_SCHEMA, ORDER_DELIMITER)

LOADED, QUARANTINED = "loaded", "quarantined"
VALIDATED_ORDERS_SCHEMA = concat_schemas(
    LINE_KEY_SCHEMA,
    ORDER_FILE_SCHEMA,
    columns(line=STRING, reason=STRING, outcome=STRING),
)


def infer_schema(
    spark: SparkSession, folder: str, delimiter: str = ",", archive: str | None = None
) -> DataFrame:
    """Infer column names and types from CSV files, and count the nulls in each column."""
    return UntypedFiles(spark, folder, delimiter, archive).profile()


def load_point_files(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Read labelled points from CSV files; unparseable values become null and no record is dropped."""
    return RecordFormat(LABELLED_POINT_FILE_SCHEMA).read(
        read_lines(spark, folder, archive)
    )


def validate_order_files(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Check each raw order file for header mismatches, wrong field counts and unparseable numbers."""
    return ORDER_RECORD_FORMAT.audit(read_lines(spark, folder, archive))


def validate_orders(lines: DataFrame) -> DataFrame:
    """Tag each raw order record with its validation ``outcome``. Quarantined records keep their raw ``line``."""
    parsed = ORDER_RECORD_FORMAT.read_checked(lines)
    is_invalid = F.isnotnull("reason")
    outcome_cols = {
        "line": F.when(is_invalid, F.col("line")),
        "outcome": F.when(is_invalid, QUARANTINED).otherwise(LOADED),
    }
    return parsed.withColumns(outcome_cols).select(*VALIDATED_ORDERS_SCHEMA.names)


def get_valid_orders(validated: DataFrame) -> DataFrame:
    """Return the valid records with their path, line number and 25 typed fields."""
    return validated.filter(F.col("outcome") == LOADED).select(
        *LINE_KEY_SCHEMA.names, *ORDER_FILE_SCHEMA.names
    )


def get_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid raw lines with their path, line number and rejection reason."""
    return validated.filter(F.col("outcome") == QUARANTINED).select(
        *LINE_KEY_SCHEMA.names, "line", "reason"
    )


def load_order_files(
    spark: SparkSession, folder: str, output: str, archive: str | None = None
) -> DataFrame:
    """Load raw order files into a typed table, quarantine malformed lines, and return the table.

    The table is ``output/outcome=loaded`` and the quarantine ``output/outcome=quarantined``. A single write
    produces both partitions, so each line is parsed once and lands in exactly one of them.
    """
    validated = validate_orders(read_lines(spark, folder, archive))
    return get_valid_orders(write_parquet(validated, output, partition_by=["outcome"]))


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined by a load into ``output``."""
    return get_quarantined_lines(
        spark.read.schema(VALIDATED_ORDERS_SCHEMA).parquet(output)
    )


def export_orders(spark: SparkSession, orders: TableSource, output: str) -> DataFrame:
    """Export order lines to CSV, partitioned by chunk, and read the exported files back.

    Fails if ``output`` already exists. There is no shuffle, so a large chunk is written by many tasks.
    """
    schema = TABLE_SCHEMAS["order_lines"]
    write_csv(
        as_table(spark, orders, schema).select(*schema.names),
        output,
        ORDER_DELIMITER,
        partition_by=["chunk"],
    )
    return read_order_files(spark, output)


def weather_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the archived weather files."""
    return infer_schema(spark, "weather/", archive=table_path(data_dir, "csv_lines"))


def points_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived point files."""
    return load_point_files(spark, "points/", archive=table_path(data_dir, "csv_lines"))


def order_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the validation errors in each archived order file."""
    return validate_order_files(
        spark, "orders/", archive=table_path(data_dir, "csv_lines")
    )


def order_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived order files and return the valid records."""
    return load_order_files(
        spark,
        "orders/",
        new_output_path(spark, "orders"),
        archive=table_path(data_dir, "csv_lines"),
    )


def order_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived order files and return the quarantined lines with their rejection reasons."""
    output = new_output_path(spark, "orders")
    load_order_files(
        spark, "orders/", output, archive=table_path(data_dir, "csv_lines")
    )
    return read_quarantine(spark, output)


def order_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all order lines to CSV and read them back."""
    return export_orders(
        spark,
        table_path(data_dir, "order_lines"),
        new_output_path(spark, "order-export"),
    )
