"""Parquet and CSV writers whose output round-trips. Writes fail if the output directory already exists.

Partitioned writes do not shuffle: each task writes the partitions it has rows for, so
a skewed partition does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymill import folders
from tallymill.session import CODEGEN_SETTINGS, temporary_settings
from tallymill.sources.tables import CSV_DIALECT, MULTILINE_MARKER

# CSV files with quoted line breaks are not splittable across tasks, so cap the records per file.
MAX_RECORDS_PER_FILE = 500_000

# A task sorts its rows by partition only if it needs more open files than this. Each Parquet writer
# buffers a whole row group, so only a few fit in memory.
_MAX_OPEN_FILES = {"parquet": 6, "csv": 64}

_LOSSLESS_CSV_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(
    df: DataFrame, output_path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a Parquet table and return that table."""
    write_files(df, output_path, "parquet", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(output_path)


def write_csv(
    df: DataFrame,
    output_path: str,
    delimiter: str = ",",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as UTF-8 CSV files, each with a header.

    Strings are preserved exactly, except that an empty string is indistinguishable from null. Spark ML vector
    columns have no CSV representation and are dropped. If any string contains a line break, a marker file
    is written to tell this package's readers that the data is multiline.
    """
    csv_df = df.drop(
        *(field.name for field in df.schema if isinstance(field.dataType, VectorUDT))
    )
    row_text = F.concat_ws(
        "",
        *(
            F.col(f"`{name}`")
            for name, data_type in csv_df.dtypes
            if data_type == "string"
        ),
    )
    observation = Observation()
    observed_df = csv_df.observe(
        observation,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
            "line_breaks"
        ),
    )
    options = {
        "sep": delimiter,
        "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
        **_LOSSLESS_CSV_OPTIONS,
    }
    write_files(observed_df, output_path, "csv", partition_by, **options)
    if observation.get.get("line_breaks"):
        folders.write_bytes(df.sparkSession, f"{output_path}/{MULTILINE_MARKER}", b"")


def write_files(
    df: DataFrame,
    output_path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``df`` as ``parquet`` or ``csv`` files, partitioned by the ``partition_by`` columns."""
    spark = df.sparkSession
    folders.require_path_absent(spark, output_path)
    settings = {
        **CODEGEN_SETTINGS,
        "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES[file_format]),
    }
    with temporary_settings(spark, settings):
        df.write.save(
            output_path, file_format, "errorifexists", list(partition_by), **options
        )
