"""Read text files as one row per line, from a file system or a line archive.

A *line archive* is a Parquet table ``(path, line_no, line)`` that stores the contents of many files,
which avoids the small files problem. Jobs take a file pattern and an optional archive to resolve it
against; downstream code is independent of the source.

A pattern is a file, a directory (read recursively), or a glob in which ``*`` and ``?`` match within
a path segment; ``folder/*`` matches the entire directory.

Spark reads large files as parallel blocks, and no reader here collects a whole file into a single task.
"""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tallymill import folders
from tallymill.functions.text import split_lines
from tallymill.operators.broadcasting import broadcast_if_small
from tallymill.operators.ranking import top_rows
from tallymill.sources.inbox import Inbox
from tallymill.sources.schemas import LINES_SCHEMA
from tallymill.workspace import materialize

_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}

# Lines never contain a carriage return, so this delimiter makes Spark's CSV reader return each line as one field.
_WHOLE_LINE_CSV_OPTIONS = {"sep": "\r", "quote": ""}


def read_lines(
    spark: SparkSession, pattern: str, archive: str | None = None
) -> DataFrame:
    """Read ``path`` and ``line`` for the files matching ``pattern``, from ``archive`` if given.

    A third column (``line_no`` or ``block``) lets the functions below locate each line within its file.
    """
    if archive:
        return (
            spark.read.schema(LINES_SCHEMA)
            .parquet(archive)
            .filter(_matches_glob(F.col("path"), pattern))
        )
    return _with_file_metadata(_build_reader(spark, pattern).text(pattern))


def read_record_lines(
    spark: SparkSession, pattern: str, archive: str | None = None
) -> DataFrame:
    """Read the raw ``line`` of every record, skipping headers and blank lines.

    Files outside an archive need no line numbering because Spark's CSV reader drops their headers. Note that
    it skips leading blank lines to find the header and also treats tab-only lines as blank.
    """
    if archive:
        return read_lines(spark, pattern, archive).filter(is_record()).select("line")
    return _build_reader(spark, pattern).csv(
        pattern, "line string", header=True, **_WHOLE_LINE_CSV_OPTIONS
    )


def stream_lines(spark: SparkSession, inbox: Inbox | str) -> DataFrame:
    """Streaming version of :func:`read_lines` for text files or line archives arriving in ``inbox``."""
    inbox = Inbox.of(inbox)
    reader = inbox.reader(spark)
    return (
        reader.schema(LINES_SCHEMA).parquet(inbox.path)
        if inbox.parquet
        else _with_file_metadata(reader.text(inbox.path))
    )


def stream_record_lines(spark: SparkSession, inbox: Inbox | str) -> DataFrame:
    """Streaming version of :func:`read_record_lines` for delimited files or line archives arriving in ``inbox``."""
    inbox = Inbox.of(inbox)
    if inbox.parquet:
        return stream_lines(spark, inbox).filter(is_record()).select("line")
    return inbox.reader(spark).csv(
        inbox.path, "line string", header=True, **_WHOLE_LINE_CSV_OPTIONS
    )


def is_record() -> Column:
    """Return a predicate matching non-blank lines after the header. Requires ``line_no``."""
    return (F.col("line_no") > 1) & (F.trim("line") != "")


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``(path, line_no, line)`` for complete files in read order. Archived lines are already numbered.

    Otherwise, rows are numbered locally within each block, then offset by the line counts of preceding
    blocks. The lines are materialized in between because a second scan might use different block boundaries.
    """
    if _has_line_numbers(lines_df):
        return lines_df
    lines_df = materialize(_with_read_order(lines_df), "lines")
    blocks_df = lines_df.groupBy("path", "block").agg(
        F.max("row").alias("last_row"), F.count("*").alias("size")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("path").orderBy("block"))
    offsets_df = blocks_df.select(
        "path", "block", (last_line_no - F.col("last_row")).alias("shift")
    )
    line_no = (F.col("row") + F.col("shift")).cast("int")
    return lines_df.join(broadcast_if_small(offsets_df), ["path", "block"]).select(
        "path", line_no.alias("line_no"), "line"
    )


def get_first_lines(lines_df: DataFrame, count: int = 10) -> DataFrame:
    """Return ``(position, path, line_no, line)`` for the first ``count`` lines across complete files, in path order."""
    if _has_line_numbers(lines_df):
        head_df = top_rows(lines_df, ["path", "line_no"], count)
    else:
        head_df = top_rows(_with_read_order(lines_df), ["path", "block", "row"], count)
        head_df = head_df.withColumn(
            "line_no",
            F.row_number().over(Window.partitionBy("path").orderBy("position")),
        )
    return head_df.select("position", *LINES_SCHEMA.names)


def peek(lines_df: DataFrame, count: int) -> list[str]:
    """Return up to ``count`` leading lines of the first non-empty file in path order. No other file is read."""
    if _has_line_numbers(lines_df):
        paths = (
            lines_df.filter(F.col("line_no") == 1)
            .select("path")
            .orderBy("path")
            .take(1)
        )
        head_df = lines_df.filter(F.col("line_no").between(1, count)).orderBy("line_no")
        file_filters = (F.col("path") == path for (path,) in paths)
    else:
        head_df = lines_df.filter(F.col("block") == 0)
        file_filters = (
            F.col("path").endswith(urlsplit(uri).path)
            for uri in folders.sorted_input_files(lines_df)
        )
    for file_filter in file_filters:
        if rows := head_df.filter(file_filter).select("line").take(count):
            return [line for (line,) in rows]
    return []


def split_texts_into_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """Explode the file contents in column ``text`` into ``(key, line_no, line)`` rows."""
    lines_df = df.select(
        key, F.posexplode(split_lines(F.col(text))).alias("index", "line")
    )
    return lines_df.select(key, (F.col("index") + 1).alias("line_no"), "line")


def _build_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    reader = spark.read.option("recursiveFileLookup", True)
    basename = pattern.rsplit("/", 1)[-1]
    return (
        reader
        if _get_literal_prefix(basename) == basename
        else reader.option("pathGlobFilter", basename)
    )


def _has_line_numbers(lines_df: DataFrame) -> bool:
    return "line_no" in lines_df.columns


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _with_read_order(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("row", F.monotonically_increasing_id())


def _get_literal_prefix(pattern: str) -> str:
    return re.split(r"[*?]", pattern, maxsplit=1)[0]


def _matches_glob(path: Column, pattern: str) -> Column:
    """Test whether ``path`` matches ``pattern``. The literal prefix is pushed down to the Parquet scan."""
    pattern = re.sub(r"/\*\Z", "/", pattern)
    prefix = _get_literal_prefix(pattern)
    is_directory = pattern.endswith("/")
    if prefix == pattern:
        return (
            path.startswith(pattern)
            if is_directory
            else (path == pattern) | path.startswith(pattern + "/")
        )
    regex = "".join(_WILDCARDS.get(char) or re.escape(char) for char in pattern)
    return path.startswith(prefix) & path.rlike(
        rf"\A{regex}" if is_directory else rf"\A{regex}\z"
    )
