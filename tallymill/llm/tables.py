"""Corpus table schemas and the column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

KEY_TYPE = "struct<doc_id: long, version: long>"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaned by :func:`sanitize_text`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Build the join key that matches results to their source rows: a struct of ``doc_id`` and a text hash.

    The key distinguishes different texts with a duplicate or null id, and distributes copies of the same text
    across tasks. Struct equality is null-safe for fields, so a null id joins like any other.
    """
    return F.struct("doc_id", F.xxhash64(sanitize_text())).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select :func:`row_key` as ``key``, and ``text`` cleaned by :func:`sanitize_text`."""
    return docs.select(row_key().alias("key"), sanitize_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select :func:`row_key` as ``key``, and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))
