"""Sampling and fold assignment of labelled training data for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tables import select_texts
from tallymill.workspace import materialize


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_order() -> list[Column]:
    """Return deterministic sort keys that are independent of document content and input row order."""
    return [F.xxhash64("doc_id"), F.col("doc_id")]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``limit`` documents where ``labels[label_col]`` is 0 or 1.

    Other label values, null ids and labels with no matching document are ignored. Conflicting labels resolve to 1,
    and an id with multiple texts uses the first in code point order. Examples are deduplicated by text and label,
    keeping the smallest id, because duplicates add no information and would displace other texts from the sample.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = select_texts(docs)
    content_hashes = texts.groupBy("doc_id").agg(
        F.min(F.xxhash64("text")).alias("content")
    )
    deduplicated = (
        doc_labels.join(content_hashes, "doc_id")
        .groupBy("content", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    doc_labels = materialize(deduplicated.select("doc_id", "label"), "labels")
    # Prefilter to the lowest hashes so the final top-k task's input stays small regardless of the partition count.
    fraction = (2 * limit + 100) / max(doc_labels.count(), 1)
    sampled_labels = (
        doc_labels.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
        .orderBy(*sample_order())
        .limit(limit)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
