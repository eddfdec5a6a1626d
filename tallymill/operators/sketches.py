"""Approximate aggregations using Spark's mergeable sketches, whose size is bounded regardless of input size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.session import get_shuffle_partitions

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
_REGISTER_BITS = 14

_TASKS_PER_CORE = 4


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` so its partition count scales with cluster size rather than table size.

    Each task builds one sketch per group, and a single task merges each group's sketches. With few groups,
    merging sketches from a million input splits would be the bottleneck. Coalescing does not shuffle.
    """
    spark = df.sparkSession
    return df.coalesce(
        _TASKS_PER_CORE
        * max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for :func:`sketch_estimate` or ``hll_union_agg``."""
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def sketch_estimate(sketch: Column | str) -> Column:
    """Estimate the cardinality of a :func:`distinct_sketch`, independent of row order and partitioning."""
    # Union the sketch with itself because an unmerged sketch uses an estimator that depends on insertion order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimated_distinct(column: Column | str) -> Column:
    """Return an aggregate expression for the approximate count of distinct non-null values."""
    return sketch_estimate(distinct_sketch(column))


def frequent_items(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return ``(item, estimated_count, total)`` for values that make up at least ``min_share`` of ``column``.

    Scans the input once and shuffles only sketches. Regardless of row order, counts are never
    underestimated and are overestimated by less than half of ``min_share * total``. There are therefore
    no false negatives, and no value below half of ``min_share`` is reported.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    # A sketch that tracks m items has a maximum error of 2.625 * total / m.
    max_items_tracked = math.ceil(6 / min_share)
    num_candidates = math.ceil(2 / min_share)
    items = limit_partitions(
        df.select(F.col(column).alias("item")).filter(F.isnotnull("item"))
    )
    top_items = items.selectExpr(
        f"approx_top_k(item, {num_candidates}, {max_items_tracked}) AS candidates",
        "count(*) AS total",
    )
    estimates = top_items.select(
        F.inline("candidates").alias("item", "estimated_count"), "total"
    )
    return estimates.filter(F.col("estimated_count") / F.col("total") >= min_share)
