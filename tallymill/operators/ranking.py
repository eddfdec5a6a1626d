"""Top-k queries and consecutive row numbering. Callers must end ``order`` with a tie-breaker column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.broadcasting import broadcast_if_small
from tallymill.workspace import materialize

Order = Sequence[Column | str]


def top_rows(frame: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with a 1-based ``position`` as the first column.

    Each task keeps only its local top rows, so the window processes at most ``count`` rows.
    """
    top_df = frame.orderBy(*order).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_rows_per_group(
    frame: DataFrame, by: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with ``position`` after the grouping columns.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count`` rows
    per group, regardless of group size.
    """
    position = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).alias("position")
    )
    other_cols = [name for name in frame.columns if name not in by]
    return frame.select(*by, position, *other_cols).filter(F.col("position") <= count)


def top_rows_by_score(
    frame: DataFrame, by: Sequence[str], score_col: str, tiebreak: Order, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group by descending ``score_col``, which must be non-null.

    A variant of :func:`top_rows_per_group` for large groups that uses two scans instead of a full sort.
    The first scan hashes each group into ``count`` buckets and finds the maximum score per bucket. At least
    ``count`` rows reach the lowest of those maxima, so the second scan can drop every row below that threshold.
    """
    # A struct join key is null-safe, so groups with null keys still match.
    keyed_df = frame.withColumn("_group", F.struct(*by))
    bucket_maxima = frame.groupBy(*by, F.pmod(F.hash(score_col), F.lit(count))).agg(
        F.max(score_col).alias("best")
    )
    threshold = F.when(F.count("*") == count, F.min("best")).alias("_bar")
    thresholds = broadcast_if_small(
        bucket_maxima.groupBy(F.struct(*by).alias("_group")).agg(threshold)
    )
    candidates = keyed_df.join(thresholds, "_group").filter(
        F.isnull("_bar") | (F.col(score_col) >= F.col("_bar"))
    )
    return top_rows_per_group(
        candidates.select(*frame.columns), by, [F.desc(score_col), *tiebreak], count
    )


def number_rows(frame: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order`` within each group, for groups of any size.

    A window would sort an entire group in one task. Instead, rows are range-partitioned, then sorted
    and numbered in parallel, and each partition's numbers are offset by the group's row count in
    earlier partitions. The partitions are materialized because their boundaries are sampled and
    would change on recomputation.
    """
    sort_keys = [*by, *order]
    sorted_df = frame.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_exprs = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    # A struct join key is null-safe, so groups with null keys still match.
    keyed_df = materialize(sorted_df.withColumns(id_exprs), "ranking").withColumn(
        "_span", F.struct("_slice", *by)
    )

    partition_stats = keyed_df.groupBy("_span").agg(
        F.max("_row").alias("last_row"), F.count("*").alias("size")
    )
    cumulative_window = Window.partitionBy(
        *(F.col("_span")[name] for name in by)
    ).orderBy("_span._slice")
    offsets = partition_stats.select(
        "_span",
        (F.sum("size").over(cumulative_window) - F.col("last_row")).alias("_shift"),
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return keyed_df.join(broadcast_if_small(offsets), "_span").select(
        *frame.columns, position
    )
