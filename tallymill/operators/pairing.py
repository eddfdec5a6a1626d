"""Order-insensitive pairing of sets of tuples by sorting each set and aligning on position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.broadcasting import broadcast_if_small
from tallymill.operators.ranking import number_rows

# Cases with more tuples than this use a distributed sort instead of a single task.
MAX_TUPLES_PER_TASK = 100_000


def pair_sides(
    tuples_df: DataFrame,
    sides: Sequence[str],
    value_cols: Sequence[str],
    max_per_task: int = MAX_TUPLES_PER_TASK,
) -> DataFrame:
    """Return one row per ``case_id`` and ``position``, with a struct of ``value_cols`` for each of ``sides``.

    ``tuples_df`` must contain ``case_id``, ``side`` and the columns in ``value_cols``. Within a case, each side is
    sorted by ``value_cols``. Duplicates are preserved, and shorter sides are padded with nulls.
    """
    case_counts_df = tuples_df.groupBy("case_id").count()
    large_case_ids_df = case_counts_df.filter(F.col("count") > max_per_task).select(
        "case_id"
    )
    if large_case_ids_df.isEmpty():
        return _pivot_sides(
            _number_small_cases(tuples_df, value_cols), sides, value_cols
        )

    large_case_ids_df = broadcast_if_small(large_case_ids_df)
    small_df = _number_small_cases(
        tuples_df.join(large_case_ids_df, "case_id", "left_anti"), value_cols
    )
    large_df = _number_large_cases(
        tuples_df.join(large_case_ids_df, "case_id", "left_semi"), value_cols
    )
    return _pivot_sides(small_df, sides, value_cols).unionByName(
        _pivot_sides(large_df, sides, value_cols)
    )


def _number_small_cases(tuples_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Number rows per case and side. Repartitioning by case lets the window and later aggregations share a shuffle."""
    window = Window.partitionBy("case_id", "side").orderBy(*value_cols)
    return tuples_df.repartition("case_id").withColumn(
        "position", F.row_number().over(window).cast("long")
    )


def _number_large_cases(tuples_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Number rows per case and side, breaking ties by source partition ID so duplicates can span sort ranges."""
    tagged_df = tuples_df.withColumn("origin", F.spark_partition_id())
    return number_rows(tagged_df, [*value_cols, "origin"], by=["case_id", "side"])


def _pivot_sides(
    numbered_df: DataFrame, sides: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    side_structs = []
    for side in sides:
        matches_side = F.col("side") == side
        fields = [
            F.max(F.when(matches_side, F.col(name))).alias(name) for name in value_cols
        ]
        side_structs.append(
            F.when(F.bool_or(matches_side), F.struct(*fields)).alias(side)
        )
    return numbered_df.groupBy("case_id", "position").agg(*side_structs)
