"""Split integer ranges of any length into evenly sized chunks for parallel processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.session import get_shuffle_partitions

# Long ranges are split in two passes so that no row holds more than a few thousand split points.
_CHUNKS_PER_SEGMENT = 4096


def split_ranges(
    ranges_df: DataFrame, start_col: str, end_col: str, size: int
) -> DataFrame:
    """Return one row per chunk of at most ``size`` integers, with inclusive bounds ``low`` and ``high``.

    Chunks are aligned to multiples of ``size``, so overlapping ranges share their interior chunks. Ranges
    with null or reversed bounds are dropped. All columns of ``ranges_df`` are preserved.
    """
    bounds = {"low": F.col(start_col).cast("long"), "high": F.col(end_col).cast("long")}
    chunks_df = ranges_df.filter(F.col(start_col) <= F.col(end_col)).withColumns(bounds)
    for step in (size * _CHUNKS_PER_SEGMENT, size):
        starts = F.sequence(
            F.col("low") - F.pmod("low", F.lit(step)), "high", F.lit(step).cast("long")
        )
        bounds = {
            "low": F.greatest("low", "start"),
            "high": F.least("high", F.col("start") + (step - 1)),
        }
        chunks_df = (
            chunks_df.withColumn("start", F.explode(starts))
            .withColumns(bounds)
            .drop("start")
        )
    return chunks_df


def repartition_chunks(chunks_df: DataFrame) -> DataFrame:
    """Distribute chunks evenly across partitions.

    The partition count is explicit because chunk rows are small but expensive to process, and adaptive
    query execution would otherwise coalesce them into a few tasks.
    """
    return chunks_df.repartition(
        get_shuffle_partitions(chunks_df.sparkSession), *chunks_df.columns
    )


def expand_ranges(
    ranges_df: DataFrame, start_col: str, end_col: str, output_col: str = "n"
) -> DataFrame:
    """Explode each inclusive range into one row per integer, stored in ``output_col``."""
    chunks_df = repartition_chunks(
        split_ranges(ranges_df, start_col, end_col, size=65_536)
    )
    return chunks_df.select(
        *ranges_df.columns, F.explode(F.sequence("low", "high")).alias(output_col)
    )
