"""Broadcast helpers that bound the broadcast size with a row count check or a fixed-size bitmap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000

# Maximum number of rows in a key bitmap; each row holds one 64-bit word.
BITMAP_WORDS = 1 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame and mark it for broadcast if it has at most ``max_rows`` rows.

    A larger DataFrame is returned unchanged, for a shuffle join. The planner can't estimate the size of
    an aggregate, and adaptive query execution only learns it after shuffling the other side too.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys_df`` and definite non-matches.

    The join keys are broadcast as a bitmap of their hashes. False positives grow with the key count, up to all rows.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "_word", "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).select(df.columns), joined_df.filter(
        ~may_match
    ).select(df.columns)
