"""Deterministic train/test splits and fold assignment.

``DataFrame.randomSplit`` depends on partitioning, so a rerun or task retry can move a row to the
other set. These functions assign each row based only on its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

_HASH_BUCKETS = 2**32


def random_split(
    df: DataFrame, key: str, train_share: float = 0.7, seed: int = 1
) -> DataFrame:
    """Add a ``split`` column from a hash of ``key``: ``train`` with probability ``train_share``, else ``test``."""
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must lie between 0 and 1")
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_BUCKETS))
    return _with_split(df, bucket < train_share * _HASH_BUCKETS)


def systematic_split(df: DataFrame, key: str, train_tenths: int = 7) -> DataFrame:
    """Add a ``split`` column: ``train`` if the integer ``key`` modulo 10 is below ``train_tenths``, else ``test``."""
    return _with_split(df, assign_fold(key, 10) < train_tenths)


def assign_fold(key: str, num_folds: int) -> Column:
    """Return the 0-based fold index for the integer column ``key``."""
    return F.pmod(key, F.lit(num_folds))


def _with_split(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))
