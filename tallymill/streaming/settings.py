"""Spark settings tuned to a streaming job's state size and checkpoint location."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallymill import folders
from tallymill.session import get_shuffle_partitions

# Keep unbounded state in RocksDB rather than on the heap, and use changelog checkpointing.
# Tracking the row count for progress reports would double the state store lookups.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per file rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_CORES_PER_SMALL_STATE_PARTITION = 8


def get_small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for low-cardinality state keys, such as dates. Each state partition writes a file per batch."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism // _CORES_PER_SMALL_STATE_PARTITION, 2
    )
    return {
        "spark.sql.shuffle.partitions": str(
            min(num_partitions, get_shuffle_partitions(spark))
        )
    }


def get_checkpoint_settings(
    spark: SparkSession, checkpoint_path: str
) -> dict[str, str]:
    """Return settings for the file system of ``checkpoint_path``. HDFS and object stores need none."""
    return (
        _MOUNTED_CHECKPOINT_SETTINGS
        if folders.is_local_path(spark, checkpoint_path)
        else {}
    )
