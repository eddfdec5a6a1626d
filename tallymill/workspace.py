"""Storage for intermediate results that tolerates executor loss.

Scratch tables are written to the shared folder set by ``spark.checkpoint.dir``. The setting is optional
only in local mode, which falls back to the system temporary folder.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.folders import TemporaryFolder
from tallymill.sinks.files import write_parquet

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_app_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty scratch folder that is deleted when the application exits."""
    return TemporaryFolder(spark, _get_shared_root(spark), f"tallymill-{purpose}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder, deleted when the application or the enclosing :func:`scratch_scope` exits."""
    folder = create_app_scratch_folder(spark, purpose)
    if scope := _scope.get():
        scope.callback(folder.discard)
    return folder.path


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a scratch path that doesn't exist yet, for writers that fail on an existing path."""
    return f"{create_scratch_folder(spark, purpose)}/output"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block on exit. Required in long-running applications.

    DataFrames built in the block may read those folders, so write or collect them before it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage and freezes values that depend on the partitioning.
    """
    return write_parquet(frame, new_output_path(frame.sparkSession, purpose))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Like :func:`materialize` for the result of ``build_df``, then delete the scratch tables ``build_df`` created."""
    output_path = new_output_path(spark, purpose)
    with scratch_scope():
        return write_parquet(build_df(), output_path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage.

    A DataFrame that the caller has already cached is not unpersisted on exit.
    """
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
