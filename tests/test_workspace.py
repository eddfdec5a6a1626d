"""Tests for scratch data location and cleanup."""

from pathlib import Path

import pytest

from tallymill.session import temporary_settings
from tallymill.workspace import (
    cached,
    materialize,
    create_scratch_folder,
    scratch_scope,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_dirs(spark):
    outer_dir = Path(create_scratch_folder(spark, "outer"))

    with scratch_scope():
        inner_dir = Path(create_scratch_folder(spark, "inner"))
        assert inner_dir.exists()

    assert outer_dir.exists() and not inner_dir.exists()


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "test")


def test_dataframe_stays_cached_until_outermost_context_exits(spark):
    df = spark.range(7)

    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory

    assert not df.storageLevel.useMemory


def test_temporary_settings_restores_config_after_exception(spark):
    with pytest.raises(ZeroDivisionError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "new": "1"}
    ):
        raise ZeroDivisionError

    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("new", None),
    ) == ("8", None)
