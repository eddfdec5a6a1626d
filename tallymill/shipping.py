"""Make this package importable on any session's Python workers, whether or not it is installed there."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallymill import folders
from tallymill.workspace import create_app_scratch_folder

_ARCHIVE_NAME = "tallymill-modules.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application."""
    if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parent
    if not package_dir.is_dir():
        return  # The package was imported from an archive already distributed with --py-files.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_path = f"{create_app_scratch_folder(spark, 'modules').path}/{_ARCHIVE_NAME}"
    folders.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(folders.to_qualified_uri(spark, archive_path))
