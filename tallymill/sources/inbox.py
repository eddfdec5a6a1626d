"""Watched input directories, the source for every streaming job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores files modified more than a week before the newest one it has seen, which
# would silently drop old files that arrive late.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A directory watched recursively for new files. Each is read once, so it must be complete when it appears.

    Files are CSV or plain text by default; with ``parquet`` they are typed tables or line archives.
    ``files_per_batch`` limits the number of files per micro-batch, processing the oldest first.
    ``multiline`` allows quoted fields to span lines. It requires well-formed CSV and makes files non-splittable.
    """

    path: str
    parquet: bool = False
    files_per_batch: int | None = None
    multiline: bool = False

    @classmethod
    def of(cls, inbox: Inbox | str) -> Inbox:
        """Convert a path to an ``Inbox``, or return an existing ``Inbox`` unchanged."""
        return cls(inbox) if isinstance(inbox, str) else inbox

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Create a stream reader. The caller must set the format and schema."""
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )
