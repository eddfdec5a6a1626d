"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Spark ignores files and directories whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise :class:`FileExistsError` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and won't be overwritten")


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system (``file:``), which includes NFS mounts."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and authority Spark resolves it to, for libraries with different defaults."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Intended for small files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, as fetching thousands of them one by one over Py4J would take seconds.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _to_scala_seq(spark, paths).mkString("\n")
    names = (child.rsplit("/", 1)[-1] for child in listing.splitlines())
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def sorted_input_files(df: DataFrame) -> Iterator[str]:
    """Iterate over the input files of ``df`` in sorted order, fetching each path lazily from the JVM's listing."""
    spark = df.sparkSession
    files = _to_scala_seq(spark, df._jdf.inputFiles())
    listing = _get_java_class(
        spark, "scala.jdk.javaapi.CollectionConverters"
    ).asJavaCollection(files)
    return iter(_get_java_class(spark, "java.util.TreeSet")(listing))


def resolve_first_match(spark: SparkSession, pattern: str) -> str:
    """Return the first non-hidden path matching a glob, or ``pattern`` itself if it has no wildcards or no match."""
    if not any(wildcard in pattern for wildcard in "*?[{"):
        return pattern
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = (status.getPath() for status in fs.globStatus(hadoop_path) or ())
    return next(
        (
            path.toString()
            for path in paths
            if not path.getName().startswith(_HIDDEN_PREFIXES)
        ),
        pattern,
    )


def has_marker_file(spark: SparkSession, pattern: str, mark: str) -> bool:
    """Return whether any table matched by ``pattern`` has the marker file ``mark`` in its root directory.

    The pattern may match table roots, partition directories or data files.
    """
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    glob_path, first_match = map(
        fs.makeQualified,
        (
            glob_path,
            _resolve_hadoop_path(spark, resolve_first_match(spark, pattern))[1],
        ),
    )
    if fs.isFile(first_match):
        glob_path = glob_path.getParent()
        first_match = first_match.getParent()
    while not fs.globStatus(glob_path.suffix(f"/{mark}")):
        if "=" not in first_match.getName():
            return False
        glob_path = glob_path.getParent()
        first_match = first_match.getParent()
    return True


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to ``target``, which must not exist. The rename is atomic on HDFS-like file systems."""
    require_path_absent(spark, target)
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class TemporaryFolder:
    """A uniquely named directory, created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        require_path_absent(spark, self.path)
        create(spark, self.path)
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory immediately rather than on exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_scala_seq(spark: SparkSession, java_array):
    return _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(java_array)


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
