"""Readers for typed tables: the standard Parquet tables in a data directory, and well-formed CSV."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from tallymill import folders
from tallymill.sources.inbox import Inbox
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import STRING, TABLE_SCHEMAS

# Files have a header row, and quotes inside a field are escaped by doubling.
CSV_DIALECT = {"header": "true", "escape": '"'}

# Allow quoted fields to span lines. The second option defaults to NUL, which would strip NULs from quoted fields.
MULTILINE_CSV_OPTIONS = {"multiLine": "true", "charToEscapeQuoteEscaping": '"'}

# Marker file for CSV directories with line breaks in quoted fields. Without it, each line is read as one record,
# which keeps large files splittable.
MULTILINE_MARKER = "_MULTILINE"

# A job's table input: a DataFrame, a path to Parquet or CSV data, or in-memory tuples.
TableSource = DataFrame | str | Iterable[Sequence]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read CSV files with a header row.

    With an explicit ``schema``, fields are mapped by position regardless of the header, and unparseable
    values become null. Otherwise, Spark takes the column names from the header and infers the types.
    """
    reader = _build_csv_reader(spark, path, delimiter)
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.csv(path, schema)
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_cols: Sequence[str] = (),
) -> DataFrame:
    """Read the columns of ``schema`` from CSV files, matching header names case-insensitively.

    Missing ``optional_cols`` are omitted. Any other missing column raises :class:`ValueError`, and a file
    whose header differs from the others fails the job. Empty files produce no rows.
    """
    header = [name.lower() for name in _build_csv_reader(spark, path).csv(path).columns]
    selected_cols = [
        name for name in schema.names if name in header or name not in optional_cols
    ]
    if not header:
        return from_records(spark, [], schema).select(*selected_cols)
    if missing_cols := [name for name in selected_cols if name not in header]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_cols)}")
    read_schema = StructType(
        [
            schema[name] if name in selected_cols else StructField(name, STRING)
            for name in header
        ]
    )
    return (
        _build_csv_reader(spark, path)
        .csv(path, read_schema, enforceSchema=False)
        .select(*selected_cols)
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` (which may be a glob) or the first file under it ends in ``.parquet``."""
    current_path = folders.resolve_first_match(spark, path).rstrip("/")
    while not current_path.endswith(".parquet"):
        if not (child_names := folders.children(spark, current_path)):
            return False
        current_path = f"{current_path}/{child_names[0]}"
    return True


def is_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` refers to all or part of a CSV directory marked as having multiline fields."""
    return folders.has_marker_file(spark, path, MULTILINE_MARKER)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Read ``path`` as Parquet if :func:`is_parquet` is true, otherwise as CSV using :func:`read_csv`."""
    if is_parquet(spark, path):
        return spark.read.load(path, "parquet", schema)
    return read_csv(spark, path, schema, delimiter)


def as_table(
    spark: SparkSession, source: TableSource, schema: StructType | None = None
) -> DataFrame:
    """Return a DataFrame unchanged, load a path with :func:`read_table`, or convert tuples in ``schema`` order."""
    if isinstance(source, DataFrame):
        return source
    return (
        read_table(spark, source, schema)
        if isinstance(source, str)
        else from_records(spark, source, schema)
    )


def stream_table(
    spark: SparkSession, inbox: Inbox | str, schema: StructType
) -> DataFrame:
    """Stream the files arriving in ``inbox`` using ``schema``. CSV fields are mapped by position."""
    inbox = Inbox.of(inbox)
    reader = inbox.reader(spark).schema(schema)
    if inbox.parquet:
        return reader.parquet(inbox.path)
    return reader.options(
        **CSV_DIALECT, **(MULTILINE_CSV_OPTIONS if inbox.multiline else {})
    ).csv(inbox.path)


def _build_csv_reader(
    spark: SparkSession, path: str, delimiter: str = ","
) -> DataFrameReader:
    return spark.read.options(
        sep=delimiter,
        **CSV_DIALECT,
        **(MULTILINE_CSV_OPTIONS if is_multiline(spark, path) else {}),
    )
