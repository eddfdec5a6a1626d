"""Helpers for building small inputs and comparing results."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import Phase, settings
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.sources.schemas import ORDER_FILE_SCHEMA, TABLE_SCHEMAS
from tallymill.sources.tables import table_path

NAN, INF = math.nan, math.inf

ORDER_HEADER = ";".join(ORDER_FILE_SCHEMA.names).upper()

# Disable AQE partition coalescing, which would collapse small inputs into a single partition.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Each generated example runs a Spark job, so use a few examples with many values each and skip shrinking.
batched_hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)


class CapturedReports:
    """Captured job reports, available as a list (``messages``) or a newline-joined string (``text``)."""

    def __init__(self):
        self.messages = []

    @property
    def text(self):
        return "\n".join(self.messages)


def write_tables(data_dir, **rows):
    """Write all standard tables to ``data_dir`` as Parquet; tables omitted from ``rows`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a standard table as a list of tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def write_file(path, *lines):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def numbered(path, *lines):
    """Build the ``(path, line_number, line)`` rows for one file in a line archive, numbered from 1."""
    return [(path, line_number, line) for line_number, line in enumerate(lines, 1)]


def order_row(orderdate, quantity, price, chunk=0, **overrides):
    """Build an ``order_lines`` row, leaving unspecified columns null."""
    values = {
        "orderdate": orderdate,
        "quantityordered": quantity,
        "priceeach": price,
        "chunk": chunk,
        **overrides,
    }
    return tuple(values.get(name) for name in TABLE_SCHEMAS["order_lines"].names)


def order_line(orderdate, quantity, price, **overrides):
    """Build an order CSV line, leaving unspecified fields empty."""
    fields = order_row(orderdate, quantity, price, **overrides)[
        : len(ORDER_FILE_SCHEMA)
    ]
    return ";".join("" if value is None else str(value) for value in fields)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Doubles may differ by ``tolerance``, and NaN equals NaN."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _values_match(left, right, tolerance), f"{left} != {right}"
    assert len(actual) == len(expected)


def _row_sort_key(row):
    """Return a sort key that compares non-float values first, so floating-point error can't reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [isinstance(value, float) for value in row], floats


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
