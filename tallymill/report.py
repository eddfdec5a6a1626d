"""What jobs tell their operator on the way: schemas, previews and side tables.

Reports go to standard error, unless the caller takes them over or turns them off with :func:`sent_to`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymill.sinks.files import write_parquet
from tallymill.workspace import new_output_path

ReportHandler = Callable[[str], object]


def to_standard_error(message: str) -> None:
    """The receiver of reports unless another is chosen."""
    print(message, file=sys.stderr)


# Shared by all threads, as streams report from their own.
_handlers: list[ReportHandler | None] = [to_standard_error]


@contextmanager
def sent_to(receiver: ReportHandler | None) -> Iterator[None]:
    """Hand the reports of a ``with`` block to ``receiver``. With None, they and the jobs behind them are skipped."""
    _handlers.append(receiver)
    try:
        yield
    finally:
        _handlers.pop()


def text(title: str, body: str) -> None:
    """Report some lines of text."""
    if receiver := _handlers[-1]:
        receiver(f"{title}\n{body.rstrip()}\n")


def schema(title: str, frame: DataFrame) -> None:
    """Report the names and types of the columns of ``frame``."""
    text(title, frame.schema.treeString())


def preview(title: str, frame: DataFrame, rows: int = 20) -> None:
    """Report the first ``rows`` rows of ``frame``, aligned under their column names."""
    if not _handlers[-1]:
        return
    head = frame.take(rows + 1)
    cells = [frame.columns] + [
        ["null" if value is None else str(value) for value in row]
        for row in head[:rows]
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = "\n".join("  ".join(map(str.ljust, row, widths)).rstrip() for row in cells)
    text(f"{title} (first {rows} rows)" if len(head) > rows else title, lines)


def table(title: str, frame: DataFrame, order: str, output: str | None = None) -> None:
    """Write all of a side result, sorted by the column ``order``, and report its size, its place and its start.

    The Parquet files in order of name hold the rows in order. Without ``output`` they go to a scratch folder.
    """
    if output or _handlers[-1]:
        output = output or new_output_path(frame.sparkSession, "report")
        written = Observation()
        stored = write_parquet(
            frame.orderBy(order).observe(written, F.count("*").alias("rows")), output
        )
        preview(
            f"{title}: {written.get.get('rows', 0)} rows in {output}",
            stored.orderBy(order),
        )
