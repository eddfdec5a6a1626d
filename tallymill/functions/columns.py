"""Helpers that keep query plans small."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it isn't inlined into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression at each reference,
    which multiplies the cost of parsing. Filters on a generator's output aren't pushed down.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single literal of ``data_type`` from nested lists and dicts, regardless of their size."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
