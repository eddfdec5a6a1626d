"""Floating-point checks, sums and rounding whose results don't depend on row order."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import as_column

# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null if it is null. Supports Parquet filter pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def all_finite(values: Iterable[Column | str]) -> Column:
    """Return whether all ``values`` are finite."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null, which aggregates ignore."""
    return F.when(is_finite(value), as_column(value))


def stable_sum(value: Column | str) -> Column:
    """Return a numerically stable aggregate sum of doubles, accurate to the cent over billions of rows.

    Integer parts are summed exactly (up to 2**53), so only the small fractional parts can lose precision.
    Unlike a decimal sum, it can't overflow and uses only primitive arithmetic.
    """
    value = as_column(value)
    integer_part = F.rint(value)
    return F.sum(integer_part) + F.sum(value - integer_part)


def to_cents(amount: Column | str) -> Column:
    """Convert ``amount`` to whole cents, so that floating-point error can't break ties."""
    return F.round(as_column(amount) * 100)


def round_half_ceiling(value: Column | str, places: int) -> Column:
    """Round ``value`` to ``places`` decimals, with ties towards +infinity. Non-finite values become null."""
    factor = 10.0**places
    shifted = finite_or_null(value) * factor + 0.5
    return (
        F.when(F.abs(shifted) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(shifted)).otherwise(
            shifted
        )
        / factor
    )


def is_close(actual: Column, expected: Column, tolerance: float) -> Column:
    """Return whether the values differ by less than ``tolerance``, relative to ``actual``.

    The tolerance is absolute when ``actual`` is zero. Two nulls are close; any other comparison involving
    null, NaN or infinity is false. The result is never null.
    """
    scale = F.when(actual == 0, 1.0).otherwise(F.abs(actual))
    return F.coalesce(
        F.abs(expected - actual) / scale < tolerance,
        actual.isNull() & expected.isNull(),
    )
