"""Strict parsing of delimited lines and their field values.

Spark's casts and CSV reader are lenient: they accept ``" 7"``, ``"1.5d"`` and ``"NaN"`` as numbers, and
don't expose a line's field count. Here any value not in its type's standard format parses as null.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# Supported field types, ordered from narrowest to widest.
FIELD_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_TYPE_RANKS = {name: rank for rank, name in enumerate(FIELD_TYPES)}

# Accepted format for each type.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "date": _DATE_PATTERN,
    "boolean": _BOOLEAN_PATTERN,
}

# Common formats that are always valid for their type, so they can be checked without a cast.
_FAST_PATH_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,99}+(?:\.[0-9]++)?+",
    "date": "[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
    "boolean": "(?i:true|false)",
}

# Characters that can appear in numbers and dates.
_NUMERIC_CHARS_PATTERN = r"\A[-+.0-9eE]++\z"

# month/day/year hour:minute
_ORDER_TIME_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) (?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"
)

# The content of a quoted field, up to its closing quote if there is one.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'

# In a marked line, matches the leading LF, a CR plus the unquoted text after it, or an escaped quote.
# The replacement keeps only the capture groups.
_MARKER_OR_ESCAPED_QUOTE_PATTERN = r'\A\n|\r([^\n]*+)|(")"'


def split_fields(line: Column, delimiter: str, width: int | None = None) -> Column:
    """Split a delimited line into an array of string fields.

    A double-quoted field may contain the delimiter, and ``""`` inside it is an escaped quote. An unclosed
    quote extends to the end of the line. Backslashes are literal. If ``width`` is set, fields after the
    first ``width`` may be omitted to avoid the cost of splitting them.
    """
    separator = _escape_delimiter(delimiter)
    # A line never contains LF or CR, so they can mark the start of each field and the end of its quoted part.
    field_pattern = f'{separator}(?:"({_QUOTED_TEXT_PATTERN})"?)?+([^{separator}]*+)'
    marked_line = F.regexp_replace(
        F.concat(F.lit(delimiter), line), field_pattern, "\n$1\r$2"
    )
    quote_aware_fields = F.split(
        F.regexp_replace(marked_line, _MARKER_OR_ESCAPED_QUOTE_PATTERN, "$1$2"), "\n"
    )
    prefix = F.substring_index(line, delimiter, width) if width else line
    return F.when(prefix.contains('"'), quote_aware_fields).otherwise(
        F.split(prefix, separator)
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as one of the ``FIELD_TYPES``, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    if data_type not in TYPE_PATTERNS:
        raise ValueError(f"cannot read fields of type {data_type}")
    value = text.try_cast(data_type)
    is_valid = text.rlike(TYPE_PATTERNS[data_type])
    if data_type == "double":
        is_valid &= F.abs(value) < math.inf
    return F.when(is_valid, value)


def infer_type_rank(text: Column) -> Column:
    """Return the 0-based rank of the narrowest type in ``FIELD_TYPES`` that fits ``text``, or null if it is empty.

    Words and short numbers, which make up nearly all fields, are classified without a cast.
    """
    is_boolean = F.octet_length(text).between(4, 5) & text.rlike(_BOOLEAN_PATTERN)
    has_non_numeric_start = (text < "+") | (text >= ":")
    rank = (
        F.when(text == "", None)
        .when(
            has_non_numeric_start,
            F.when(is_boolean, _TYPE_RANKS["boolean"]).otherwise(_TYPE_RANKS["string"]),
        )
        .when(
            text.contains(".") & text.rlike(rf"\A{_FAST_PATH_PATTERNS['double']}\z"),
            _TYPE_RANKS["double"],
        )
        .when(text.rlike(rf"\A{_FAST_PATH_PATTERNS['int']}\z"), _TYPE_RANKS["int"])
        .when(~text.rlike(_NUMERIC_CHARS_PATTERN), _TYPE_RANKS["string"])
    )
    for data_type in ("date", "int", "bigint", "double"):
        rank = rank.when(
            parse_value(text, data_type).isNotNull(), _TYPE_RANKS[data_type]
        )
    return rank.otherwise(_TYPE_RANKS["string"])


def matches_types_fast(
    line: Column, delimiter: str, types: Mapping[int, str | None]
) -> Column:
    """Check conservatively that the fields at the given 1-based positions are empty or match their ``types``.

    This fast path uses a single regex and no splitting. False only means that the line needs a full parse.
    """
    separator = _escape_delimiter(delimiter)
    patterns = {
        position: f"(?:{_FAST_PATH_PATTERNS[name]})?+" if name else ""
        for position, name in types.items()
    }
    prefix = separator.join(
        patterns.get(position, f'[^"{separator}]*+')
        for position in range(1, max(types) + 1)
    )
    return line.rlike(rf"\A{prefix}(?:{separator}|\z)")


def resolve_common_type(ranks: Iterable[int | None]) -> str | None:
    """Return a column's type from the :func:`infer_type_rank` ranks of its fields, or None if all are empty.

    Mixed numeric types are promoted to the widest one; any other mix falls back to string.
    """
    ranks = set(ranks) - {None}
    if not ranks:
        return None
    return (
        list(FIELD_TYPES)[max(ranks)]
        if len(ranks) == 1 or max(ranks) <= _TYPE_RANKS["double"]
        else "string"
    )


def order_day(text: Column) -> Column:
    """Parse the date from a timestamp like ``2/24/2021 0:00``. Other formats and invalid timestamps yield null."""
    return F.when(
        text.rlike(_ORDER_TIME_PATTERN),
        F.regexp_replace(text, _ORDER_TIME_PATTERN, "$3-$1-$2").try_cast("date"),
    )


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in '".+-':
        raise ValueError(f"unusable delimiter {delimiter!r}")
    return "\\" + delimiter
