"""Line-based parsing and validation of raw delimited files that may contain malformed records.

Line 1 of a file is its header and every other non-blank line is a record. Fields are mapped by position,
regardless of the header. For well-formed CSV, use :func:`tallymill.sources.tables.read_csv`; use this
reader when errors must be detected, counted and traced to their source line.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from tallymill.functions.columns import prevent_inlining
from tallymill.functions.parsing import FIELD_TYPES, parse_value, split_fields
from tallymill.sources.lines import is_record, number_lines

WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"


def with_fields(
    lines_df: DataFrame, delimiter: str, num_fields: int | None = None
) -> DataFrame:
    """Split ``line`` into a ``fields`` string array. Fields after the first ``num_fields`` may be omitted."""
    return lines_df.withColumn(
        "fields", prevent_inlining(split_fields(F.col("line"), delimiter, num_fields))
    )


@dataclass(frozen=True)
class RecordFormat:
    """A delimited record format, defined by a ``schema`` and a field ``delimiter``."""

    schema: StructType
    delimiter: str = ","

    def parse(self, records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse each record's ``line`` into typed columns, preceded by ``passthrough_cols``.

        Missing, empty and unparseable fields become null; extra fields are ignored.
        """
        return with_fields(records_df, self.delimiter, len(self.schema)).select(
            *passthrough_cols, *self._typed_fields()
        )

    def parse_valid(self, records_df: DataFrame) -> DataFrame:
        """Parse records into typed columns, dropping any with the wrong field count or an invalid number."""
        return (
            self._check(records_df)
            .filter(F.isnull("reason"))
            .select(*self.schema.names)
        )

    def read(self, lines_df: DataFrame) -> DataFrame:
        """Parse the lines of complete files into records, with leading ``path`` and ``line_no`` columns."""
        return self.parse(number_lines(lines_df).filter(is_record()), "path", "line_no")

    def read_checked(self, lines_df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but include the raw ``line`` and the validation failure ``reason`` (null if valid)."""
        return self._check(number_lines(lines_df).filter(is_record()))

    def audit(self, lines_df: DataFrame) -> DataFrame:
        """Report each file's mismatched header positions and its record counts by error type."""
        is_header = F.col("line_no") == 1
        validated_df = self._check(
            number_lines(lines_df).filter(is_header | is_record())
        )
        # Pre-aggregating by header text leaves a few rows per file and lets the full scan use a hash aggregate.
        counts_df = validated_df.groupBy(
            "path", F.when(is_header, F.col("line")).alias("header"), "reason"
        ).count()

        def count_records(condition: Column) -> Column:
            return F.sum(
                F.when(F.isnull("header") & condition, F.col("count")).otherwise(0)
            )

        return counts_df.groupBy("path").agg(
            self._mismatches(F.max("header")).alias("header_mismatches"),
            count_records(F.lit(True)).alias("records"),
            count_records(F.col("reason") == WRONG_FIELD_COUNT).alias(
                "wrong_field_count"
            ),
            count_records(F.col("reason") == BAD_NUMBER).alias("bad_numbers"),
            count_records(F.isnull("reason")).alias("valid_records"),
        )

    def _typed_fields(self) -> list[Column]:
        return [
            _typed(_get_raw_field(index), field.dataType).alias(field.name)
            for index, field in enumerate(self.schema)
        ]

    def _check(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = with_fields(lines_df, self.delimiter).select(
            "*", *self._typed_fields()
        )
        bad_number_conditions = [
            F.isnull(field.name) & (_get_raw_field(index) != "")
            for index, field in enumerate(self.schema)
            if isinstance(field.dataType, NumericType)
        ]
        has_bad_number = reduce(operator.or_, bad_number_conditions, F.lit(False))
        reason = F.when(F.size("fields") != len(self.schema), WRONG_FIELD_COUNT).when(
            has_bad_number, BAD_NUMBER
        )
        return parsed_df.withColumn("reason", reason).drop("fields")

    def _mismatches(self, header: Column) -> Column:
        """Return the 1-based positions where ``header`` differs from the schema's column names, ignoring case."""
        expected_names = F.lit([name.lower() for name in self.schema.names])
        actual_names = F.slice(
            split_fields(F.coalesce(F.lower(header), F.lit("")), self.delimiter),
            1,
            len(self.schema),
        )
        mismatch_flags = F.zip_with(
            expected_names,
            actual_names,
            lambda expected, actual: ~expected.eqNullSafe(actual),
        )
        return F.array_compact(
            F.transform(
                mismatch_flags,
                lambda is_mismatch, index: F.when(is_mismatch, index + 1),
            )
        )


def _get_raw_field(index: int) -> Column:
    return F.expr(f"get(fields, {index})")


def _typed(raw_value: Column, data_type: DataType) -> Column:
    """Parse ``raw_value``, using Spark's cast for types with no strict parser, such as timestamps and decimals."""
    type_name = data_type.simpleString()
    return (
        parse_value(raw_value, type_name)
        if type_name in FIELD_TYPES
        else raw_value.try_cast(data_type)
    )
