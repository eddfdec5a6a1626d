"""Schema inference for raw delimited files.

Column names come from the header of the first file in path order. Each column gets the narrowest type
that fits all of its non-empty values across all files, so a single outlier can widen it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallymill.functions.parsing import (
    FIELD_TYPES,
    resolve_common_type,
    infer_type_rank,
    split_fields,
    matches_types_fast,
)
from tallymill.sources.delimited import RecordFormat, with_fields
from tallymill.sources.lines import peek, read_lines, read_record_lines
from tallymill.sources.memory import from_records

_HEAD_LINE_COUNT = 1000


class UntypedFiles:
    """A schema-inferring reader for files matching ``pattern``. Initialization reads only the head of the first."""

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        delimiter: str = ",",
        archive: str | None = None,
    ) -> None:
        self.spark, self.delimiter = spark, delimiter
        self.records = read_record_lines(spark, pattern, archive)
        head_rows = [
            (line,)
            for line in peek(read_lines(spark, pattern, archive), _HEAD_LINE_COUNT)
        ]
        header = (
            from_records(spark, head_rows[:1], "line string")
            .select(split_fields(F.col("line"), delimiter))
            .first()
        )
        self._names = dict(enumerate(header[0] if header else [], 1))
        self._opening_records = from_records(
            spark, head_rows[1:], "line string"
        ).filter(F.trim("line") != "")

    def position_of(self, name: str) -> int:
        """Return the 1-based position of the first header column matching ``name``, ignoring case."""
        for position, header_name in self._names.items():
            if header_name.lower() == name.lower():
                return position
        raise ValueError(f"the header has no column {name}")

    def profile(self) -> DataFrame:
        """Compute ``(position, name, data_type, null_values)`` for each column in a single scan."""
        type_counts = self._count_types(self.records, self._names)
        rows = [
            (
                pos,
                self._names[pos],
                resolve_common_type(counts) or "string",
                counts[None],
            )
            for pos, counts in type_counts.items()
        ]
        return from_records(
            self.spark,
            rows,
            "position int, name string, data_type string, null_values bigint",
        )

    def read(self, declared: Mapping[int, StructField] | None = None) -> DataFrame:
        """Read all records with the inferred schema, making column names unique.

        ``declared`` overrides the fields at the given 1-based positions. Jobs declare the fields they
        depend on so that a malformed value or misnamed header can't change their types or names.
        """
        declared = declared or {}
        inferred_types = self._infer_types(
            [position for position in self._names if position not in declared]
        )
        schema = StructType()
        used_names = {field.name.lower() for field in declared.values()}
        for position in range(1, max([0, *self._names, *declared]) + 1):
            if position in declared:
                schema.add(declared[position])
                continue
            name = self._names.get(position, "")
            while not name or name.lower() in used_names:
                name = f"{name}_{position}"
            used_names.add(name.lower())
            schema.add(name, FIELD_TYPES[inferred_types.get(position) or "string"])
        return RecordFormat(schema, self.delimiter).parse(self.records)

    def read_fields(self, fields: Mapping[int, StructField]) -> DataFrame:
        """Read only ``fields``, keyed by 1-based position, without schema inference."""
        leading_fields = [
            fields.get(pos, StructField(f"_{pos}", FIELD_TYPES["string"]))
            for pos in range(1, max(fields) + 1)
        ]
        parsed_df = RecordFormat(StructType(leading_fields), self.delimiter).parse(
            self.records
        )
        return parsed_df.select(*(field.name for field in fields.values()))

    def _infer_types(self, positions: Collection[int]) -> dict[int, str | None]:
        """Infer initial types from the first records, then split only the records that might widen a type."""
        type_counts = self._count_types(self._opening_records, positions)
        if widenable_types := {
            pos: resolve_common_type(counts)
            for pos, counts in type_counts.items()
            if resolve_common_type(counts) != "string"
        }:
            unmatched_df = self.records.filter(
                ~matches_types_fast(F.col("line"), self.delimiter, widenable_types)
            )
            for position, counts in self._count_types(
                unmatched_df, widenable_types
            ).items():
                type_counts[position] += counts
        return {
            position: resolve_common_type(counts)
            for position, counts in type_counts.items()
        }

    def _count_types(
        self, records_df: DataFrame, positions: Collection[int]
    ) -> dict[int, Counter]:
        """Count values by position and :func:`infer_type_rank`. Missing and empty values are counted under None."""
        type_counts = {position: Counter() for position in positions}
        if positions:
            stack_args = ", ".join(
                f"{position}, coalesce(get(fields, {position - 1}), '')"
                for position in positions
            )
            fields_df = with_fields(records_df, self.delimiter, max(positions))
            unpivoted_df = fields_df.selectExpr(
                f"stack({len(positions)}, {stack_args}) AS (position, text)"
            )
            for position, rank, count in (
                unpivoted_df.groupBy("position", infer_type_rank(F.col("text")))
                .count()
                .collect()
            ):
                type_counts[position][rank] = count
        return type_counts
