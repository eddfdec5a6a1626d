"""Single-scan profiling of all columns in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from tallymill.sources.memory import from_records


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, value range, and non-null, null and distinct counts.

    Numeric columns get ``min_number``, ``max_number`` and ``mean``; others get ``min_text`` and ``max_text``, in
    code point order. Counts are partially aggregated, so even a skewed value shuffles only one row per task.
    """
    fields = list(enumerate(df.schema, 1))
    unpivoted_df = df.select(
        F.inline(
            F.array(*(_normalize_value(position, field) for position, field in fields))
        )
    )
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    is_not_null = F.isnotnull("number") | F.isnotnull("text")
    count = F.col("count")
    count_aggs = {
        "filled_values": F.sum(F.when(is_not_null, count)),
        "null_values": F.sum(F.when(~is_not_null, count)),
        "distinct_values": F.count_if(is_not_null),
    }
    value_aggs = {
        "min_number": F.min("number"),
        "max_number": F.max("number"),
        "mean": F.sum(F.col("number") * count) / count_aggs["filled_values"],
        "min_text": F.min("text"),
        "max_text": F.max("text"),
    }
    stats_df = value_counts_df.groupBy("position").agg(
        *(expr.alias(name) for name, expr in (count_aggs | value_aggs).items())
    )
    schema_rows = [
        (position, field.name, field.dataType.simpleString())
        for position, field in fields
    ]
    schema_df = from_records(
        df.sparkSession, schema_rows, "position int, name string, data_type string"
    )
    return schema_df.join(stats_df, "position", "left").fillna(0, list(count_aggs))


def _normalize_value(position: int, field: StructField) -> Column:
    """Convert a column to a common struct type. ``whole`` distinguishes integers that cast to the same double."""
    value = F.col(f"`{field.name}`")
    is_numeric = isinstance(field.dataType, NumericType)
    field_specs = (
        ("number", "double", is_numeric),
        ("whole", "long", isinstance(field.dataType, IntegralType)),
        ("text", "string", not is_numeric),
    )
    cast_cols = (
        (value if applies else F.lit(None)).cast(dtype).alias(name)
        for name, dtype, applies in field_specs
    )
    return F.struct(F.lit(position).alias("position"), *cast_cols)
