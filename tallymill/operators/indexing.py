"""String indexing by descending frequency, starting at 0, with ties broken by ascending value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ranking import number_rows
from tallymill.sinks.files import write_files
from tallymill.sources.memory import from_records

MAX_BROADCAST_VALUES = 10_000

_DICTIONARY_SCHEMA = "value string, index double"


def build_frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, occurrences, value_index)`` for all non-null values of ``columns``.

    All columns are counted in one scan, and any of them may have billions of distinct values.
    """
    ranked_df = number_rows(
        _value_counts(df, columns), [F.desc("occurrences"), "value"], by=["column_name"]
    )
    return ranked_df.withColumn("value_index", F.col("position") - 1).drop("position")


@dataclass(frozen=True)
class ValueIndex:
    """A fitted string index: a ``dictionary`` of ``size`` rows mapping ``value`` to ``index``.

    The ``max_broadcast`` most frequent values are broadcast. Only rows with other values are shuffled, and
    none of those values was frequent enough in the training data to cause skew.
    """

    dictionary: DataFrame
    size: int
    max_broadcast: int = MAX_BROADCAST_VALUES

    @classmethod
    def fit(
        cls, df: DataFrame, input_col: str, max_broadcast: int = MAX_BROADCAST_VALUES
    ) -> ValueIndex:
        """Build an index of the non-null values of ``input_col``."""
        counts = _value_counts(df, [input_col]).take(max_broadcast + 1)
        if len(counts) > max_broadcast:
            dictionary_df = build_frequency_index(df, [input_col]).selectExpr(
                "value", "double(value_index) AS index"
            )
            return cls(dictionary_df, dictionary_df.count(), max_broadcast)
        counts.sort(key=lambda row: (-row.occurrences, row.value))
        entries = [(row.value, float(index)) for index, row in enumerate(counts)]
        return cls(
            from_records(df.sparkSession, entries, _DICTIONARY_SCHEMA),
            len(entries),
            max_broadcast,
        )

    def transform(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the index of ``input_col`` as the double column ``output_col``. Null and unseen values map to null."""
        dictionary_df = self.dictionary.toDF(input_col, output_col)
        indexed_df = df.join(
            F.broadcast(dictionary_df.filter(F.col(output_col) < self.max_broadcast)),
            input_col,
            "left",
        )
        if self.size > self.max_broadcast:
            is_rare = F.isnotnull(input_col) & F.isnull(output_col)
            rare_df = (
                indexed_df.filter(is_rare)
                .drop(output_col)
                .join(dictionary_df, input_col, "left")
            )
            indexed_df = indexed_df.filter(~is_rare).unionByName(rare_df)
        return indexed_df.select(*df.columns, output_col)

    def save(self, path: str) -> None:
        """Write the dictionary as a Parquet table. Fails if ``path`` already exists."""
        write_files(self.dictionary, path, "parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ValueIndex:
        """Load an index written by :meth:`save`."""
        dictionary_df = spark.read.schema(_DICTIONARY_SCHEMA).parquet(path)
        return cls(dictionary_df, dictionary_df.count())


def with_index(
    df: DataFrame,
    input_col: str,
    output_col: str,
    max_broadcast: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Fit a :class:`ValueIndex` on ``input_col`` and apply it to the same DataFrame."""
    return ValueIndex.fit(df, input_col, max_broadcast).transform(
        df, input_col, output_col
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
        for name in columns
    ]
    unpivoted_df = df.select(F.inline(F.array(*pairs))).filter(
        F.col("value").isNotNull()
    )
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("occurrences")
    )
