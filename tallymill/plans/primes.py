"""Prime factorization of integer ranges, given as ``(range_id, first_n, last_n)`` with inclusive bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import report
from tallymill.operators.factorization import distinct_factors, factorize_ranges
from tallymill.operators.ranking import number_rows
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.tables import TableSource, as_table, load_table


def load_ranges(spark: SparkSession, ranges: TableSource) -> DataFrame:
    """Load ranges from a DataFrame, a path, or a list of ``(first, last)`` pairs, which get IDs starting at 1."""
    if not isinstance(ranges, DataFrame | str):
        ranges = [(range_id, *bounds) for range_id, bounds in enumerate(ranges, 1)]
    return as_table(spark, ranges, TABLE_SCHEMAS["number_ranges"])


def factor_table(
    spark: SparkSession, ranges: TableSource, factors_output: str | None = None
) -> DataFrame:
    """List every integer in each range with its prime factors.

    Also reports the distinct factors in ascending order, writing them to the new folder ``factors_output`` if given.
    """
    ranges = load_ranges(spark, ranges)
    report.table(
        "Distinct factors, ascending",
        distinct_factors(ranges),
        "factor",
        factors_output,
    )
    return factorize_ranges(ranges).select("range_id", "n", "factors")


def factor_list(spark: SparkSession, ranges: TableSource) -> DataFrame:
    """List the distinct factors of all integers in the ranges, numbered in ascending order."""
    return number_rows(distinct_factors(load_ranges(spark, ranges)), ["factor"])


def summarize_ranges(ranges: DataFrame) -> DataFrame:
    """Count the integers, primes and distinct prime factors in each range, and find its largest factor.

    Empty ranges are included. Each prime factor is counted at its first multiple in the range,
    so the distinct count avoids shuffling the factors themselves.
    """
    n = F.col("n")
    has_factors = n >= 2
    new_factors = F.filter(
        F.array_distinct("factors"),
        lambda prime: n - prime < F.greatest("first_n", F.lit(2)),
    )
    integers = factorize_ranges(ranges).select(
        "range_id",
        n,
        (has_factors & (F.size("factors") == 1)).alias("is_prime"),
        F.when(has_factors, F.size(new_factors)).alias("new_factors"),
        F.when(has_factors, F.array_max("factors")).alias("largest_factor"),
    )
    with_empty_ranges = integers.unionByName(
        ranges.select("range_id"), allowMissingColumns=True
    )
    return with_empty_ranges.groupBy("range_id").agg(
        F.count(n).alias("numbers"),
        F.count_if("is_prime").alias("primes"),
        F.coalesce(F.sum("new_factors"), F.lit(0)).alias("distinct_factors"),
        F.max("largest_factor").alias("largest_factor"),
    )


def prime_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every integer in the stored ranges with its prime factors."""
    return factor_table(spark, load_table(spark, data_dir, "number_ranges"))


def distinct_prime_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct prime factors of the stored ranges, numbered in ascending order."""
    return factor_list(spark, load_table(spark, data_dir, "number_ranges"))


def range_prime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the primes and prime factors of each stored range."""
    return summarize_ranges(load_table(spark, data_dir, "number_ranges"))
