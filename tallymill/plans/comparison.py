"""Order-insensitive comparison of sets of numeric tuples within a tolerance, e.g. cluster centers from two runs.

The input has one row per tuple, with ``case_id``, ``side`` and value columns. For each case, the
``candidate`` side is compared against the ``first`` and ``second`` sides.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallymill.functions.numeric import is_close, round_half_ceiling
from tallymill.operators.pairing import pair_sides
from tallymill.sources.tables import as_table, load_table

TOLERANCE = 0.1
VALUE_COLUMNS = ("v1", "v2", "v3")

_DISPLAY_DECIMALS = 3


def compare_tuple_pairs(
    tuples: DataFrame,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Pair each candidate tuple with the tuple at the same position on side ``first`` and flag whether they match."""
    sides = ["candidate", "first"]
    display_col = value_cols[0]
    return pair_sides(
        tuples.filter(F.col("side").isin(sides)), sides, value_cols
    ).select(
        "case_id",
        F.col("position").cast("int"),
        round_half_ceiling(f"candidate.{display_col}", _DISPLAY_DECIMALS).alias(
            f"candidate_{display_col}"
        ),
        round_half_ceiling(f"first.{display_col}", _DISPLAY_DECIMALS).alias(
            f"reference_{display_col}"
        ),
        _matches_within_tolerance("first", tuples, value_cols, tolerance).alias(
            "all_close"
        ),
    )


def compare_tuple_sets(
    tuples: DataFrame,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Check whether each case's candidate set matches side ``first``, side ``second``, or either.

    Two sets match if they are the same size and every pair of tuples matches. Two empty sets match.
    """

    def matches_side(side: str) -> Column:
        both_missing = F.isnull("candidate") & F.isnull(side)
        return F.bool_and(
            both_missing
            | _matches_within_tolerance(side, tuples, value_cols, tolerance)
        ).alias(f"matches_{side}")

    pairs = pair_sides(tuples, ["candidate", "first", "second"], value_cols)
    candidate_size = F.count("candidate").alias("candidate_size")
    case_results = pairs.groupBy("case_id").agg(
        candidate_size, matches_side("first"), matches_side("second")
    )
    return case_results.withColumn(
        "passed", F.col("matches_first") | F.col("matches_second")
    )


def compare_tables(
    spark: SparkSession,
    candidate: DataFrame | str,
    first: DataFrame | str,
    second: DataFrame | str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Check whether a numeric table matches an expected table, or either of two, ignoring row order.

    Columns are matched by position. Returns one row in the format of :func:`compare_tuple_sets`
    without ``case_id``, or no rows if all tables are empty.
    """
    sources = {
        "candidate": candidate,
        "first": first,
        "second": first if second is None else second,
    }
    tables = {side: as_table(spark, source) for side, source in sources.items()}
    integral_flags = {
        side: [_is_integral_column(table, name) for name in table.columns]
        for side, table in tables.items()
    }
    if (
        not integral_flags["candidate"]
        == integral_flags["first"]
        == integral_flags["second"]
    ):
        raise ValueError(
            "the tables differ in the number of their columns, or in which hold whole numbers"
        )
    value_cols = [
        f"v{position}" for position, _ in enumerate(integral_flags["candidate"], 1)
    ]
    side_dfs = (
        table.toDF(*value_cols).withColumn("side", F.lit(side))
        for side, table in tables.items()
    )
    combined_df = reduce(DataFrame.union, side_dfs).withColumn("case_id", F.lit(1))
    return compare_tuple_sets(combined_df, value_cols, tolerance).drop("case_id")


def _is_integral_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _matches_within_tolerance(
    side: str, tuples: DataFrame, value_cols: Sequence[str], tolerance: float
) -> Column:
    """Check that both tuples exist, integer columns are equal, and other columns are within ``tolerance``."""
    conditions = [F.isnotnull("candidate"), F.isnotnull(side)]
    for name in value_cols:
        candidate = F.col("candidate")[name]
        expected = F.col(side)[name]
        is_integral = _is_integral_column(tuples, name)
        conditions.append(
            candidate.eqNullSafe(expected)
            if is_integral
            else is_close(candidate, expected, tolerance)
        )
    return reduce(operator.and_, conditions)


def comparison_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tuple pairs match within 10% for each stored case."""
    return compare_tuple_pairs(load_table(spark, data_dir, "comparison_tuples"))


def comparison_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored cases match one of their two expected sets within 10%."""
    return compare_tuple_sets(load_table(spark, data_dir, "comparison_tuples"))
