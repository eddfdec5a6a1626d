"""Tests for the reusable operators, focusing on code paths triggered only by large or skewed data."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators.broadcasting import split_by_key_bitmap
from tallymill.operators.broadcasting import broadcast_if_small
from tallymill.operators.indexing import ValueIndex, with_index
from tallymill.operators.pairing import pair_sides
from tallymill.operators.ranges import split_ranges
from tallymill.operators.ranking import (
    top_rows_by_score,
    number_rows,
    top_rows_per_group,
)
from tallymill.plans import primes
from tallymill.session import temporary_settings
from tallymill.sources.memory import from_records
from tallymill.sources.tables import load_table
from tests.support import NO_COALESCE_SETTINGS, assert_same_rows, collect_rows


def test_number_rows_matches_window_row_number_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "nullif(least(id % 9, 3), 1) AS part", "id % 17 AS score", "id"
    )
    order_by = [F.desc("score"), "id"]

    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = number_rows(df, order_by, by=["part"])

    window = Window.partitionBy("part").orderBy(*order_by)
    assert len(numbered_df.inputFiles()) > 4
    assert_same_rows(
        numbered_df, df.withColumn("position", F.row_number().over(window))
    )


@pytest.mark.parametrize("count", [1, 10])
def test_top_rows_by_score_handles_ties_and_small_groups(spark, count):
    df = spark.range(5000).selectExpr(
        "nullif(least(id div 4, 5), 0) AS part", "id * id % 101 AS score", "id"
    )

    result = top_rows_by_score(df, ["part"], "score", ["id"], count)

    assert_same_rows(
        result, top_rows_per_group(df, ["part"], [F.desc("score"), "id"], count)
    )


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10)

    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df
    assert_same_rows(broadcast_if_small(df, max_rows=10), df)


@pytest.mark.parametrize("max_broadcast", [0, 3, 1000])
def test_values_beyond_broadcast_limit_are_indexed(spark, max_broadcast):
    values = [None, None, *["hot"] * 50, *(f"v{i % 23}" for i in range(100))]
    counts = Counter(filter(None, values))
    indexes = {
        value: float(i)
        for i, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }

    result = with_index(
        from_records(spark, enumerate(values), "key int, label string"),
        "label",
        "at",
        max_broadcast,
    )

    assert_same_rows(
        result, [(key, value, indexes.get(value)) for key, value in enumerate(values)]
    )


def test_pairing_is_unchanged_when_cases_are_split_across_tasks(spark, filled_dir):
    tuples_df = load_table(spark, filled_dir, "comparison_tuples")
    sides = ["candidate", "first"]
    value_cols = ["v1", "v2", "v3"]

    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        multi_task_df = pair_sides(
            tuples_df.repartition(3), sides, value_cols, max_per_task=4
        )

    flat_cols = ["case_id", "position", "candidate.*", "first.*"]
    assert_same_rows(
        multi_task_df.select(flat_cols),
        pair_sides(tuples_df, sides, value_cols).select(flat_cols),
    )


def test_split_ranges_covers_full_int32_range(spark):
    ranges_df = from_records(spark, [(-(2**31), 2**31 - 1)], "first int, last int")

    subranges_df = split_ranges(ranges_df, "first", "last", size=2**16)

    stats_df = subranges_df.selectExpr(
        "min(low)", "max(high)", "count(DISTINCT low)", "sum(high - low + 1)"
    )
    assert collect_rows(stats_df) == [(-(2**31), 2**31 - 1, 2**16, 2**32)]


def test_factorizes_in_memory_ranges(spark, reports):
    ranges = [(12, 17), (123, 127), (1234, 1237)]

    factors = {
        n: factors for _, n, factors in primes.factor_table(spark, ranges).collect()
    }
    distinct_factors = [
        factor for factor, _ in sorted(collect_rows(primes.factor_list(spark, ranges)))
    ]

    assert len(factors) == 15
    assert (factors[16], factors[126], factors[1235]) == (
        [2, 2, 2, 2],
        [2, 3, 3, 7],
        [5, 13, 19],
    )
    assert distinct_factors == [2, 3, 5, 7, 13, 17, 19, 31, 41, 103, 127, 617, 1237]
    assert " ".join(map(str, distinct_factors)) in " ".join(reports.text.split())


def test_factor_table_returns_sorted_prime_factorizations(spark):
    starts = [
        random.Random(bits).randrange(2 ** (bits - 1), 2**bits - 9)
        for bits in range(6, 32)
    ]
    ranges = [
        (2, 5000),
        (2**31 - 300, 2**31 - 1),
        *((start, start + 9) for start in starts),
    ]

    result = primes.factor_table(spark, ranges).collect()

    assert len(result) == sum(last - first + 1 for first, last in ranges)
    assert all(
        math.prod(factors) == n and factors == sorted(factors)
        for _, n, factors in result
    )
    for factor in {factor for row in result for factor in row.factors}:
        assert factor > 1 and all(
            factor % divisor for divisor in range(2, math.isqrt(factor) + 1)
        )


def test_all_distinct_factors_are_reported_in_order(spark, tmp_path, reports):
    primes.factor_table(spark, [(2, 8000)], str(tmp_path / "factors"))

    written_factors = pq.read_table(sorted(tmp_path.glob("factors/*.parquet")))[
        "factor"
    ].to_pylist()
    assert written_factors == [
        n
        for n in range(2, 8001)
        if all(n % divisor for divisor in range(2, int(n**0.5) + 1))
    ]
    assert f"1007 rows in {tmp_path}/factors" in reports.text


@pytest.mark.parametrize("max_broadcast", [1, 100])
def test_saved_index_transforms_new_rows(spark, tmp_path, max_broadcast):
    fitted_index = ValueIndex.fit(
        from_records(spark, zip("bbbaac"), "label string"), "label", max_broadcast
    )
    fitted_index.save(str(tmp_path / "index"))
    expected = {"c": 2.0, "b": 0.0, "unseen": None, None: None}
    new_df = from_records(spark, zip(expected), "label string")

    for index in (fitted_index, ValueIndex.load(spark, str(tmp_path / "index"))):
        assert_same_rows(index.transform(new_df, "label", "at"), expected.items())


@pytest.mark.parametrize(("words", "most_passing"), [(1 << 20, 105), (1, 1001)])
def test_key_bitmap_filter_has_no_false_negatives(spark, words, most_passing):
    df = from_records(spark, zip([None, *range(1000)]), "key long")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")

    candidates_df, unmatched_df = split_by_key_bitmap(df, keys_df, ["key"], words)

    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert (
        keys_df.exceptAll(candidates_df).isEmpty()
        and candidates_df.count() <= most_passing
    )
