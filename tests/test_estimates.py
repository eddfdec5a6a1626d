"""Tests that sketch-based estimates stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallymill.operators.sketches import estimated_distinct, frequent_items
from tallymill.plans import retail, vocabulary, weather
from tests.support import read_rows, collect_rows


def count_words_by_folder(data_dir):
    counts = defaultdict(Counter)
    for path, _, line in read_rows(data_dir, "text_lines"):
        for word in filter(None, line.split(" ")):
            counts[path.split("/")[0]][word] += 1
    return counts


def assert_frequency_estimates(result, exact_counts):
    total = exact_counts.total()
    estimates = {item: estimate for item, estimate, _ in result}
    assert all(reported_total == total for *_, reported_total in result)
    assert {
        item for item, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for item, estimate in estimates.items():
        assert (
            exact_counts[item] >= total / 2000
            and abs(estimate - exact_counts[item]) <= total / 2000
        )


def test_vocabulary_sizes(spark, any_data_dir):
    counts = count_words_by_folder(any_data_dir)
    overall = approx(len(sum(counts.values(), Counter())), rel=0.05)
    expected = [
        (name, words.total(), approx(len(words), rel=0.05), overall)
        for name, words in sorted(counts.items())
    ]

    assert (
        sorted(collect_rows(vocabulary.approx_vocabulary_size(spark, any_data_dir)))
        == expected
    )


def test_frequent_words(spark, any_data_dir):
    counts = sum(count_words_by_folder(any_data_dir).values(), Counter())

    assert_frequency_estimates(
        collect_rows(vocabulary.approx_frequent_words(spark, any_data_dir)), counts
    )


@pytest.mark.parametrize(
    "is_frequent",
    ["id < 3000", "id >= 297000", "id % 100 = 0"],
    ids=["first", "last", "spread"],
)
def test_finds_items_at_support_threshold_in_high_cardinality_data(spark, is_frequent):
    item_expr = f"string(if({is_frequent}, -1 - id div 100 % 10, id)) AS item"
    df = spark.range(300_000, numPartitions=5).selectExpr(item_expr)

    assert_frequency_estimates(
        collect_rows(frequent_items(df, "item", 0.001)),
        Counter(df.toArrow()["item"].to_pylist()),
    )


def test_daily_customers(spark, any_data_dir):
    lines_by_day = defaultdict(list)
    for row in read_rows(any_data_dir, "order_lines"):
        if row[5]:
            lines_by_day[row[5]].append((row[13], row[0]))
    expected = [
        (
            day,
            len(lines),
            *(approx(len(set(column) - {None}), rel=0.05) for column in zip(*lines)),
        )
        for day, lines in sorted(lines_by_day.items())
    ]

    assert (
        sorted(collect_rows(retail.approx_daily_customers(spark, any_data_dir)))
        == expected
    )


def test_distinct_estimate_is_independent_of_order_partitioning_and_duplicates(spark):
    values_df = spark.range(100_000, numPartitions=1)
    variants = [
        values_df,
        values_df.orderBy(F.desc("id")),
        values_df.repartition(9),
        values_df.union(values_df),
    ]

    (estimate,) = {df.agg(estimated_distinct("id")).first()[0] for df in variants}

    assert estimate == approx(100_000, rel=0.03)


def test_temperature_quantiles(spark, any_data_dir):
    highs_by_year = defaultdict(list)
    for _, day, _, high, *_ in read_rows(any_data_dir, "weather_days"):
        if day and high is not None and math.isfinite(high):
            highs_by_year[day.year].append(high)

    result = collect_rows(weather.approx_temperature_quantiles(spark, any_data_dir))

    assert {year: size for year, size, *_ in result} == {
        year: len(values) for year, values in highs_by_year.items()
    }
    for year, size, *estimates in result:
        values, rank_tol = sorted(highs_by_year[year]), 0.001 * size + 1
        for q, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - rank_tol
                <= q * size
                <= bisect_right(values, estimate) + rank_tol
            )
