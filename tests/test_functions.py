"""Tests comparing column expressions with pure-Python equivalents on generated inputs."""

import csv
import io
import math
import unicodedata
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.functions import numeric, parsing, text
from tallymill.operators import exact_mean
from tallymill.sources.memory import from_records
from tests.support import INF, NAN, batched_hypothesis_settings


def texts(alphabet):
    return st.lists(st.text(alphabet, max_size=12), min_size=60, max_size=60)


def evaluate(spark, column_fn, values, data_type="string"):
    df = from_records(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def java_split(line):
    tokens = line.split(" ")
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


@batched_hypothesis_settings
@given(lines=texts("a é\t\u00a0"))
@example(lines=["a b  c  ", "", "   ", " a"])
def test_tokens_match_java_split(spark, lines):
    assert evaluate(spark, text.tokens, lines) == [java_split(line) for line in lines]
    assert evaluate(spark, text.token_count, lines) == [
        len(java_split(line)) for line in lines
    ]


@batched_hypothesis_settings
@given(lines=texts("a7 \t\u00a0\u2028\u3000٢²𝟘🎵"))
def test_characters_are_counted_by_unicode_category(spark, lines):
    categories = [
        [unicodedata.category(character) for character in line] for line in lines
    ]

    assert evaluate(spark, text.non_space_count, lines) == [
        sum(c[0] != "Z" for c in line) for line in categories
    ]
    assert evaluate(spark, text.digit_count, lines) == [
        line.count("Nd") for line in categories
    ]


@batched_hypothesis_settings
@given(contents=texts("a \r\n\x0b\x85"))
def test_split_lines_uses_universal_newlines(spark, contents):
    expected = [
        [line.removesuffix("\n") for line in io.StringIO(content, newline=None)]
        for content in contents
    ]

    assert evaluate(spark, text.split_lines, contents) == expected


@batched_hypothesis_settings
@given(lines=texts('a;,"\\ \u2028'), delimiter=st.sampled_from(";,"))
def test_split_fields_matches_python_csv_reader(spark, lines, delimiter):
    expected = [next(csv.reader([line], delimiter=delimiter)) or [""] for line in lines]

    assert (
        evaluate(spark, lambda line: parsing.split_fields(line, delimiter), lines)
        == expected
    )
    leading_fields = evaluate(
        spark, lambda line: parsing.split_fields(line, delimiter, width=2), lines
    )
    assert [fields[:2] for fields in leading_fields] == [
        fields[:2] for fields in expected
    ]


@pytest.mark.parametrize("delimiter", ["\t", "|", " ", "^"])
def test_split_fields_supports_custom_delimiters(spark, delimiter):
    line = f'a{delimiter}"b{delimiter}c"{delimiter}'

    result = evaluate(
        spark,
        lambda value: parsing.split_fields(value, delimiter),
        [line, f"a{delimiter}b"],
    )

    assert result == [["a", f"b{delimiter}c", ""], ["a", "b"]]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"7": 7, "+007": 7, "-2147483648": -(2**31)},
            ["", " 7", "7.0", "2147483648", "٢", "7\u2028"],
        ),
        (
            "double",
            {"1.": 1.0, ".5": 0.5, "-1E+2": -100.0},
            ["", ".", "NaN", "1e999", "1,5", "1d", "0x1p3"],
        ),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2021-1-1", "2021-01-01 00:00", "0000-01-01"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["t", "1", "yes"]),
    ],
)
def test_parse_value_accepts_only_strict_formats(
    spark, data_type, readable, unreadable
):
    result = evaluate(
        spark,
        lambda field: parsing.parse_value(field, data_type),
        [*readable, *unreadable],
    )

    assert result == [*readable.values(), *[None] * len(unreadable)]


def test_order_day_parses_only_valid_timestamps(spark):
    valid = {"2/9/2021 0:00": date(2021, 2, 9), "02/29/2020 23:59": date(2020, 2, 29)}
    invalid = [
        "2/29/2021 0:00",
        "13/1/2021 0:00",
        "1/1/2021 24:00",
        "1/1/2021 0:60",
        "1/1/2021",
        "2021-01-01",
        None,
    ]

    assert evaluate(spark, parsing.order_day, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def exact_means(df):
    agg_exprs = [
        exact_mean.sum_limbs().alias("digits"),
        F.expr("count_if(piece = 0 AND isnotnull(digits)) AS n"),
    ]
    limb_sums_df = (
        exact_mean.explode_limbs(df, F.col("value"))
        .groupBy("key", "power")
        .agg(*agg_exprs)
    )
    agg_df = limb_sums_df.groupBy("key").agg(
        F.expr("collect_list((power, digits)) AS sums"), F.sum("n").alias("n")
    )
    return [
        row.mean
        for row in exact_mean.with_rounded_mean(agg_df, "mean", "sums", "n", 2)
        .orderBy("key")
        .collect()
    ]


@batched_hypothesis_settings
@given(
    groups=st.lists(
        st.lists(st.integers(-400, 400), min_size=1, max_size=4),
        min_size=60,
        max_size=60,
    )
)
@example(groups=[[25], [75], [201], [-25], [24, 26]])
def test_means_round_half_to_even(spark, groups):
    rows = [
        (key, numerator / 200)
        for key, group in enumerate(groups)
        for numerator in group
    ]

    result = exact_means(from_records(spark, rows, "key int, value double"))

    assert result == [
        float(round(Fraction(sum(group), 200 * len(group)), 2)) for group in groups
    ]


def test_means_are_exact_for_arbitrary_magnitude_and_precision(spark):
    expected_means = {
        ("1e300", "+.075", "-1E300"): 0.02,
        ("0.025" + "0" * 70 + "1",): 0.03,
        ("0.05", "1e-999999999"): 0.03,
        ("0.07", "-1e-99999999999999999999999"): 0.03,
        ("0.1", "1e-500", "-10e-501", "0e999999999"): 0.02,
        ("123456789012345678901234567890.", "-123456789012345678901234567889"): 0.5,
        (None,): None,
    }
    rows = [
        (key, number) for key, group in enumerate(expected_means) for number in group
    ]

    assert exact_means(from_records(spark, rows, "key int, value string")) == list(
        expected_means.values()
    )


def test_stable_sum_preserves_cent_precision_with_large_amounts(spark):
    amounts = [1e13, *[0.01] * 10_000]
    df = from_records(
        spark, [(amount,) for amount in amounts], "amount double"
    ).coalesce(1)

    assert (
        abs(df.agg(numeric.stable_sum("amount")).first()[0] - math.fsum(amounts))
        < 0.005
    )


def test_round_half_ceiling_rounds_ties_toward_positive_infinity(spark):
    values = [0.25, -0.25, 1e300, NAN, -INF, None]

    result = evaluate(
        spark, lambda value: numeric.round_half_ceiling(value, 1), values, "double"
    )

    assert result == [0.3, -0.2, 1e300, None, None, None]
