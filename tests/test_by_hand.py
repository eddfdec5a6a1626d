"""Test queries on small inputs against hand-computed results."""

import math
from datetime import date, timedelta

from tallymill.plans import (
    clustering_study,
    comparison,
    primes,
    regression,
    retail,
    statements,
    vocabulary,
    weather,
)
from tallymill.streaming.weather import stream_weather_yearly
from tests.support import (
    NAN,
    ORDER_HEADER,
    assert_same_rows,
    numbered,
    order_line,
    order_row,
    collect_rows,
    write_tables,
)

WEATHER_HEADER = "station_id,date,temperaturemin,temperaturemax,precipitation,snowdepth,avgwindspeed,winddirection,fog"


def test_daily_totals(spark, tmp_path):
    orders = [
        ("3/1/2022 0:00", 2, 5.0),
        ("03/01/2022 14:30", 1, 20.0),
        ("2/1/2022 0:00", 3, 10.0),
    ]
    orders += [
        ("4/1/2022 0:00", -1, 4.0),
        ("2/30/2022 0:00", 1, 99.0),
        ("2022-03-07", 1, 1.0),
        ("", 1, 1.0),
    ]

    result = retail.retail_daily_totals(
        spark, write_tables(tmp_path, order_lines=[order_row(*row) for row in orders])
    )

    top_days = [
        (date(2022, 2, 1), 1, 1, 30.0, 30.0),
        (date(2022, 3, 1), 2, 2, 30.0, 20.0),
    ]
    assert_same_rows(
        result,
        [*top_days, (date(2022, 4, 1), 3, 1, -4.0, -4.0), (None, None, 2, 100.0, 99.0)],
    )


def test_sales_forecast(spark, tmp_path):
    sales = [
        (1, 4.0, "Cars"),
        (1, 6.0, "Cars"),
        (3, 6.0, "Cars"),
        (5, 7.0, "Ships"),
        (9, 1.0, None),
    ]
    orders = [
        order_row(f"1/{day}/2022 0:00", 1, price, productline=product_line)
        for day, price, product_line in sales
    ]

    result = retail.retail_sales_forecast(
        spark, write_tables(tmp_path, order_lines=orders)
    )

    # Car sales start at 10 and decrease by 2 per day, reaching 0 the day after the last valid order.
    assert_same_rows(
        result,
        [("Cars", date(2022, 1, 6) + timedelta(n), -2.0 * n) for n in range(30)],
        tolerance=1e-6,
    )


def test_range_summary(spark, tmp_path):
    ranges = [(1, 8, 13), (2, -1, 2), (3, 5, 4), (4, None, 9), (5, 49, 49)]

    result = primes.range_prime_summary(
        spark, write_tables(tmp_path, number_ranges=ranges)
    )

    empty_range_rows = [(3, 0, 0, 0, None), (4, 0, 0, 0, None)]
    assert_same_rows(
        result, [(1, 6, 2, 5, 13), (2, 4, 1, 1, 2), *empty_range_rows, (5, 1, 0, 1, 7)]
    )


def test_rank_frequency_fit(spark, tmp_path):
    lines = (
        numbered("zipf/a", "a a a b b c", "a  a a b c")
        + numbered("one/a", "x x")
        + numbered("none/a", " ")
    )

    result = vocabulary.word_rank_frequency_fit(
        spark, write_tables(tmp_path, text_lines=lines)
    )

    assert_same_rows(result, [("zipf", 3, -1.0, math.log(6)), ("one", 1, None, None)])


def test_penalty_selection(spark, tmp_path):
    samples = [
        (0, -1.0, -1.0),
        (5, 1.0, 1.0),
        (1, -1.0, -1.0),
        (-4, 1.0, 1.0),
        (2, NAN, 1.0),
    ]

    result = regression.regression_penalty_selection(
        spark, write_tables(tmp_path, xy_samples=samples)
    )

    # Both folds have correlation 1 and unit standard deviations, so the RMSE is 1 minus the regularized slope.
    expected_rmses = [
        3 / 103,
        30 / 1006,
        0.03,
        1 / 11,
        10 / 102,
        0.1,
        3 / 13,
        30 / 106,
        0.3,
        0.5,
        10 / 12,
        1.0,
    ]
    assert_same_rows(
        result.select("setting", "rmse", "best"),
        [(n, rmse, n == 1) for n, rmse in enumerate(expected_rmses, 1)],
    )


def test_pair_report(spark, tmp_path):
    candidate_rows = [
        (1, "candidate", v1, v2, None)
        for v1, v2 in [(10.0, 0.0), (-0.0625, 1.0), (20.0, 1.0)]
    ]
    reference_rows = [
        (1, "first", 10.9, 0.09, None),
        (1, "first", -0.0625, 1.2, None),
        (1, "second", 20.0, 1.0, None),
    ]

    result = comparison.comparison_pair_report(
        spark, write_tables(tmp_path, comparison_tuples=candidate_rows + reference_rows)
    )

    assert_same_rows(
        result,
        [
            (1, 1, -0.062, -0.062, False),
            (1, 2, 10.0, 10.9, True),
            (1, 3, 20.0, None, False),
        ],
    )


def test_mean_wind_speed_is_exact_with_extreme_values(spark, tmp_path):
    speeds = ["100000000", "0.075", "-100000000"]
    lines = numbered(
        "weather/a.csv",
        WEATHER_HEADER,
        *(f"1,2020-01-01,0,1,0,0,{speed}" for speed in speeds),
    )
    days = [
        (1, date(2020, 1, 1), 0.0, 1.0, 0.0, float(speed), chunk)
        for chunk, speed in enumerate(speeds)
    ]
    data_dir = write_tables(tmp_path, csv_lines=lines, weather_days=days)

    for query in (weather.weather_yearly_report, stream_weather_yearly):
        assert collect_rows(
            query(spark, data_dir).select("records", "avg_wind_speed")
        ) == [(3, 0.02)]


def test_typed_order_profile(spark, tmp_path, empty_dir):
    valid_lines = [
        order_line("b", 9, "1.50", ordernumber=2**53, territory="NA"),
        order_line('"a;"', 10, "15e-1", ordernumber=2**53 + 1),
        order_line("B", "", -0.0),
        order_line("B", 2, 0),
    ]
    lines = numbered(
        "orders/a.csv",
        ORDER_HEADER,
        *valid_lines,
        ORDER_HEADER,
        order_line("c", "n/a", 1),
        "cut;short",
    )

    profile = sorted(
        collect_rows(
            retail.sql_typed_order_profile(
                spark, write_tables(tmp_path, csv_lines=lines)
            )
        )
    )

    assert len(profile) == 25 and profile[0][:6] == (
        1,
        "ordernumber",
        "bigint",
        2,
        2,
        2,
    )
    assert profile[1] == (
        2,
        "quantityordered",
        "int",
        3,
        1,
        3,
        2.0,
        10.0,
        7.0,
        None,
        None,
    )
    assert profile[2] == (3, "priceeach", "double", 4, 0, 2, 0.0, 1.5, 0.75, None, None)
    assert profile[4] == (5, "sales", "double", 0, 4, 0, None, None, None, None, None)
    assert profile[5] == (6, "orderdate", "string", 4, 0, 3, None, None, None, "B", "b")
    assert collect_rows(
        spark.sql(
            "SELECT max(quantityordered), max(territory) FROM retail_orders_typed"
        )
    ) == [(10, "NA")]
    assert [
        row[3:6]
        for row in collect_rows(retail.sql_typed_order_profile(spark, empty_dir))
    ] == [(0, 0, 0)] * 25


def test_station_yearly_stats_with_inferred_schema(spark, tmp_path, empty_dir, reports):
    file_a_lines = [
        "7,2020-01-01,,,1.5,3,,,TRUE",
        '7.0,2020-12-31,,,trace,4.5,,"N,E",false',
        "7.5,2020-01-01,,,9,9,,,true",
    ]
    file_b_lines = [
        "7,2020-06-01,,,2e0,,,,true",
        "8,2021-01-01",
        "8,2021-02-30,,,9,9,,,true",
        ",2021-01-01,,,9,9,,,true",
    ]
    lines = numbered("weather/a.csv", WEATHER_HEADER, *file_a_lines) + numbered(
        "weather/b.csv", WEATHER_HEADER, *file_b_lines
    )

    result = statements.stream_sql_static_schema(
        spark, write_tables(tmp_path, csv_lines=lines)
    )

    assert_same_rows(result, [(7, 2020, 3, 2, 4.5, 3.5), (8, 2021, 1, 0, None, None)])
    assert (
        "precipitation: string" in reports.messages[0]
        and "total_precipitation: double" in reports.messages[1]
    )
    assert statements.stream_sql_static_schema(spark, empty_dir).collect() == []


def test_saved_fatal_cluster_model_scores_new_points(spark, tmp_path, empty_dir):
    training_points = (
        [(0.0, 0.0, "Minor")] * 7
        + [(2.0, 0.0, "Fatal")] * 3
        + [(0.0, 10.0, "Fatal")] * 2
        + [(2.0, 10.0, "Fatal")]
    )
    lines = numbered(
        "points/a.csv",
        "a,b,LABEL",
        "4,1,Fatal",
        "2,9,Fatal",
        '0,0,"Minor"',
        "0,0,fatal",
        "?,0,Fatal",
    )
    data_dir = write_tables(
        tmp_path,
        points_2d=[
            (point_id, *point) for point_id, point in enumerate(training_points)
        ],
        csv_lines=lines,
    )

    assert sorted(
        collect_rows(
            clustering_study.fatal_cluster_scoring(spark, data_dir).drop("path")
        )
    ) == [
        (2, 1.0, [2.0, 0.1, 1.0], [1.0, 0.0, 1.0], True),
        (3, 1.0, [1.0, 0.9, 1.0], [1.0, 1.0, 1.0], False),
        (4, 0.0, [0.0, 0.0, 0.0], [0.0, 0.0, 0.0], False),
        (5, None, None, None, None),
        (6, 1.0, None, None, None),
    ]
    assert clustering_study.fatal_cluster_scoring(spark, empty_dir).collect() == []
