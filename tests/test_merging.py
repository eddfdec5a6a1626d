"""Tests for merging batches into keyed tables and for reports on in-memory revenue records."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallymill.plans import revenue, weather
from tallymill.plans.revenue import Takings
from tallymill.sinks.keyed_table import KeyedTable, newest
from tallymill.sources.memory import from_records
from tallymill.sources.schemas import BIGINT, STRING, columns
from tests.support import assert_same_rows, collect_rows

# One shop's annual revenue for 2015 to 2022, plus additional revenue from other sources.
REVENUE_RECORDS = [
    Takings(year, euros)
    for year, euros in enumerate([325, 100, 15, 1000, 50, 750, 950, 400], 2015)
]
OTHER_SOURCES = [
    (2016, 250),
    (2016, 350),
    (2017, 400),
    (2017, 600),
    (2019, 75),
    (2020, 225),
]


def test_revenue_reports_from_in_memory_records(spark, reports):
    single_source_df = revenue.report_single_source(spark, REVENUE_RECORDS)
    combined_df = revenue.report_sources(spark, REVENUE_RECORDS, OTHER_SOURCES)

    assert collect_rows(single_source_df) == [
        ("year_2019", 0, 2019, 50),
        ("highest", 0, 2018, 1000),
    ]
    assert collect_rows(combined_df) == [
        ("year_2019", 2019, 125),
        ("highest", 2017, 1015),
    ]
    assert collect_rows(
        spark.sql("SELECT sum(euros) FROM takings WHERE year == 2019")
    ) == [(125,)]
    assert "Takings" in reports.text


def test_reports_omit_year_without_records(spark):
    assert collect_rows(
        revenue.report_single_source(spark, REVENUE_RECORDS, year=1999).select(
            "finding"
        )
    ) == [("highest",)]
    assert collect_rows(
        revenue.report_sources(spark, REVENUE_RECORDS, year=1999).select("finding")
    ) == [("highest",)]


def test_load_revenue_enforces_non_nullable_schema(spark):
    revenue_df = revenue.load_revenue(spark, [(2019, None)])

    assert not any(field.nullable for field in revenue_df.schema)
    with pytest.raises(SparkRuntimeException, match="takings without euros"):
        revenue_df.collect()


def test_batch_merge_is_idempotent(spark, tmp_path):
    revenue.merge_takings(spark, [(2019, 5), (2020, 1)], str(tmp_path), "ledger")

    for _ in range(2):
        totals_df = revenue.merge_takings(
            spark, [(2019, 7), (2021, 2)], str(tmp_path), "web/2024-03 *"
        )

    assert_same_rows(totals_df, [(0, 2019, 2, 12), (0, 2020, 1, 1), (0, 2021, 1, 2)])


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    def make_batch(total_expr):
        return spark.range(0, 8, numPartitions=4).selectExpr(
            "id", f"{total_expr} AS total"
        )

    table = KeyedTable(spark, str(tmp_path), make_batch("id").schema, {"total": F.sum})
    table.merge(make_batch("id"), "first")

    with pytest.raises(SparkRuntimeException):
        table.merge(
            make_batch("if(id = 7, raise_error('stopped on purpose'), 100L)"), "second"
        )

    assert_same_rows(table.read(), make_batch("id"))
    assert table.merge(make_batch("100L"), "second")
    assert_same_rows(table.read(), make_batch("id + 100"))


def test_pending_changes_are_compacted_into_snapshot_in_order(spark, tmp_path):
    schema = columns(key=STRING, total=BIGINT, last=BIGINT)
    table = KeyedTable(
        spark, str(tmp_path), schema, {"total": F.sum, "last": newest}, max_pending=2
    )
    version_dfs = []

    for batch_id in range(5):
        table.merge(
            from_records(
                spark, [(None, 1, -batch_id), (f"only {batch_id}", 1, 0)], schema
            ),
            batch_id,
        )
        version_dfs.append(table.read())

    assert [
        version_dir.name.split("-")[1] for version_dir in sorted(tmp_path.iterdir())
    ] == [
        *("whole", "changes", "changes"),
        *("whole", "changes"),
    ]
    for version, df in enumerate(version_dfs, 1):
        assert_same_rows(
            df,
            [
                (None, version, 1 - version),
                *((f"only {i}", 1, 0) for i in range(version)),
            ],
        )


def test_late_arriving_readings_update_matching_year(spark, tmp_path):
    history = [
        (1, date(2019, 1, 1), -1.0, 5.0, 0.0, 2.0, 0),
        (1, date(2019, 1, 2), 0.0, 6.0, 0.0, None, 0),
    ]
    latest = [
        (1, date(2019, 6, 1), 9.0, 25.0, 0.0, 5.0, 1),
        (1, date(2020, 1, 1), 1.0, 2.0, 0.0, None, 1),
    ]
    weather.merge_station_years(spark, history, str(tmp_path), "history")

    for _ in range(2):
        yearly_stats_df = weather.merge_station_years(
            spark, latest, str(tmp_path), "latest"
        )

    assert_same_rows(
        yearly_stats_df, [(1, 2019, 3, -1.0, 25.0, 3.5), (1, 2020, 1, 1.0, 2.0, None)]
    )


def test_small_merges_avoid_rewriting_large_table_and_reaggregating_unchanged_keys(
    spark, tmp_path
):
    large_df = spark.range(200_000).selectExpr("id", "xxhash64(id) % 1000000 AS total")
    table = KeyedTable(spark, str(tmp_path), large_df.schema, {"total": F.sum})
    table.merge(large_df, "large")
    changes = [(key, 1) for key in (None, 7, -1) * 6]

    for batch_id, change in enumerate(changes):
        table.merge(from_records(spark, [change], "id long, total long"), batch_id)

    assert spark.read.parquet(f"{tmp_path}/0*").count() < 200_000 + 30
    for version_dir in table.superseded():
        for file in Path(version_dir).iterdir():
            file.unlink()
    expected = (
        large_df.union(from_records(spark, changes, "id long, total long"))
        .groupBy("id")
        .sum("total")
    )
    assert (
        table.read().count() == 200_002 and table.read().exceptAll(expected).isEmpty()
    )
    unchanged_rows_plan = (
        table.read()._jdf.queryExecution().optimizedPlan().children().head()
    )
    assert unchanged_rows_plan.nodeName() != "Aggregate" and not table.merge(
        large_df, 0
    )
