"""Tests for the physical plan properties that determine query scalability."""

import pytest

from tallymill.plans import (
    clusters,
    comparison,
    corpus,
    features,
    ingest,
    primes,
    retail,
    revenue,
    vocabulary,
    weather,
)


@pytest.fixture
def plan_of(spark, stored_dir, capsys):
    def explain(query):
        query(spark, stored_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (corpus.document_lines, 1, 0),
        (features.minmax_scale, 1, 0),
        (features.label_index, 1, 0),
        (ingest.points_csv_load, 1, 0),
        (comparison.comparison_verdicts, 1, 1),
        (corpus.article_corpus_report, 1, 2),
        (corpus.lyrics_word_count, 1, 1),
        (primes.prime_factor_table, 1, 1),
        (retail.retail_best_days, 1, 1),
        (revenue.revenue_single_source_report, 1, 1),
        (weather.weather_station_trends, 1, 1),
        (weather.weather_yearly_record_days, 1, 1),
    ],
)
def test_number_of_scans_and_shuffles(plan_of, query, scans, shuffles):
    plan = plan_of(query)

    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (scans, shuffles)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python")
    )


@pytest.mark.parametrize(
    ("query", "pushed_filter", "read_columns"),
    [
        (
            corpus.lyrics_word_count,
            "StringStartsWith(path,lyrics/)",
            "path:string,line:string",
        ),
        (
            retail.retail_best_days_by_largest_line,
            "Not(EqualTo(orderdate,))",
            "quantityordered:int,priceeach:double,orderdate:string",
        ),
        (
            weather.approx_temperature_quantiles,
            "LessThan(temperaturemax,Infinity)",
            "date:date,temperaturemax:double",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    plan_of, query, pushed_filter, read_columns
):
    plan = plan_of(query)

    assert pushed_filter in plan
    assert f"ReadSchema: struct<{read_columns}>" in plan


@pytest.mark.parametrize(
    "query",
    [
        clusters.cluster_outliers,
        retail.retail_top_customers_per_year,
        vocabulary.text_top_words_per_file,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert "row_number(), 10, Partial" in plan_of(query)


@pytest.mark.parametrize(
    ("query", "eager_jobs"),
    [
        (corpus.lyrics_word_count, 0),
        (retail.retail_daily_totals, 0),
        (weather.weather_yearly_record_days, 0),
        (comparison.comparison_verdicts, 2),
        (retail.retail_best_days, 6),
        (weather.weather_yearly_report, 10),
    ],
)
def test_eager_job_count_is_within_limit(spark, stored_dir, query, eager_jobs):
    sc = spark.sparkContext
    job_group = f"building {query.__name__}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        query(spark, stored_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) <= eager_jobs
