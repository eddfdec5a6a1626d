"""Compare every query that has a SQL equivalent against DuckDB on stored, edge-case and empty tables."""

import duckdb
import pytest

from tallymill.plans import (
    cluster_quality,
    cluster_quality_sql,
    comparison,
    comparison_sql,
    corpus,
    corpus_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    primes,
    primes_sql,
    regression,
    regression_sql,
    retail,
    retail_sql,
    revenue,
    revenue_sql,
    statements,
    statements_sql,
    vocabulary,
    vocabulary_sql,
    weather,
    weather_sql,
)
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.tables import table_path
from tallymill.streaming import ingest as ingest_stream
from tallymill.streaming import late_orders, models, results_sql, sales, words
from tallymill.streaming import weather as weather_stream
from tests.support import assert_same_rows

CASES = [
    (weather.weather_yearly_report, weather_sql.YEARLY_REPORT),
    (weather.weather_temperature_extremes, weather_sql.TEMPERATURE_EXTREMES),
    (weather.weather_with_year, weather_sql.READINGS_WITH_YEAR),
    (weather.weather_yearly_record_days, weather_sql.EXTREME_TEMPERATURE_DAYS),
    (weather.weather_station_trends, weather_sql.STATION_TRENDS),
    (weather.weather_station_year_merge, weather_sql.STATION_YEARLY_STATS),
    (retail.retail_best_days, retail_sql.TOP_DAYS_IN_FILES),
    (retail.retail_best_days_by_largest_line, retail_sql.TOP_DAYS_BY_LARGEST_LINE),
    (retail.retail_best_days_per_product_line, retail_sql.TOP_DAYS_PER_PRODUCT_LINE),
    (retail.retail_top_customers_per_year, retail_sql.TOP_CUSTOMERS_PER_YEAR),
    (retail.retail_daily_totals, retail_sql.RANKED_DAYS),
    (retail.retail_sales_forecast, retail_sql.SALES_FORECAST),
    (ingest.weather_csv_schema, ingest_sql.WEATHER_SCHEMA),
    (ingest.points_csv_load, ingest_sql.POINT_RECORDS),
    (ingest.order_csv_validation, ingest_sql.ORDER_FILE_ERRORS),
    (ingest.order_csv_load, ingest_sql.VALID_ORDER_RECORDS),
    (ingest.order_csv_quarantine, ingest_sql.QUARANTINED_ORDER_LINES),
    (ingest.order_csv_export, ingest_sql.EXPORTED_ORDERS),
    (revenue.revenue_single_source_report, revenue_sql.SINGLE_SOURCE_FINDINGS),
    (revenue.revenue_multi_source_report, revenue_sql.MULTI_SOURCE_FINDINGS),
    (revenue.revenue_shop_report, revenue_sql.SHOP_REPORT),
    (revenue.revenue_totals_merge, revenue_sql.SHOP_YEAR_TOTALS),
    (statements.sql_best_days, statements_sql.TOP_DAYS_ROUNDED),
    (statements.stream_sql_best_days, statements_sql.TOP_DAYS_ROUNDED),
    (statements.sql_over_registered_tables, statements_sql.DEAL_SALES_VS_REVENUE),
    (corpus.article_corpus_report, corpus_sql.ARTICLE_SUMMARY),
    (corpus.article_first_lines, corpus_sql.FIRST_ARTICLE_LINES),
    (corpus.article_character_counts, corpus_sql.CHARACTER_COUNTS),
    (corpus.five_letter_word_ranking, corpus_sql.FIVE_LETTER_RANKING),
    (corpus.lyrics_word_count, corpus_sql.LYRICS_WORD_COUNTS),
    (corpus.text_file_stats, corpus_sql.FILE_STATS),
    (corpus.document_lines, corpus_sql.DOCUMENT_LINES),
    (vocabulary.text_top_words_per_file, vocabulary_sql.TOP_WORDS_PER_FILE),
    (vocabulary.corpus_vocabulary_comparison, vocabulary_sql.VOCABULARY_COMPARISON),
    (vocabulary.word_rank_frequency_fit, vocabulary_sql.RANK_FREQUENCY_FIT),
    (primes.prime_factor_table, primes_sql.FACTOR_TABLE),
    (primes.distinct_prime_factors, primes_sql.DISTINCT_FACTORS),
    (primes.range_prime_summary, primes_sql.RANGE_SUMMARY),
    (comparison.comparison_pair_report, comparison_sql.PAIR_REPORT),
    (comparison.comparison_verdicts, comparison_sql.MATCH_RESULTS),
    (features.assemble_features, features_sql.FEATURE_VECTORS),
    (features.minmax_scale, features_sql.SCALED_POINTS),
    (features.label_index, features_sql.LABEL_INDICES),
    (features.order_category_index, features_sql.CATEGORY_DICTIONARIES),
    (regression.regression_least_squares_fit, regression_sql.LEAST_SQUARES_SUMMARY),
    (
        regression.regression_elastic_net_fit,
        regression_sql.ELASTIC_NET_AD_HOC_PREDICTIONS,
    ),
    (regression.regression_saved_model_scoring, regression_sql.ELASTIC_NET_PREDICTIONS),
    (regression.regression_holdout_evaluation, regression_sql.HOLDOUT_ERRORS),
    (regression.regression_penalty_selection, regression_sql.CROSS_VALIDATED_GRID),
    (cluster_quality.silhouette_by_label, cluster_quality_sql.LABEL_SILHOUETTES),
    (sales.stream_best_days, retail_sql.TOP_DAYS),
    (sales.stream_best_days_by_largest_line, retail_sql.TOP_DAYS_BY_LARGEST_LINE),
    (sales.stream_best_days_snapshots, results_sql.TOP_DAYS_AFTER_EACH_CHUNK),
    (sales.stream_daily_totals_upsert, results_sql.DAILY_TOTALS),
    (sales.stream_batch_reconciliation, results_sql.RECONCILED_TOTALS),
    (sales.stream_deduplicated_totals, results_sql.DEDUPLICATED_TOTALS),
    (late_orders.stream_late_order_totals, results_sql.ON_TIME_AND_LATE_TOTALS),
    (ingest_stream.stream_order_csv_ingest, results_sql.INGESTED_RECORD_COUNTS),
    (weather_stream.stream_weather_yearly, results_sql.YEARLY_WEATHER),
    (words.stream_word_count, results_sql.WORD_COUNTS),
    (models.stream_regression_refit, results_sql.LEAST_SQUARES_LINE),
    (models.stream_regression_scoring, results_sql.LEAST_SQUARES_PREDICTIONS),
]


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, any_data_dir, query, statement):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(any_data_dir, name)}'"
            )
        expected = conn.sql(statement)
        expected_columns = expected.columns
        expected_rows = expected.fetchall()

    result = query(spark, any_data_dir)

    assert result.columns == expected_columns
    assert_same_rows(result, expected_rows)
