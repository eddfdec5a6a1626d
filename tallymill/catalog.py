"""Registry of the jobs and built-in queries that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill import plans, streaming
from tallymill.plans import (
    clustering_study,
    clusters,
    comparison,
    corpus,
    ingest,
    portable_models,
    primes,
    regression,
    retail,
    revenue,
    statements,
    weather,
)
from tallymill.streaming import ingest as ingest_stream
from tallymill.streaming import late_orders, models, sales, words
from tallymill.streaming import weather as weather_stream
from tallymill.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public batch and streaming functions with the signature ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query over a directory of standard tables."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name}")
    return queries[name](spark, data_dir)


def run_statement(spark: SparkSession, statement: str, *tables: str) -> DataFrame:
    """Run SQL over Parquet or CSV data, each table given as NAME=PATH."""
    if not all("=" in table for table in tables):
        raise ValueError("give each table as NAME=PATH")
    return statements.run_sql(
        spark, statement, dict(table.split("=", 1) for table in tables)
    )


BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    "query": run_query,
    "sql": run_statement,
    "infer-schema": ingest.infer_schema,
    "load-points": ingest.load_point_files,
    "validate-orders": ingest.validate_order_files,
    "load-orders": ingest.load_order_files,
    "list-quarantine": ingest.read_quarantine,
    "export-orders": ingest.export_orders,
    "best-days": retail.report_best_days,
    "profile-orders": retail.profile_order_files,
    "revenue-lookup": revenue.report_single_source,
    "revenue-report": revenue.report_sources,
    "revenue-merge": revenue.merge_takings,
    "weather-report": weather.report_weather_files,
    "weather-merge": weather.merge_station_years,
    "corpus-report": corpus.report_corpus,
    "word-count": corpus.count_words,
    "factors": primes.factor_table,
    "distinct-factors": primes.factor_list,
    "regression": regression.train_score_export,
    "score-samples": regression.score_samples,
    "train-line": regression.train_line,
    "score": regression.score_with_saved_model,
    "export-line": portable_models.export_line,
    "centers-2d": clustering_study.centers_2d,
    "centers-3d": clustering_study.centers_3d,
    "fatal-centers": clustering_study.fatal_centers,
    "train-fatal": clustering_study.train_fatal_model,
    "score-fatal": clustering_study.score_point_files,
    "sweep-k": clustering_study.sweep_k,
    "clustering-study": clustering_study.run_study,
    "train-clusters": clusters.train_clusters,
    "assign-clusters": clusters.store_assignments,
    "export-clusters": portable_models.export_clusters,
    "compare": comparison.compare_tables,
}

STREAM_JOBS: dict[str, Callable[..., StreamJob]] = {
    "watch-order-files": ingest_stream.ingest_job,
    "watch-best-days": sales.best_days_job,
    "watch-daily-totals": sales.daily_totals_job,
    "watch-distinct-orders": sales.deduplicated_totals_job,
    "watch-late-orders": late_orders.late_orders_job,
    "watch-sql": statements.order_sql_job,
    "watch-table": statements.table_sql_job,
    "watch-weather": weather_stream.yearly_weather_job,
    "watch-words": words.word_count_job,
    "watch-scores": models.scoring_job,
    "watch-line": models.refit_job,
    "watch-assignments": models.assignment_job,
    "watch-centers": models.moving_centers_job,
}
