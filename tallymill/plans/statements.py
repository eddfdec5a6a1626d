"""Run user-supplied SQL over tables, in-memory lists and streams registered as temporary views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill import report
from tallymill.functions.parsing import TYPE_PATTERNS
from tallymill.sources.delimited import RecordFormat
from tallymill.sources.inbox import Inbox
from tallymill.sources.inference import UntypedFiles
from tallymill.sources.lines import read_lines, stream_record_lines
from tallymill.sources.order_files import stream_order_files
from tallymill.sources.tables import load_table, read_table, table_path
from tallymill.streaming.job import StreamJob, append_job, snapshot_job
from tallymill.streaming.replay import Replay, assign_deliveries_by_file

Relation = DataFrame | str | Sequence[Mapping | tuple]

# Top ten days by sales. Here and below, ``order_records`` may be a table or a stream.
TOP_DAYS = """
    SELECT orderdate, round(sum(quantityordered * priceeach), 2) AS total_sales
    FROM order_records
    WHERE orderdate <> '' AND abs(quantityordered * priceeach) < double('inf')
    GROUP BY orderdate
    ORDER BY total_sales DESC, orderdate
    LIMIT 10
"""

# Order sales by booking year and deal size. The three-row DEAL_SIZES lookup table is broadcast.
SALES_BY_DEAL_SIZE = """
    SELECT /*+ BROADCAST(deal_sizes) */ year_id AS year, coalesce(deal_sizes.name, 'unknown') AS deal_size,
           count(*) AS lines, round(sum(quantityordered * priceeach), 2) AS order_sales
    FROM order_records LEFT JOIN deal_sizes ON dealsize = deal_sizes.code
    WHERE year_id IS NOT NULL AND abs(quantityordered * priceeach) < double('inf')
    GROUP BY ALL
"""

# Sales by deal size, joined on year to total shop revenue from all sources.
SALES_VS_REVENUE = """
    WITH takings AS (
        SELECT year, sum(euros) AS shop_takings
        FROM (SELECT year, euros FROM revenue_main UNION ALL SELECT year, euros FROM revenue_extra)
        GROUP BY year
    )
    SELECT year, deal_size, lines, order_sales, shop_takings
    FROM sales_by_deal_size FULL JOIN takings USING (year)
"""

# Fog, snow and precipitation per station and year, from the _WEATHER_FIELD_POSITIONS fields cast to string. One
# malformed value makes a column's inferred type string, so the query reparses every value regardless of column type.
STATION_YEARLY_STATS = """
    WITH readings AS (
        SELECT if({station} RLIKE r'{number}', try_cast({station} AS decimal(38, 18)), NULL) AS station,
               if({date} RLIKE r'{day}', year(try_cast({date} AS date)), NULL) AS year,
               if({precipitation} RLIKE r'{number}', double({precipitation}), NULL) AS precipitation,
               if({snow} RLIKE r'{number}', double({snow}), NULL) AS snow,
               lower({fog}) = 'true' AS fog
        FROM records
    )
    SELECT try_cast(station AS bigint) AS station_id, year, count(*) AS records, count_if(fog) AS fog_records,
           max(if(abs(snow) < double('inf'), snow, NULL)) AS max_snowdepth,
           sum(if(abs(precipitation) < double('inf'), precipitation, NULL)) AS total_precipitation
    FROM readings
    WHERE station = try_cast(station AS bigint) AND year IS NOT NULL
    GROUP BY ALL
"""
_WEATHER_FIELD_POSITIONS = {
    "station": 1,
    "date": 2,
    "precipitation": 5,
    "snow": 6,
    "fog": 9,
}

DEAL_SIZES = [
    {"code": "S", "name": "small"},
    {"code": "M", "name": "medium"},
    {"code": "L", "name": "large"},
]


def register_views(spark: SparkSession, relations: Mapping[str, Relation]) -> None:
    """Register each relation as a temporary view under its name.

    A relation is a DataFrame (batch or streaming), a path to Parquet or CSV data, or a non-empty
    list of dicts or named tuples.
    """
    for name, relation in relations.items():
        _to_dataframe(spark, relation).createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, statement: str, relations: Mapping[str, Relation], **parameters
) -> DataFrame:
    """Register ``relations`` and run ``statement``, binding its ``:name`` markers to ``parameters``."""
    register_views(spark, relations)
    return spark.sql(statement, args=parameters)


def sql_job(
    spark: SparkSession,
    statement: str,
    relations: Mapping[str, Relation],
    output: str,
    mode: str = "complete",
) -> StreamJob:
    """Build a streaming job that keeps the result of a SQL statement up to date.

    In ``complete`` mode, for aggregations, the full result is published after every micro-batch; in
    ``append`` mode new rows are appended. The query's state can be arbitrarily large, so the job uses
    the session's configured number of shuffle partitions.
    """
    job_factories = {"complete": snapshot_job, "append": append_job}
    if mode not in job_factories:
        raise ValueError(f"mode must be complete or append, not {mode}")
    result_df = run_sql(spark, statement, relations)
    for name in relations:
        if spark.table(name).isStreaming:
            report.schema(f"Stream {name}", spark.table(name))
    report.schema("Result", result_df)
    return replace(job_factories[mode](result_df, output), settings={})


def table_sql_job(
    spark: SparkSession,
    inbox: Inbox | str,
    output: str,
    statement: str,
    like: DataFrame | str,
    delimiter: str = ",",
    name: str = "records",
    mode: str = "complete",
) -> StreamJob:
    """Build a streaming SQL job over a directory of CSV files that share a static table's schema.

    ``like`` is that table, or the path to its Parquet or CSV data. Fields are matched by position, and unparseable
    values become null. The stream is registered as the view ``name``.
    """
    static_df = (
        like
        if isinstance(like, DataFrame)
        else read_table(spark, like, delimiter=delimiter)
    )
    stream_df = RecordFormat(static_df.schema, delimiter).parse(
        stream_record_lines(spark, inbox)
    )
    return sql_job(spark, statement, {name: stream_df}, output, mode)


def order_sql_job(
    spark: SparkSession,
    inbox: Inbox | str,
    output: str,
    statement: str,
    mode: str = "complete",
) -> StreamJob:
    """Build a streaming SQL job over a directory of order files.

    The stream is registered as the view ``order_records`` and the deal size lookup table as ``deal_sizes``.
    """
    relations = {
        "order_records": stream_order_files(spark, inbox),
        "deal_sizes": DEAL_SIZES,
    }
    return sql_job(spark, statement, relations, output, mode)


def _to_dataframe(spark: SparkSession, relation: Relation) -> DataFrame:
    if isinstance(relation, DataFrame):
        return relation
    if isinstance(relation, str):
        return read_table(spark, relation)
    if not relation:
        raise ValueError("an empty list has no columns; pass a DataFrame instead")
    records = [
        record if isinstance(record, Mapping) else record._asdict()
        for record in relation
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def _run_sql_on_replayed_orders(
    spark: SparkSession, data_dir: str, statement: str
) -> DataFrame:
    return Replay.of_orders(load_table(spark, data_dir, "order_lines")).run(
        partial(order_sql_job, statement=statement)
    )


def _field_as_string(df: DataFrame, position: int) -> str:
    if position > len(df.columns):
        return "string(NULL)"
    return "string(`{}`)".format(df.columns[position - 1].replace("`", "``"))


def sql_best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by sales, using batch SQL over the order lines table."""
    return run_sql(
        spark, TOP_DAYS, {"order_records": load_table(spark, data_dir, "order_lines")}
    )


def stream_sql_best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by sales, using the same SQL over a stream of order lines."""
    return _run_sql_on_replayed_orders(spark, data_dir, TOP_DAYS)


def sql_over_registered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sales by deal size from an order stream and an in-memory lookup, then join to shop revenue."""
    sales_df = _run_sql_on_replayed_orders(spark, data_dir, SALES_BY_DEAL_SIZE)
    revenue_paths = {
        name: table_path(data_dir, name) for name in ("revenue_main", "revenue_extra")
    }
    return run_sql(
        spark, SALES_VS_REVENUE, {"sales_by_deal_size": sales_df, **revenue_paths}
    )


def stream_sql_static_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fog, snow and precipitation per station and year, streaming weather files with an inferred schema."""
    archive = table_path(data_dir, "csv_lines")
    static_df = UntypedFiles(spark, "weather/", archive=archive).read()
    field_exprs = {
        name: _field_as_string(static_df, position)
        for name, position in _WEATHER_FIELD_POSITIONS.items()
    }
    statement = STATION_YEARLY_STATS.format(
        number=TYPE_PATTERNS["double"], day=TYPE_PATTERNS["date"], **field_exprs
    )
    replay = Replay.stage(
        read_lines(spark, "weather/", archive), assign_deliveries_by_file()
    )
    return replay.run(partial(table_sql_job, statement=statement, like=static_df))
