"""Retail order analytics: top days and customers, daily totals and a sales forecast.

An order line's value is its quantity times its unit price. The source ``sales`` column is never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill import report
from tallymill.functions.columns import prevent_inlining
from tallymill.functions.numeric import to_cents, is_finite, stable_sum
from tallymill.functions.parsing import order_day
from tallymill.ml.linear import trend_line
from tallymill.operators.profiling import profile_columns
from tallymill.operators.ranking import top_rows, top_rows_per_group
from tallymill.operators.sketches import estimated_distinct
from tallymill.sources.inference import UntypedFiles
from tallymill.sources.lines import read_record_lines
from tallymill.sources.order_files import build_order_format
from tallymill.sources.schemas import ORDER_DELIMITER, ORDER_FILE_SCHEMA
from tallymill.sources.tables import load_table, table_path
from tallymill.workspace import materialize

TOP_N = 10

# Order file fields needed to compute a line's value and date, keyed by position.
_VALUE_FIELDS = {
    2: ORDER_FILE_SCHEMA["quantityordered"],
    3: ORDER_FILE_SCHEMA["priceeach"],
    6: ORDER_FILE_SCHEMA["orderdate"],
}


def get_lines_with_value(orders: DataFrame) -> DataFrame:
    """Add a ``value`` column and keep the order lines where it is finite."""
    value = prevent_inlining(F.col("quantityordered") * F.col("priceeach"))
    return orders.withColumn("value", value).filter(is_finite("value"))


def get_lines_with_date(orders: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_lines_with_value` that have a non-empty ``orderdate``."""
    return get_lines_with_value(orders).filter(F.col("orderdate") != "")


def aggregate_sales_by_date(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``lines``, ``total_sales`` and ``largest_line`` per raw ``orderdate`` string, in batch or streaming."""
    by_date = get_lines_with_date(orders).groupBy(*group_cols, "orderdate")
    return by_date.agg(
        F.count("*").alias("lines"),
        stable_sum("value").alias("total_sales"),
        F.max("value").alias("largest_line"),
    )


def aggregate_sales_by_day(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up :func:`aggregate_sales_by_date` by calendar ``day``; unparseable dates are grouped under a null day.

    Lines are pre-aggregated by date string, so dates are parsed once per group rather than once per line.
    """
    date_totals = aggregate_sales_by_date(orders, *group_cols).withColumn(
        "day", prevent_inlining(order_day(F.col("orderdate")))
    )
    return date_totals.groupBy(*group_cols, "day").agg(
        F.sum("lines").alias("lines"),
        stable_sum("total_sales").alias("total_sales"),
        F.max("largest_line").alias("largest_line"),
    )


def sales_ranking_order(amount_col: str, tiebreak_col: str) -> list[Column]:
    """Return the sort order for all sales rankings: amount in whole cents descending, then ``tiebreak_col``."""
    return [to_cents(amount_col).desc(), F.asc(tiebreak_col)]


def best_days(
    orders: DataFrame, measure: str = "total_sales", top: int = TOP_N
) -> DataFrame:
    """Return the ``top`` dates by ``total_sales`` or by ``largest_line``."""
    return top_rows(
        aggregate_sales_by_date(orders).select("orderdate", measure),
        sales_ranking_order(measure, "orderdate"),
        top,
    )


def report_best_days(
    spark: SparkSession,
    folder: str,
    top: int = TOP_N,
    view: str = "retail_orders",
    archive: str | None = None,
) -> DataFrame:
    """Find the top days by sales in raw order files, and register the records as temporary views.

    ``view`` has all records with the inferred schema, where a single repeated header makes a column a string.
    ``<view>_typed`` has the valid records with their declared types.
    """
    files = UntypedFiles(spark, folder, ORDER_DELIMITER, archive)
    orders = files.read(declared=_VALUE_FIELDS)
    report.schema("Order records", orders)
    orders.createOrReplaceTempView(view)
    build_order_format().parse_valid(files.records).createOrReplaceTempView(
        f"{view}_typed"
    )
    return best_days(files.read_fields(_VALUE_FIELDS), top=top)


def profile_order_files(
    spark: SparkSession,
    folder: str,
    view: str = "retail_orders_typed",
    archive: str | None = None,
) -> DataFrame:
    """Register the valid records of raw order files as the temporary view ``view``, and profile each column."""
    build_order_format().parse_valid(
        read_record_lines(spark, folder, archive)
    ).createOrReplaceTempView(view)
    return profile_columns(spark.table(view))


def get_top_days_per_product_line(orders: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the ``top`` dates by sales per product line. Rows with a null product line form their own group."""
    totals = aggregate_sales_by_date(orders, "productline").select(
        "productline", "orderdate", "total_sales"
    )
    return top_rows_per_group(
        totals, ["productline"], sales_ranking_order("total_sales", "orderdate"), top
    )


def get_top_customers_per_year(orders: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the ``top`` customers by sales for each booking year."""
    valid_lines = get_lines_with_value(orders).filter(
        F.isnotnull("year_id") & F.isnotnull("customername")
    )
    totals = valid_lines.groupBy("year_id", "customername").agg(
        F.count("*").alias("lines"), stable_sum("value").alias("total_sales")
    )
    return top_rows_per_group(
        totals, ["year_id"], sales_ranking_order("total_sales", "customername"), top
    )


def rank_days_by_sales(orders: DataFrame) -> DataFrame:
    """Return each calendar day's metrics with its sales rank in ``position``. The null day isn't ranked."""
    # The unpartitioned window is safe: it holds one row per day, regardless of the number of orders.
    rank_window = Window.orderBy(
        F.isnull("day"), *sales_ranking_order("total_sales", "day")
    )
    position = F.when(F.isnotnull("day"), F.row_number().over(rank_window))
    return aggregate_sales_by_day(orders).select(
        "day", position.alias("position"), "lines", "total_sales", "largest_line"
    )


def estimate_daily_distinct_counts(orders: DataFrame) -> DataFrame:
    """Return the line count and approximate distinct customer and order counts per ``orderdate`` string."""
    lines_with_date = orders.filter(F.col("orderdate") != "")
    return lines_with_date.groupBy("orderdate").agg(
        F.count("*").alias("lines"),
        estimated_distinct("customername").alias("customers"),
        estimated_distinct("ordernumber").alias("orders"),
    )


def forecast_sales(orders: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Extrapolate each product line's daily sales trend for ``horizon_days`` days after the last order.

    Days without orders are excluded from the fit, not treated as zero. A product line needs at least two days of data.
    """
    daily_sales = aggregate_sales_by_day(
        orders.filter(F.isnotnull("productline")), "productline"
    ).filter(F.isnotnull("day"))
    trend = trend_line(F.unix_date("day").cast("double"), F.col("total_sales"))
    trends = materialize(
        daily_sales.groupBy("productline").agg(
            trend.alias("line"), F.max("day").alias("last_day")
        ),
        "trends",
    )

    last_day = trends.agg(F.max("last_day")).scalar()
    with_offsets = trends.filter(F.isnotnull("line.slope")).withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    forecast_days = with_offsets.withColumn("day", F.date_add(last_day, "ahead"))
    predicted = F.col("line.intercept") + F.col("line.slope") * F.unix_date("day")
    return forecast_days.select(
        "productline", "day", predicted.alias("predicted_sales")
    )


def retail_best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by sales in the archived order files."""
    return report_best_days(spark, "orders/", archive=table_path(data_dir, "csv_lines"))


def sql_typed_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the archived order files: type, nulls, distinct values, range and mean."""
    return profile_order_files(
        spark, "orders/", archive=table_path(data_dir, "csv_lines")
    )


def retail_best_days_by_largest_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by maximum order line value."""
    return best_days(load_table(spark, data_dir, "order_lines"), "largest_line")


def retail_best_days_per_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by sales for each product line."""
    return get_top_days_per_product_line(load_table(spark, data_dir, "order_lines"))


def retail_top_customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales for each year."""
    return get_top_customers_per_year(load_table(spark, data_dir, "order_lines"))


def retail_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar days by total sales."""
    return rank_days_by_sales(load_table(spark, data_dir, "order_lines"))


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and orders per day."""
    return estimate_daily_distinct_counts(load_table(spark, data_dir, "order_lines"))


def retail_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product line's sales for the next 30 days."""
    return forecast_sales(load_table(spark, data_dir, "order_lines"))
