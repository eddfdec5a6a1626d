"""Yearly shop revenue from one or more sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import report
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.memory import from_records
from tallymill.sources.tables import TableSource, load_table, read_table
from tallymill.workspace import new_output_path

REPORT_YEAR = 2019


class Takings(NamedTuple):
    """A revenue record for one shop and year. ``shop_id`` can be omitted for a single-shop business."""

    year: int
    euros: int
    shop_id: int = 0


def load_revenue(spark: SparkSession, source: TableSource) -> DataFrame:
    """A table, its path or a list of :class:`Takings` as ``(shop_id, year, euros)``. A null fails the job."""
    if isinstance(source, str):
        source = read_table(spark, source)
    elif not isinstance(source, DataFrame):
        source = from_records(
            spark,
            [Takings(*record) for record in source],
            "year int, euros int, shop_id bigint",
        )
    if "shop_id" not in map(str.lower, source.columns):
        source = source.withColumn("shop_id", F.lit(0))
    return source.select(
        _require_non_null("shop_id", "bigint"),
        _require_non_null("year", "int"),
        _require_non_null("euros", "int"),
    )


def union_sources(spark: SparkSession, *sources: TableSource) -> DataFrame:
    """Union the records from all sources, keeping duplicates."""
    return reduce(
        DataFrame.unionByName, (load_revenue(spark, source) for source in sources)
    )


def report_single_source(
    spark: SparkSession, source: TableSource, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the first record for ``year`` and the record with the highest revenue. Amounts are not summed."""
    revenue_df = load_revenue(spark, source)
    report.preview("Takings", revenue_df)
    record = F.struct("shop_id", "year", "euros")
    first_of_year = F.min(F.when(F.col("year") == year, record))
    highest = F.min_by(
        record, F.struct(-F.col("euros").cast("long"), "year", "shop_id")
    )
    return _aggregate_findings(
        revenue_df, {f"year_{year}": first_of_year, "highest": highest}
    )


def report_sources(
    spark: SparkSession,
    *sources: TableSource,
    year: int = REPORT_YEAR,
    view: str = "takings",
) -> DataFrame:
    """Union the revenue sources and report the total for ``year`` and the year with the highest total.

    The combined records are registered as the temporary view ``view``.
    """

    def build_year_total(year_col: Column, total_col: Column) -> Column:
        return F.when(
            total_col.isNotNull(),
            F.struct(year_col.alias("year"), total_col.alias("total_euros")),
        )

    revenue_df = union_sources(spark, *sources)
    revenue_df.createOrReplaceTempView(view)
    totals_df = revenue_df.groupBy("year").agg(F.sum("euros").alias("total_euros"))
    year_total = build_year_total(F.lit(year), _total_for_year(year))
    highest = build_year_total(_best_year(), F.max("total_euros"))
    return _aggregate_findings(
        totals_df, {f"year_{year}": year_total, "highest": highest}
    )


def build_shop_report(revenue_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return each shop's total for ``year``, its highest-revenue year and that year's total."""
    totals_df = revenue_df.groupBy("shop_id", "year").agg(
        F.sum("euros").alias("total_euros")
    )
    return totals_df.groupBy("shop_id").agg(
        _total_for_year(year).alias(f"euros_{year}"),
        _best_year().alias("best_year"),
        F.max("total_euros").alias("best_euros"),
    )


def merge_takings(
    spark: SparkSession, source: TableSource, table: str, delivery: str
) -> DataFrame:
    """Merge a batch of revenue records into the totals per shop and year, and return the updated totals.

    The totals are stored at the path ``table``. ``delivery`` identifies the batch; merging it again is a no-op.
    """
    by_shop_and_year = load_revenue(spark, source).groupBy("shop_id", "year")
    updates_df = by_shop_and_year.agg(
        F.count("*").alias("records"), F.sum("euros").alias("total_euros")
    )
    target_table = KeyedTable(
        spark, table, updates_df.schema, rules={"records": F.sum, "total_euros": F.sum}
    )
    target_table.merge(updates_df, delivery)
    return target_table.read()


def _require_non_null(name: str, data_type: str) -> Column:
    # The last argument is never reached; it makes Spark mark the column as non-nullable.
    value = F.coalesce(
        F.col(name).cast(data_type), F.raise_error(f"takings without {name}"), F.lit(0)
    )
    return value.alias(name)


def _aggregate_findings(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute struct aggregates in a single scan and return one row per non-null result, labeled by ``finding``."""
    aggregated_df = df.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    unpivoted_df = aggregated_df.unpivot([], None, "finding", "figures")
    return unpivoted_df.filter(F.isnotnull("figures")).select("finding", "figures.*")


def _total_for_year(year: int) -> Column:
    """Build an aggregate over yearly totals that selects the total for ``year``, or null if there is none."""
    return F.max(F.when(F.col("year") == year, F.col("total_euros")))


def _best_year() -> Column:
    """Build an aggregate over yearly totals that selects the year with the highest total, the earliest on ties."""
    return F.min_by("year", F.struct(-F.col("total_euros"), "year"))


def _load_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load_table(spark, data_dir, name) for name in ("revenue_main", "revenue_extra")
    ]


def revenue_single_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 2019 record and the highest-revenue record from the main revenue table."""
    return report_single_source(spark, load_table(spark, data_dir, "revenue_main"))


def revenue_multi_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2019 total and the highest-revenue year across all sources."""
    return report_sources(spark, *_load_sources(spark, data_dir))


def revenue_shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's 2019 total and highest-revenue year across all sources."""
    return build_shop_report(union_sources(spark, *_load_sources(spark, data_dir)))


def revenue_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build totals per shop and year from the main revenue table, then merge in the extra revenue."""
    main_df, extra_df = _load_sources(spark, data_dir)
    target_path = new_output_path(spark, "revenue-totals")
    merge_takings(spark, main_df, target_path, "main")
    return merge_takings(spark, extra_df, target_path, "extra")
