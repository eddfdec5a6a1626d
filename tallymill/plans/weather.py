"""Daily weather readings: extremes, yearly statistics, per-station summaries and trends."""

from __future__ import annotations

from datetime import date

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallymill import report
from tallymill.functions.numeric import finite_or_null, is_finite
from tallymill.functions.parsing import parse_value
from tallymill.ml.linear import trend_line
from tallymill.operators import exact_mean
from tallymill.operators.sketches import limit_partitions
from tallymill.sinks.files import write_parquet
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.inference import UntypedFiles
from tallymill.sources.schemas import DATE, DOUBLE, STRING, TABLE_SCHEMAS
from tallymill.sources.tables import TableSource, as_table, load_table, table_path
from tallymill.workspace import new_output_path

TREND_ORIGIN = date(2015, 1, 1)
DAYS_PER_YEAR = 365.25

# Fields required by the yearly report, keyed by default position. Wind speed stays a string so its mean is exact.
_REPORT_FIELDS = {
    2: StructField("date", DATE),
    3: StructField("temperaturemin", DOUBLE),
    4: StructField("temperaturemax", DOUBLE),
    7: StructField("avgwindspeed", STRING),
}

# Aggregate functions that merge a batch's statistics for a station and year with the stored values.
_MERGE_RULES = dict(
    records=F.sum,
    min_temperature=F.min,
    max_temperature=F.max,
    wind_total=F.sum,
    wind_readings=F.sum,
)


def with_year(readings: DataFrame) -> DataFrame:
    """Add the calendar ``year`` of ``date``; null for a reading without a date."""
    return readings.withColumn("year", F.year("date"))


def get_dated_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings with a non-null date and add the ``year`` column."""
    return with_year(readings.filter(F.isnotnull("date")))


def compute_temperature_extremes(readings: DataFrame) -> DataFrame:
    """Return one row with the lowest daily minimum and the lowest and highest daily maximum."""
    daily_max = finite_or_null("temperaturemax")
    return readings.agg(
        F.min(finite_or_null("temperaturemin")).alias("lowest_minimum"),
        F.min(daily_max).alias("lowest_maximum"),
        F.max(daily_max).alias("highest_maximum"),
    )


def compute_yearly_partial_aggregates(
    readings: DataFrame, wind_speed: Column
) -> DataFrame:
    """Pre-aggregate a table or stream with a ``year`` column to a few rows per year for :func:`yearly_figures`."""
    limbs_df = exact_mean.explode_limbs(readings, wind_speed)
    is_first_limb = F.col("piece") == 0
    return limbs_df.groupBy("year", "power").agg(
        F.count_if(is_first_limb & F.isnotnull("year")).alias("records"),
        *_temperature_range_aggs(),
        F.count_if(is_first_limb & F.isnotnull("digits")).alias("wind_readings"),
        exact_mean.sum_limbs().alias("wind_digits"),
    )


def yearly_figures(tallies: DataFrame) -> DataFrame:
    """Return each year's dated record count, temperature range and exact mean wind speed, rounded to two decimals."""
    aggregates = [
        _MERGE_RULES[name](name).alias(name)
        for name in ("records", "min_temperature", "max_temperature")
    ]
    wind_agg = F.struct(
        F.collect_list(F.struct("power", "wind_digits")).alias("sums"),
        F.sum("wind_readings").alias("n"),
    )
    yearly_df = tallies.groupBy("year").agg(*aggregates, wind_agg.alias("wind"))
    return exact_mean.with_rounded_mean(
        yearly_df, "avg_wind_speed", F.col("wind.sums"), F.col("wind.n"), 2
    ).drop("wind")


def report_weather_files(
    spark: SparkSession, folder: str, by_name: bool = False, archive: str | None = None
) -> DataFrame:
    """Report each year's temperature extremes, record count and mean wind speed from weather CSV files.

    ``date``, ``temperaturemin``, ``temperaturemax`` and ``avgwindspeed`` are fields 2, 3, 4 and 7 or, with
    ``by_name``, are resolved from the first file's header. The statistics include every parseable number, even if a
    malformed value causes its column to be inferred as string.
    """
    files = UntypedFiles(spark, folder, archive=archive)
    fields = {
        files.position_of(field.name) if by_name else default_pos: field
        for default_pos, field in _REPORT_FIELDS.items()
    }
    inferred_df = files.read(
        declared={pos: field for pos, field in fields.items() if field.name == "date"}
    )
    report.schema("Weather readings", inferred_df)
    report.preview("Weather readings", inferred_df, rows=3)
    report.schema("Weather readings with their year", with_year(inferred_df))

    wind_text = F.col("avgwindspeed")
    valid_wind_text = F.when(parse_value(wind_text, "double").isNotNull(), wind_text)
    stats_df = yearly_figures(
        compute_yearly_partial_aggregates(
            with_year(files.read_fields(fields)), valid_wind_text
        )
    )
    stats_df = stats_df.select(
        "year", "max_temperature", "min_temperature", "records", "avg_wind_speed"
    )
    # Safe to collect: there is one row per four-digit year, regardless of input size.
    arrow_table = stats_df.toArrow().sort_by("year", null_placement="at_start")
    lowest = pc.min(arrow_table["min_temperature"]).as_py()
    highest = pc.max(arrow_table["max_temperature"]).as_py()
    report.text("Overall temperature extremes", f"lowest {lowest}, highest {highest}")
    report.schema("Yearly figures", stats_df)
    return spark.createDataFrame(arrow_table, stats_df.schema)


def write_partitioned_by_year(readings: DataFrame, output_path: str) -> DataFrame:
    """Write all readings, including those with a null date, as a table partitioned by year and return that table."""
    return write_parquet(with_year(readings), output_path, partition_by=["year"])


def find_extreme_temperature_days(readings: DataFrame) -> DataFrame:
    """Return each year's hottest and coldest reading, breaking ties by earliest date, then lowest station ID."""

    def build_extreme_agg(label: str, temperature_col: str, sign: int) -> Column:
        sort_key = F.when(
            is_finite(temperature_col),
            F.struct(sign * F.col(temperature_col) + 0.0, "date", "station_id"),
        )
        reading = F.struct(
            F.lit(label).alias("extreme"),
            "station_id",
            "date",
            F.col(temperature_col).alias("temperature"),
        )
        return F.min_by(reading, sort_key)

    extremes = F.array(
        build_extreme_agg("hottest", "temperaturemax", -1),
        build_extreme_agg("coldest", "temperaturemin", 1),
    )
    return (
        get_dated_readings(readings)
        .groupBy("year")
        .agg(extremes.alias("both"))
        .select("year", F.inline(F.array_compact("both")))
    )


def estimate_temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each year's 1st, 50th and 99th percentiles of the daily maximum, with relative rank error 1/2,000."""
    valid_df = limit_partitions(
        get_dated_readings(readings).filter(is_finite("temperaturemax"))
    )
    quantiles = F.percentile_approx("temperaturemax", [0.01, 0.5, 0.99], accuracy=2_000)
    estimates = (
        quantiles[index].alias(name) for index, name in enumerate(("p01", "p50", "p99"))
    )
    return valid_df.groupBy("year").agg(F.count("*").alias("readings"), *estimates)


def fit_station_trends(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line of the daily maximum against years since ``TREND_ORIGIN`` for each station."""
    valid_df = readings.filter(F.isnotnull("date") & is_finite("temperaturemax"))
    trend = trend_line(
        F.datediff("date", F.lit(TREND_ORIGIN)) / DAYS_PER_YEAR, F.col("temperaturemax")
    )
    return valid_df.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        trend["slope"].alias("slope_per_year"),
        trend["intercept"].alias("intercept"),
    )


def merge_station_years(
    spark: SparkSession, readings: TableSource, table: str, delivery: str
) -> DataFrame:
    """Merge a batch of readings into the statistics per station and year, and return the updated statistics.

    The sum and count for each mean are stored at the path ``table``, so late data can be merged without
    rereading earlier batches. ``delivery`` identifies the batch; merging it again is a no-op.
    """
    wind_speed = finite_or_null("avgwindspeed")
    aggregates = [
        F.count("*").alias("records"),
        *_temperature_range_aggs(),
        F.sum(wind_speed).alias("wind_total"),
        F.count(wind_speed).alias("wind_readings"),
    ]
    updates_df = (
        get_dated_readings(as_table(spark, readings, TABLE_SCHEMAS["weather_days"]))
        .groupBy("station_id", "year")
        .agg(*aggregates)
    )
    target_table = KeyedTable(spark, table, updates_df.schema, _MERGE_RULES)
    target_table.merge(updates_df, delivery)
    mean_wind = F.try_divide("wind_total", "wind_readings")
    return (
        target_table.read()
        .withColumn("avg_wind_speed", mean_wind)
        .drop("wind_total", "wind_readings")
    )


def _temperature_range_aggs() -> list[Column]:
    return [
        F.min(finite_or_null("temperaturemin")).alias("min_temperature"),
        F.max(finite_or_null("temperaturemax")).alias("max_temperature"),
    ]


def weather_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly report from the archived weather files."""
    return report_weather_files(
        spark, "weather/", archive=table_path(data_dir, "csv_lines")
    )


def weather_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest temperatures across all readings."""
    return compute_temperature_extremes(load_table(spark, data_dir, "weather_days"))


def weather_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings to a table partitioned by year and read them back with the ``year`` column."""
    return write_partitioned_by_year(
        load_table(spark, data_dir, "weather_days"),
        new_output_path(spark, "weather-by-year"),
    )


def weather_yearly_record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station and date of each year's highest and lowest temperature."""
    return find_extreme_temperature_days(load_table(spark, data_dir, "weather_days"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly low, median and high temperature percentiles, which are robust to outliers."""
    return estimate_temperature_quantiles(load_table(spark, data_dir, "weather_days"))


def weather_station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend in each station's daily maximum temperature."""
    return fit_station_trends(load_table(spark, data_dir, "weather_days"))


def weather_station_year_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build statistics per station and year from the historical batches, then merge in the latest batch."""
    readings = load_table(spark, data_dir, "weather_days")
    (latest_chunk,) = readings.agg(F.max("chunk")).first()
    target_path = new_output_path(spark, "station-years")
    merge_station_years(
        spark,
        readings.filter(F.col("chunk") < F.lit(latest_chunk)),
        target_path,
        "history",
    )
    return merge_station_years(
        spark,
        readings.filter(F.col("chunk") == F.lit(latest_chunk)),
        target_path,
        f"chunk-{latest_chunk}",
    )
