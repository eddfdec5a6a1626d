"""DuckDB SQL equivalents of the queries in :mod:`tallymill.plans.weather`."""

from tallymill.plans.ingest_sql import PARSED_LINES_CTE

# Readings with a year column added and non-finite measurements replaced with null.
READINGS_CTE = """
readings AS (
    SELECT station_id, date, year(date)::INT AS year,
           if(isfinite(temperaturemin), temperaturemin, NULL) AS low,
           if(isfinite(temperaturemax), temperaturemax, NULL) AS high,
           if(isfinite(avgwindspeed), avgwindspeed, NULL) AS wind
    FROM weather_days
)"""

# Yearly statistics over ``readings``. The mean wind speed is rounded using integer arithmetic in units of 10**-12.
YEARLY_STATS_CTE = """
yearly_sums AS (
    SELECT year, count(year) AS records, min(low) AS min_temperature, max(high) AS max_temperature,
           sum((wind::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT) AS total,
           count(wind)::HUGEINT * 10000000000 AS step
    FROM readings GROUP BY year
),
yearly_figures AS (
    SELECT year, records, min_temperature, max_temperature,
           sign(total) * (abs(total) // step + (2 * (abs(total) % step) + abs(total) // step % 2 > step)::INT)
               / 100 AS avg_wind_speed
    FROM yearly_sums
)"""

YEARLY_REPORT = f"""
WITH {PARSED_LINES_CTE},
readings AS (
    SELECT year(as_date[2])::INT AS year, as_double[3] AS low, as_double[4] AS high, as_double[7] AS wind
    FROM parsed_lines WHERE starts_with(path, 'weather/') AND is_record
), {YEARLY_STATS_CTE}
SELECT year, max_temperature, min_temperature, records, avg_wind_speed FROM yearly_figures ORDER BY year NULLS FIRST
"""

TEMPERATURE_EXTREMES = f"""
WITH {READINGS_CTE}
SELECT min(low) AS lowest_minimum, min(high) AS lowest_maximum, max(high) AS highest_maximum FROM readings
"""

READINGS_WITH_YEAR = "SELECT *, year(date)::INT AS year FROM weather_days"

EXTREME_TEMPERATURE_DAYS = f"""
WITH {READINGS_CTE}
SELECT year, 'hottest' AS extreme, station_id, date, high AS temperature
FROM readings WHERE date IS NOT NULL AND high IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year ORDER BY high DESC, date, station_id) = 1
UNION ALL
SELECT year, 'coldest', station_id, date, low
FROM readings WHERE date IS NOT NULL AND low IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year ORDER BY low, date, station_id) = 1
"""

STATION_TRENDS = f"""
WITH {READINGS_CTE}
SELECT station_id, count(*) AS readings,
       if(count(DISTINCT date) > 1, regr_slope(high, t), NULL) AS slope_per_year,
       if(count(DISTINCT date) > 1, regr_intercept(high, t), NULL) AS intercept
FROM (SELECT *, (date - DATE '2015-01-01') / 365.25::DOUBLE AS t FROM readings)
WHERE date IS NOT NULL AND high IS NOT NULL
GROUP BY station_id
"""

STATION_YEARLY_STATS = f"""
WITH {READINGS_CTE}
SELECT station_id, year, count(*) AS records, min(low) AS min_temperature, max(high) AS max_temperature,
       avg(wind) AS avg_wind_speed
FROM readings WHERE date IS NOT NULL GROUP BY station_id, year
"""
