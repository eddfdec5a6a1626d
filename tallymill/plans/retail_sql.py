"""DuckDB SQL reference queries for :mod:`tallymill.plans.retail`."""

from tallymill.plans.ingest_sql import PARSED_LINES_CTE

# ``valued``: order lines with a finite value. ``dated``: those with a non-empty ``orderdate``, parsed into ``day``.
DATED_LINES_CTE = r"""
valued AS (
    SELECT *, quantityordered * priceeach AS value FROM order_lines WHERE isfinite(quantityordered * priceeach)
),
dated AS (
    SELECT *, if(regexp_full_match(orderdate, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d'),
                 try_strptime(orderdate, '%m/%d/%Y %H:%M')::DATE, NULL) AS day
    FROM valued WHERE orderdate <> ''
)"""

TOP_DAYS_IN_FILES = f"""
WITH {PARSED_LINES_CTE},
totals AS (
    SELECT fields[6] AS orderdate, fsum(as_int[2] * as_double[3]) AS total_sales
    FROM parsed_lines
    WHERE starts_with(path, 'orders/') AND is_record AND fields[6] IS NOT NULL AND isfinite(as_int[2] * as_double[3])
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(total_sales * 100) DESC, orderdate)::INT AS position, orderdate, total_sales
FROM totals QUALIFY position <= 10
"""

TOP_DAYS = f"""
WITH {DATED_LINES_CTE}
SELECT row_number() OVER (ORDER BY round(fsum(value) * 100) DESC, orderdate)::INT AS position,
       orderdate, fsum(value) AS total_sales
FROM dated GROUP BY orderdate QUALIFY position <= 10
"""

TOP_DAYS_BY_LARGEST_LINE = f"""
WITH {DATED_LINES_CTE}
SELECT row_number() OVER (ORDER BY round(max(value) * 100) DESC, orderdate)::INT AS position,
       orderdate, max(value) AS largest_line
FROM dated GROUP BY orderdate QUALIFY position <= 10
"""

TOP_DAYS_PER_PRODUCT_LINE = f"""
WITH {DATED_LINES_CTE}
SELECT productline,
       row_number() OVER (PARTITION BY productline ORDER BY round(fsum(value) * 100) DESC, orderdate)::INT AS position,
       orderdate, fsum(value) AS total_sales
FROM dated GROUP BY productline, orderdate QUALIFY position <= 10
"""

TOP_CUSTOMERS_PER_YEAR = f"""
WITH {DATED_LINES_CTE}
SELECT year_id,
       row_number() OVER (PARTITION BY year_id ORDER BY round(fsum(value) * 100) DESC, customername)::INT AS position,
       customername, count(*) AS lines, fsum(value) AS total_sales
FROM valued WHERE year_id IS NOT NULL AND customername IS NOT NULL
GROUP BY year_id, customername QUALIFY position <= 10
"""

RANKED_DAYS = f"""
WITH {DATED_LINES_CTE}
SELECT day,
       if(day IS NULL, NULL, row_number() OVER (ORDER BY day IS NULL, round(fsum(value) * 100) DESC, day))::INT
           AS position,
       count(*) AS lines, fsum(value) AS total_sales, max(value) AS largest_line
FROM dated GROUP BY day
"""

SALES_FORECAST = f"""
WITH {DATED_LINES_CTE},
daily AS (
    SELECT productline, day, max(day) OVER () AS last_day, fsum(value) AS total
    FROM dated WHERE day IS NOT NULL AND productline IS NOT NULL GROUP BY productline, day
),
trends AS (
    SELECT productline, last_day, regr_slope(total, day - last_day) AS slope,
           regr_intercept(total, day - last_day) AS intercept
    FROM daily GROUP BY productline, last_day HAVING count(*) > 1
)
SELECT productline, last_day + ahead::INT AS day, intercept + slope * ahead AS predicted_sales
FROM (SELECT *, unnest(range(1, 31)) AS ahead FROM trends)
"""
