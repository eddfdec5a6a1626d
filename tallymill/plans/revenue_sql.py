"""DuckDB SQL equivalents of the queries in :mod:`tallymill.plans.revenue`."""

REVENUE_CTE = """
takings AS (SELECT shop_id, year, euros FROM revenue_main UNION ALL SELECT shop_id, year, euros FROM revenue_extra)"""

SINGLE_SOURCE_FINDINGS = """
(SELECT 'year_2019' AS finding, * FROM revenue_main WHERE year = 2019 ORDER BY shop_id, euros LIMIT 1)
UNION ALL
(SELECT 'highest', * FROM revenue_main ORDER BY euros DESC, year, shop_id LIMIT 1)
"""

MULTI_SOURCE_FINDINGS = f"""
WITH {REVENUE_CTE},
totals AS (SELECT year, sum(euros)::BIGINT AS total_euros FROM takings GROUP BY year)
SELECT 'year_2019' AS finding, * FROM totals WHERE year = 2019
UNION ALL
(SELECT 'highest', * FROM totals ORDER BY total_euros DESC, year LIMIT 1)
"""

SHOP_YEAR_TOTALS = f"""
WITH {REVENUE_CTE}
SELECT shop_id, year, count(*) AS records, sum(euros)::BIGINT AS total_euros FROM takings GROUP BY shop_id, year
"""

SHOP_REPORT = f"""
SELECT shop_id, max(total_euros) FILTER (year = 2019) AS euros_2019,
       first(year ORDER BY total_euros DESC, year) AS best_year, max(total_euros) AS best_euros
FROM ({SHOP_YEAR_TOTALS}) GROUP BY shop_id
"""
