"""DuckDB SQL equivalents of the predefined queries in :mod:`tallymill.plans.statements`."""

from tallymill.plans.retail_sql import TOP_DAYS, DATED_LINES_CTE
from tallymill.plans.revenue_sql import REVENUE_CTE

TOP_DAYS_ROUNDED = (
    f"SELECT orderdate, round(total_sales, 2) AS total_sales FROM ({TOP_DAYS})"
)

DEAL_SALES_VS_REVENUE = f"""
WITH {DATED_LINES_CTE}, {REVENUE_CTE},
deal_sales AS (
    SELECT year_id AS year,
           CASE dealsize WHEN 'S' THEN 'small' WHEN 'M' THEN 'medium' WHEN 'L' THEN 'large' ELSE 'unknown' END
               AS deal_size,
           count(*) AS lines, round(fsum(value), 2) AS order_sales
    FROM valued WHERE year_id IS NOT NULL GROUP BY ALL
)
SELECT year, deal_size, lines, order_sales, shop_takings
FROM deal_sales FULL JOIN (SELECT year, sum(euros)::BIGINT AS shop_takings FROM takings GROUP BY year) USING (year)
"""
