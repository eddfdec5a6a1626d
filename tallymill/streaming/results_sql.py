"""DuckDB reference queries for the final results of streaming jobs that have no batch equivalent."""

from tallymill.plans.ingest_sql import VALIDATED_ORDER_LINES_CTE
from tallymill.plans.regression_sql import OLS_FIT_EXPRS, SAMPLES_CTE
from tallymill.plans.retail_sql import DATED_LINES_CTE
from tallymill.plans.vocabulary_sql import WORDS_CTE
from tallymill.plans.weather_sql import READINGS_CTE, YEARLY_STATS_CTE

TOP_DAYS_AFTER_EACH_CHUNK = f"""
WITH {DATED_LINES_CTE}
SELECT published.chunk,
       row_number() OVER (PARTITION BY published.chunk ORDER BY round(fsum(value) * 100) DESC, orderdate)::INT
           AS position,
       orderdate, fsum(value) AS total_sales
FROM (SELECT DISTINCT chunk FROM order_lines) published JOIN dated ON dated.chunk <= published.chunk
GROUP BY published.chunk, orderdate QUALIFY position <= 10
"""

DAILY_TOTALS = f"""
WITH {DATED_LINES_CTE}
SELECT orderdate, count(*) AS lines, fsum(value) AS total_sales FROM dated GROUP BY orderdate
"""

RECONCILED_TOTALS = f"""
SELECT orderdate, total_sales AS stream_total, total_sales AS batch_total, true AS agrees FROM ({DAILY_TOTALS})
"""

DEDUPLICATED_TOTALS = f"""
WITH {DATED_LINES_CTE}
SELECT orderdate, count(*) AS lines, fsum(value) AS total_sales
FROM (SELECT DISTINCT * EXCLUDE (chunk) FROM dated) GROUP BY orderdate
"""

ON_TIME_AND_LATE_TOTALS = f"""
WITH {DATED_LINES_CTE},
horizons AS (
    SELECT chunk, max(max(day)) OVER (ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM dated GROUP BY chunk
)
SELECT day, count(*) FILTER (NOT is_late) AS on_time_lines, fsum(if(is_late, 0, value)) AS on_time_sales,
       count(*) FILTER (is_late) AS late_lines, fsum(if(is_late, value, 0)) AS late_sales
FROM (SELECT *, coalesce(horizon - day > 31, false) AS is_late FROM dated JOIN horizons USING (chunk))
WHERE day IS NOT NULL GROUP BY day
"""

INGESTED_RECORD_COUNTS = f"""
WITH {VALIDATED_ORDER_LINES_CTE}
SELECT path, count(*) FILTER (verdict = 'valid') AS loaded, count(*) FILTER (verdict <> 'valid') AS quarantined,
       coalesce(sum(as_int[2]) FILTER (verdict = 'valid'), 0)::BIGINT AS total_quantity
FROM judged WHERE is_record GROUP BY path
"""

YEARLY_WEATHER = f"WITH {READINGS_CTE}, {YEARLY_STATS_CTE} SELECT * FROM yearly_figures WHERE year IS NOT NULL"

WORD_COUNTS = (
    f"WITH {WORDS_CTE} SELECT word, count(*) AS occurrences FROM words GROUP BY word"
)

LEAST_SQUARES_LINE = (
    f"WITH {SAMPLES_CTE} SELECT count(*) AS samples, {OLS_FIT_EXPRS} FROM samples"
)

LEAST_SQUARES_PREDICTIONS = f"""
WITH line AS ({LEAST_SQUARES_LINE})
SELECT *, if(isfinite(x), (SELECT intercept FROM line) + (SELECT slope FROM line) * x, NULL) AS prediction
FROM x_inputs
"""
