"""DuckDB SQL reference queries for :mod:`tallymill.plans.primes`, using trial division."""

_FACTORED_CTE = """
integers AS (SELECT range_id, unnest(range(first_n, last_n::BIGINT + 1)) AS n FROM number_ranges),
primes AS (
    SELECT p FROM range(2, 46341) t(p)
    WHERE NOT EXISTS (SELECT 1 FROM range(2, 216) u(d) WHERE d < p AND p % d = 0)
),
powers AS (SELECT p, pow(p, e)::BIGINT AS power FROM (SELECT p, unnest(range(1, 31)) AS e FROM primes)
           WHERE pow(p, e) < 2147483648),
small AS (
    SELECT n, list(p ORDER BY p) AS small, n // product(p)::BIGINT AS rest
    FROM (SELECT DISTINCT n FROM integers WHERE n > 1) JOIN powers ON n % power = 0 GROUP BY n
),
factored AS (
    SELECT range_id, n::INT AS n,
           (CASE WHEN n < 2 THEN [1] WHEN small IS NULL THEN [n] WHEN rest > 1 THEN small || [rest]
                 ELSE small END)::INT[] AS factors
    FROM integers LEFT JOIN small USING (n)
)"""

FACTOR_TABLE = f"WITH {_FACTORED_CTE} SELECT * FROM factored"

DISTINCT_FACTORS = f"""
WITH {_FACTORED_CTE}
SELECT factor, row_number() OVER (ORDER BY factor) AS position
FROM (SELECT DISTINCT unnest(factors) AS factor FROM factored)
"""

RANGE_SUMMARY = f"""
WITH {_FACTORED_CTE}
SELECT range_id, count(DISTINCT n) AS numbers, count(*) FILTER (n = factor AND n > 1) AS primes,
       count(DISTINCT factor) FILTER (n > 1) AS distinct_factors, max(factor) FILTER (n > 1) AS largest_factor
FROM number_ranges LEFT JOIN (SELECT range_id, n, unnest(factors) AS factor FROM factored) USING (range_id)
GROUP BY range_id
"""
