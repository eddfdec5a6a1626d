"""DuckDB reference queries for :mod:`tallymill.plans.comparison`."""

_SIDES_CTE = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY case_id, side ORDER BY v1, v2, v3 NULLS FIRST)::INT AS position
    FROM comparison_tuples
),
candidates AS (SELECT * FROM numbered WHERE side = 'candidate'),
firsts AS (SELECT * FROM numbered WHERE side = 'first'),
seconds AS (SELECT * FROM numbered WHERE side = 'second')"""

# True when the candidate tuple c and the expected tuple e both exist and match within tolerance.
_ALL_CLOSE_CONDITION = "c.side IS NOT NULL AND e.side IS NOT NULL AND " + " AND ".join(
    f"coalesce(abs(e.{v} - c.{v}) / if(c.{v} = 0, 1, abs(c.{v})) < 0.1, c.{v} IS NULL AND e.{v} IS NULL)"
    for v in ("v1", "v2", "v3")
)

PAIR_REPORT = f"""
WITH {_SIDES_CTE}
SELECT case_id, position,
       if(isfinite(c.v1), floor(1000 * c.v1 + 0.5) / 1000, NULL) AS candidate_v1,
       if(isfinite(e.v1), floor(1000 * e.v1 + 0.5) / 1000, NULL) AS reference_v1,
       {_ALL_CLOSE_CONDITION} AS all_close
FROM candidates c FULL JOIN firsts e USING (case_id, position)
"""

MATCH_RESULTS = f"""
WITH {_SIDES_CTE},
unlike_first AS (
    SELECT case_id FROM candidates c FULL JOIN firsts e USING (case_id, position) WHERE NOT ({_ALL_CLOSE_CONDITION})
),
unlike_second AS (
    SELECT case_id FROM candidates c FULL JOIN seconds e USING (case_id, position) WHERE NOT ({_ALL_CLOSE_CONDITION})
),
cases AS (
    SELECT case_id, count(*) FILTER (side = 'candidate') AS candidate_size,
           case_id NOT IN (FROM unlike_first) AS matches_first, case_id NOT IN (FROM unlike_second) AS matches_second
    FROM comparison_tuples GROUP BY case_id
)
SELECT *, matches_first OR matches_second AS passed FROM cases
"""
