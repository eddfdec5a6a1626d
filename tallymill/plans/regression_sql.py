"""DuckDB SQL reference queries for the closed-form results of :mod:`tallymill.plans.regression`."""

SAMPLES_CTE = (
    "samples AS (SELECT * FROM xy_samples WHERE isfinite(x) AND isfinite(label))"
)

# Aggregate expressions for the slope and intercept of a linear fit with penalty p and L1 ratio s.
_LINEAR_FIT_TEMPLATE = """
    CASE WHEN min(x) = max(x) OR min(label) = max(label) THEN 0
         ELSE sign(corr(label, x)) * greatest(abs(corr(label, x)) - {p} * {s} / stddev_pop(label), 0)
              / (1 + {p} * (1 - {s}) / stddev_pop(label)) * stddev_pop(label) / stddev_pop(x) END AS slope,
    avg(label) - slope * avg(x) AS intercept"""
OLS_FIT_EXPRS = _LINEAR_FIT_TEMPLATE.format(p=0, s=0)
_ELASTIC_NET_FIT_EXPRS = _LINEAR_FIT_TEMPLATE.format(p=0.3, s=0.8)
_GRID_FIT_EXPRS = _LINEAR_FIT_TEMPLATE.format(p="penalty", s="l1_share")

LEAST_SQUARES_SUMMARY = f"""
WITH {SAMPLES_CTE},
line AS (SELECT count(*) AS samples, {OLS_FIT_EXPRS} FROM samples)
SELECT *, (SELECT sqrt(avg(pow(label - intercept - slope * x, 2))) FROM samples) AS rmse,
       (SELECT if(min(label) < max(label), 1 - avg(pow(label - intercept - slope * x, 2)) / var_pop(label), NULL)
        FROM samples) AS r2
FROM line
"""

ELASTIC_NET_AD_HOC_PREDICTIONS = f"""
WITH {SAMPLES_CTE},
line AS (SELECT {_ELASTIC_NET_FIT_EXPRS} FROM samples)
SELECT *, intercept + slope * x AS prediction
FROM (SELECT unnest([1, 2, 3]) AS input_no, unnest([-0.5, 3.14, 7.5]::DOUBLE[]) AS x, slope, intercept FROM line)
"""

ELASTIC_NET_PREDICTIONS = f"""
WITH {SAMPLES_CTE},
line AS (SELECT {_ELASTIC_NET_FIT_EXPRS} FROM samples)
SELECT *, if(isfinite(x), (SELECT intercept FROM line) + (SELECT slope FROM line) * x, NULL) AS prediction
FROM x_inputs
"""

HOLDOUT_ERRORS = f"""
WITH {SAMPLES_CTE},
marked AS (SELECT *, if((sample_id % 10 + 10) % 10 < 7, 'train', 'test') AS split FROM samples),
lines AS (
    SELECT 'least_squares' AS model, {OLS_FIT_EXPRS} FROM marked WHERE split = 'train'
    UNION ALL
    SELECT 'elastic_net', {_ELASTIC_NET_FIT_EXPRS} FROM marked WHERE split = 'train'
)
SELECT model, split, count(*) AS samples, sqrt(avg(pow(label - intercept - slope * x, 2))) AS rmse,
       avg(abs(label - intercept - slope * x)) AS mae
FROM (SELECT *, unnest(['least_squares', 'elastic_net']) AS model FROM marked) JOIN lines USING (model)
WHERE slope IS NOT NULL GROUP BY model, split
"""

CROSS_VALIDATED_GRID = f"""
WITH {SAMPLES_CTE},
by_fold AS (SELECT *, (sample_id % 5 + 5) % 5 AS own_fold, unnest(range(5)) AS fold FROM samples),
by_penalty AS (SELECT *, unnest([0.03, 0.1, 0.3, 1]::DOUBLE[]) AS penalty FROM by_fold),
trials AS (SELECT *, unnest([0, 0.8, 1]::DOUBLE[]) AS l1_share FROM by_penalty),
lines AS (
    SELECT penalty, l1_share, fold, {_GRID_FIT_EXPRS} FROM trials WHERE fold <> own_fold GROUP BY penalty, l1_share, fold
),
errors AS (
    SELECT row_number() OVER (ORDER BY penalty, l1_share)::INT AS setting, penalty, l1_share,
           sqrt(favg(pow(label - intercept - slope * x, 2))) AS rmse
    FROM trials JOIN lines USING (penalty, l1_share, fold) WHERE fold = own_fold GROUP BY penalty, l1_share
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 12), setting) = 1 AS best FROM errors
"""
