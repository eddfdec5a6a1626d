"""DuckDB reference queries for :mod:`tallymill.plans.features`."""

FEATURE_VECTORS = """
SELECT point_id, if(isfinite(a) AND isfinite(b) AND isfinite(c), [a, b, c], NULL) AS features,
       if(isfinite(a), [], ['a']) || if(isfinite(b), [], ['b']) || if(isfinite(c), [], ['c']) AS invalid_columns
FROM points_3d
"""

SCALED_POINTS = """
SELECT point_id,
       coalesce((a - min(a) OVER ()) / nullif(max(a) OVER () - min(a) OVER (), 0), 0.5) AS a_scaled,
       coalesce((b - min(b) OVER ()) / nullif(max(b) OVER () - min(b) OVER (), 0), 0.5) AS b_scaled,
       coalesce((c - min(c) OVER ()) / nullif(max(c) OVER () - min(c) OVER (), 0), 0.5) AS c_scaled
FROM points_3d WHERE isfinite(a) AND isfinite(b) AND isfinite(c)
"""

LABEL_INDICES = """
SELECT point_id, label, label_num
FROM points_2d LEFT JOIN (
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS label_num
    FROM points_2d WHERE label IS NOT NULL GROUP BY label
) USING (label)
"""

CATEGORY_DICTIONARIES = """
SELECT column_name, value, count(*) AS occurrences,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS value_index
FROM order_lines UNPIVOT (value FOR column_name IN (status, productline, productcode, customername))
GROUP BY column_name, value
"""
