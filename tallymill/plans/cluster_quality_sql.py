"""DuckDB reference query for the exact label silhouette scores in :mod:`tallymill.plans.cluster_quality`."""

LABEL_SILHOUETTES = """
WITH scaled AS (
    SELECT label,
           coalesce((a - min(a) OVER ()) / nullif(max(a) OVER () - min(a) OVER (), 0), 0.5) AS a,
           coalesce((b - min(b) OVER ()) / nullif(max(b) OVER () - min(b) OVER (), 0), 0.5) AS b
    FROM points_2d WHERE isfinite(a) AND isfinite(b)
),
groups AS (
    SELECT label AS name, count(*) AS size, avg(a) AS mean_a, avg(b) AS mean_b, var_pop(a) + var_pop(b) AS variance
    FROM scaled WHERE label IS NOT NULL GROUP BY label
),
measured AS (
    SELECT label,
           (pow(a - mean_a, 2) + pow(b - mean_b, 2) + variance) * size / nullif(size - 1, 0) AS own,
           (SELECT min(pow(a - g.mean_a, 2) + pow(b - g.mean_b, 2) + g.variance) FROM groups g WHERE g.name <> label)
               AS other
    FROM scaled JOIN groups ON name = label
),
scored AS (
    SELECT label, CASE WHEN other IS NULL THEN NULL WHEN own IS NULL OR own = other THEN 0
                       ELSE (other - own) / greatest(own, other) END AS score
    FROM measured
)
SELECT label, count(*) AS points, avg(score) AS silhouette, (SELECT avg(score) FROM scored) AS overall_silhouette
FROM scored GROUP BY label
"""
