"""DuckDB SQL equivalents of the queries in ``models`` that can be expressed in SQL."""

from gridwright.queries.inputs_sql import LANDMARKS

NEAR_CATEGORIES = f"""
WITH kept AS MATERIALIZED (SELECT point_id, x, y, category FROM {LANDMARKS} WHERE category IS NOT NULL),
sizes AS (SELECT category, count(*) n FROM kept GROUP BY ALL),
pairs AS (
    SELECT a.point_id, a.category, b.category other, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) dist
    FROM kept a JOIN kept b ON b.x BETWEEN a.x - 0.01 AND a.x + 0.01 WHERE a.point_id != b.point_id AND dist < 0.01)
SELECT band::INT band, a.category, b.category other_category, count(point_id) n_pairs,
    count(DISTINCT point_id) / a.n participation,
    (SELECT (max(x) - min(x)) * (max(y) - min(y)) FROM kept) * count(point_id)
        / nullif(a.n * (b.n - (a.category = b.category)::INT), 0) k
FROM range(1, 9) bands(band) CROSS JOIN sizes a CROSS JOIN sizes b
LEFT JOIN pairs p ON p.category = a.category AND p.other = b.category AND dist < band / 4096
GROUP BY band, a.category, b.category, a.n, b.n"""
