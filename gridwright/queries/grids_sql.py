"""DuckDB reference SQL for the ``grids`` queries."""

from gridwright.queries import inputs_sql as sql
from gridwright.queries.inputs_sql import (
    BOUNDS,
    FEATURE_BOXES,
    LANDMARKS,
    POSTAL_WINDOWS,
)


def _equal_grid(extent: str) -> str:
    return f"""(SELECT (i * 9 + j)::INT grid_id, x0 + i * ((x1 - x0) / 8) min_x, y0 + j * ((y1 - y0) / 8) min_y,
        IF(i = 7, x1, x0 + (i + 1) * ((x1 - x0) / 8)) max_x, IF(j = 7, y1, y0 + (j + 1) * ((y1 - y0) / 8)) max_y
        FROM ({extent}) extent(x0, y0, x1, y1), range(8) a(i), range(8) b(j) WHERE x0 IS NOT NULL)"""


def _tag_shapes_sql(id_columns: str, shapes: str, grid: str) -> str:
    return f"""WITH shapes AS MATERIALIZED {shapes}, cells AS MATERIALIZED {grid}
        SELECT {id_columns}, grid_id FROM shapes s JOIN cells g ON {sql.meets("g", "s")}
        UNION ALL SELECT {id_columns}, -1 FROM shapes s ANTI JOIN cells g ON {sql.contains("g", "s")}"""


_EQUAL_GRID = _equal_grid(f"SELECT min(x), min(y), max(x), max(y) FROM {LANDMARKS}")

EQUAL_CELL_LOADS = f"""
SELECT *, n_points / (SELECT count(*) FROM {LANDMARKS}) AS share FROM (
    SELECT g.*, count(point_id) n_points FROM {_EQUAL_GRID} g LEFT JOIN {LANDMARKS} p ON {sql.holds("g", "p")}
    GROUP BY ALL)"""

PACKED_CELLS = f"""
WITH sliced AS (
    SELECT *, 5 * (row_number() OVER (ORDER BY (min_x + max_x) / 2, box_id) - 1) // count(*) OVER () slice
    FROM {FEATURE_BOXES}),
tiled AS (
    SELECT *, 4 * (row_number() OVER (PARTITION BY slice ORDER BY (min_y + max_y) / 2, box_id) - 1)
        // count(*) OVER (PARTITION BY slice) tile
    FROM sliced)
SELECT (slice * 4 + tile)::INT grid_id, count(*) n_boxes,
    min(min_x) min_x, min(min_y) min_y, max(max_x) max_x, max(max_y) max_y
FROM tiled GROUP BY ALL"""

VORONOI_CELLS = f"""
WITH ranked AS (SELECT x, y, row_number() OVER (ORDER BY point_id) - 1 place, count(*) OVER () n FROM {LANDMARKS}),
sites AS (SELECT range::INT grid_id, x, y FROM ranked, range(20) WHERE place = range * n // 20),
assigned AS (
    SELECT grid_id, s.x site_x, s.y site_y, p.x, p.y FROM {LANDMARKS} p, sites s
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {sql.distance("p", "s")}, grid_id) = 1)
SELECT grid_id, site_x, site_y, count(*) n_points, min(x) min_x, min(y) min_y, max(x) max_x, max(y) max_y
FROM assigned GROUP BY ALL"""

TAGGED_POINTS = f"""
SELECT point_id, grid_id FROM {LANDMARKS} p JOIN {_EQUAL_GRID} g ON {sql.holds("g", "p")}
UNION ALL SELECT point_id, -1 FROM {LANDMARKS}"""

_WINDOWS = f"""(SELECT 'box' layer, window_id shape_id, {BOUNDS} FROM {POSTAL_WINDOWS}
    UNION ALL SELECT 'polygon', district_id, {BOUNDS} FROM {sql.polygons("districts")})"""

TAGGED_WINDOWS = _tag_shapes_sql("layer, shape_id", _WINDOWS, _EQUAL_GRID)

TAGGED_BOXES = _tag_shapes_sql("box_id", FEATURE_BOXES, f"({PACKED_CELLS})")

TAGGED_POLYGONS = _tag_shapes_sql(
    "parcel_id",
    sql.polygons("parcels"),
    _equal_grid("SELECT min(min_x), min(min_y), max(max_x), max(max_y) FROM shapes"),
)
