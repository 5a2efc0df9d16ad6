"""DuckDB reference SQL for the ``file_jobs`` queries."""

from gridwright.queries import inputs_sql as sql
from gridwright.queries.hotspots_sql import fitted_cube_ctes
from gridwright.queries.inputs_sql import (
    BOUNDS,
    QUERY_POINT,
    WINDOW,
    box_distance,
    contains,
    holds,
    meets,
)
from gridwright.queries.readers_sql import (
    CLASSIFIED_TRIP_LINES,
    DELIMITED_POINTS,
    DELIMITED_POLYGONS,
    VALID_BOXES,
)

_BOXES = f"(SELECT * EXCLUDE (layer) FROM {VALID_BOXES} WHERE layer = 'boxes')"
_DISTINCT_BOXES = (
    f"(SELECT min(line_id) line_id, {BOUNDS} FROM {_BOXES} GROUP BY {BOUNDS})"
)
_WINDOWS = f"(SELECT min(line_id) window_line_id, {BOUNDS} FROM {VALID_BOXES} WHERE layer = 'windows' GROUP BY ALL)"
_POSITIONS = f"(SELECT min(line_id) line_id, x, y FROM ({DELIMITED_POINTS}) WHERE ok GROUP BY x, y)"
_POLYGONS = f"(SELECT min(line_id) window_line_id, rings FROM ({DELIMITED_POLYGONS}) WHERE ok GROUP BY rings)"
_SHIFTS = "(SELECT range::INT shift FROM range(10))"

HOT_SPOT_REPORT = f"""{fitted_cube_ctes(f"({CLASSIFIED_TRIP_LINES})")}
SELECT row_number() OVER (ORDER BY z DESC, step, cx, cy)::INT place,
    floor(y0 * 100)::INT + cy lat100, floor(x0 * 100)::INT + cx lon100, step - 1 day0, z
FROM scores, extent WHERE z IS NOT NULL QUALIFY place <= 50"""

LINES_IN_WINDOW = f"SELECT b.* FROM {_BOXES} b, {WINDOW} w WHERE {contains('w', 'b')}"

NEAREST_LINES = f"""
SELECT row_number() OVER (ORDER BY dist, line_id)::INT place, line_id, {BOUNDS}, dist, user_data
FROM (SELECT b.*, {box_distance("b", "q")} dist FROM {_BOXES} b, {QUERY_POINT} q) QUALIFY place <= 1000"""

BOXES_PER_SHIFTED_WINDOW = f"""
SELECT shift, b.* FROM {_DISTINCT_BOXES} b JOIN (
    SELECT shift, min_x + shift min_x, min_y + shift min_y, max_x + shift max_x, max_y + shift max_y
    FROM {WINDOW}, {_SHIFTS}) w ON {meets("w", "b")}"""

NEAREST_LINES_PER_SHIFTED_POINT = f"""
SELECT shift, row_number() OVER (PARTITION BY shift ORDER BY dist, line_id)::INT place, line_id, dist
FROM (SELECT shift, line_id, {box_distance("b", "q")} dist
    FROM {_BOXES} b, (SELECT shift, x + shift x, y + shift y FROM {QUERY_POINT}, {_SHIFTS}) q)
QUALIFY place <= 1000"""

POSITIONS_PER_WINDOW = f"""
SELECT w.*, count(p.x) n_points
FROM {_WINDOWS} w LEFT JOIN (SELECT DISTINCT x, y FROM ({DELIMITED_POINTS})) p ON {holds("w", "p")} GROUP BY ALL"""

BOXES_PER_WINDOW = f"""
SELECT w.*, count(b.line_id) n_boxes FROM {_WINDOWS} w LEFT JOIN {_DISTINCT_BOXES} b ON {contains("w", "b")}
GROUP BY ALL"""

WINDOWS_MEETING_BOXES = f"""
SELECT window_line_id, line_id box_line_id FROM {_WINDOWS} w LEFT JOIN {_DISTINCT_BOXES} b ON {meets("w", "b")}"""

POSITIONS_PER_POLYGON = f"""
WITH shapes AS MATERIALIZED {_POLYGONS}
SELECT window_line_id, count(*) FILTER (inside) n_points
FROM shapes LEFT JOIN {sql.point_in_polygon(_POSITIONS, "shapes", "window_line_id")} ON id = window_line_id GROUP BY ALL"""

NEAR_POSITIONS_PER_POSITION = f"""
WITH positions AS MATERIALIZED {_POSITIONS}
SELECT a.*, count(*) n_near FROM positions a JOIN positions b ON b.x BETWEEN a.x - 0.01 AND a.x + 0.01
WHERE {sql.distance("a", "b")} < {sql.NEAR_RADIUS} GROUP BY ALL"""
