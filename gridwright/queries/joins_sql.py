"""DuckDB SQL equivalents of the queries in ``joins``."""

from gridwright.queries import inputs_sql as sql
from gridwright.queries.inputs_sql import (
    FEATURE_BOXES,
    LANDMARKS,
    NEAR_RADIUS,
    POSTAL_WINDOWS,
    QUERY_POINTS,
)

_PARCELS = sql.polygons("parcels")
_DISTRICTS = sql.polygons("districts")

POINTS_IN_WINDOWS = f"SELECT window_id, point_id FROM {POSTAL_WINDOWS} w JOIN {LANDMARKS} p ON {sql.holds('w', 'p')}"

BOXES_IN_WINDOWS = f"""
SELECT window_id, box_id FROM {POSTAL_WINDOWS} w JOIN {FEATURE_BOXES} b ON {sql.contains("w", "b")}"""

BOXES_MEETING_WINDOWS = f"""
SELECT window_id, box_id FROM {POSTAL_WINDOWS} w JOIN {FEATURE_BOXES} b ON {sql.meets("w", "b")}"""

POINTS_IN_DISTRICTS = f"""
SELECT id district_id, point_id FROM {sql.point_in_polygon(LANDMARKS, "districts", "district_id")} JOIN {LANDMARKS} USING (x, y)
WHERE inside"""

POINTS_IN_DISTRICT_BOUNDS = f"""
SELECT district_id, point_id FROM {_DISTRICTS} w JOIN {LANDMARKS} p ON {sql.holds("w", "p")}"""

POSITIONS_PER_DISTRICT_SHAPE = f"""
SELECT district_id, count(*) FILTER (inside) n_positions
FROM (SELECT min(district_id) district_id FROM {_DISTRICTS} GROUP BY rings)
LEFT JOIN {sql.point_in_polygon(LANDMARKS, "districts", "district_id")} ON id = district_id GROUP BY ALL"""

MEETING_POLYGON_BOUNDS = f"SELECT district_id, parcel_id FROM {_DISTRICTS} w JOIN {_PARCELS} b ON {sql.meets('w', 'b')}"

NEAR_POINTS = f"""
SELECT query_id, point_id, {sql.distance("p", "q")} dist FROM {QUERY_POINTS} q, {LANDMARKS} p WHERE dist < {NEAR_RADIUS}"""

POINTS_IN_SQUARES = f"""
SELECT query_id, point_id FROM {QUERY_POINTS} q JOIN {LANDMARKS} p
ON p.x BETWEEN q.x - {NEAR_RADIUS} AND q.x + {NEAR_RADIUS} AND p.y BETWEEN q.y - {NEAR_RADIUS} AND q.y + {NEAR_RADIUS}"""

NEAR_POSITION_SETS = f"""
WITH positions AS (SELECT min(point_id) point_id, x, y FROM {LANDMARKS} GROUP BY x, y)
SELECT a.*, count(*) n_near, list(b.point_id ORDER BY b.point_id) near_ids
FROM positions a JOIN positions b ON b.x BETWEEN a.x - 0.01 AND a.x + 0.01
WHERE {sql.distance("a", "b")} < {NEAR_RADIUS} GROUP BY ALL"""

BOXES_MEETING_CIRCLES = f"""
SELECT query_id, box_id, {sql.box_distance("b", "q")} dist FROM {QUERY_POINTS} q, {FEATURE_BOXES} b
WHERE dist <= {NEAR_RADIUS}"""

OVERLAPPING_BOXES = f"""
SELECT a.box_id, b.box_id other_id,
    CASE WHEN {sql.contains("a", "b")} AND {sql.contains("b", "a")} THEN 'equal'
        WHEN {sql.contains("a", "b")} THEN 'contains'
        WHEN {sql.contains("b", "a")} THEN 'within' ELSE 'meets' END relation,
    (least(a.max_x, b.max_x) - greatest(a.min_x, b.min_x)) * (least(a.max_y, b.max_y) - greatest(a.min_y, b.min_y))
        overlap_area
FROM {FEATURE_BOXES} a JOIN {FEATURE_BOXES} b ON {sql.meets("a", "b")} WHERE a.box_id < b.box_id"""

UNCOVERED_POINTS = f"SELECT point_id, x, y FROM {LANDMARKS} ANTI JOIN ({POINTS_IN_WINDOWS}) USING (point_id)"

POINTS_PER_WINDOW = f"""
SELECT window_id, count(point_id) n_points, count(DISTINCT (x, y)) FILTER (point_id IS NOT NULL) n_positions
FROM {POSTAL_WINDOWS} w LEFT JOIN {LANDMARKS} p ON {sql.holds("w", "p")} GROUP BY window_id"""

POLYGONS_PER_WINDOW = f"""
SELECT window_id, count(*) FILTER (contained) n_contained, count(*) FILTER (meeting) n_meeting
FROM {POSTAL_WINDOWS} LEFT JOIN (
    SELECT window_id, bool_and({sql.contains("w", "e")}) contained, {sql.polygon_meets_window("w")} meeting
    FROM {POSTAL_WINDOWS} w JOIN {sql.edges("parcels", "parcel_id")} e ON {sql.meets("w", "e")}
    GROUP BY window_id, id) USING (window_id)
GROUP BY window_id"""

POINTS_PER_COUNTY = f"""
SELECT county_id, county_name, count(*) FILTER (inside) n_inside, count(*) FILTER (on_edge) n_on_edge
FROM {sql.polygons("counties")}
LEFT JOIN ({sql.point_in_polygon(LANDMARKS, "counties", "county_id")} JOIN {LANDMARKS} USING (x, y)) ON id = county_id
GROUP BY ALL"""

FIVE_NEAREST_POINTS = f"""
SELECT query_id, generate_subscripts(best, 1)::INT place, unnest(best).point_id point_id, unnest(best).dist dist
FROM (SELECT query_id, min({{dist: {sql.distance("p", "q")}, point_id: point_id}}, 5) best
    FROM {QUERY_POINTS} q, {LANDMARKS} p GROUP BY query_id)"""

NEAREST_POLYGON = f"""
SELECT query_id, parcel_id, dist FROM {QUERY_POINTS} LEFT JOIN (
    SELECT x, y, min(id) parcel_id, min(dist) dist FROM (
        SELECT * FROM {sql.polygon_distances(QUERY_POINTS, "parcels", "parcel_id")}
        QUALIFY dist <= min(dist) OVER (PARTITION BY x, y) + 1e-12)
    GROUP BY x, y) USING (x, y)"""

POINTS_IN_THREE_LAYERS = f"""
SELECT 'box' layer, window_id shape_id, point_id FROM {POSTAL_WINDOWS} LEFT JOIN ({POINTS_IN_WINDOWS}) USING (window_id)
UNION ALL
SELECT 'polygon', district_id, point_id FROM {_DISTRICTS} LEFT JOIN ({POINTS_IN_DISTRICTS}) USING (district_id)
UNION ALL
SELECT 'circle', query_id, point_id FROM {QUERY_POINTS} LEFT JOIN ({NEAR_POINTS}) USING (query_id)"""
