"""DuckDB SQL equivalents of the queries in ``selections``."""

from gridwright.queries import inputs_sql as sql
from gridwright.queries.inputs_sql import FEATURE_BOXES, LANDMARKS, QUERY_POINT, WINDOW

_PARCELS = sql.polygons("parcels")
_BOX_COLUMNS = "b.min_x, b.min_y, b.max_x, b.max_y"

POINTS_IN_WINDOW = f"SELECT point_id, x, y, user_data FROM {LANDMARKS} p, {WINDOW} w WHERE {sql.holds('w', 'p')}"

POINTS_IN_CIRCLE = f"""
SELECT point_id, {sql.distance("p", "c")} dist, dist < 1 inside FROM {LANDMARKS} p, (SELECT -84 x, 34 y) c
WHERE dist <= 1"""

BOXES_IN_WINDOW = f"SELECT box_id, {_BOX_COLUMNS}, user_data FROM {FEATURE_BOXES} b, {WINDOW} w WHERE {sql.contains('w', 'b')}"

BOXES_MEETING_WINDOW = f"""
SELECT box_id, {_BOX_COLUMNS}, user_data FROM {FEATURE_BOXES} b, {WINDOW} w WHERE {sql.meets("w", "b")}"""

POLYGONS_IN_WINDOW = f"SELECT parcel_id, rings, user_data FROM {_PARCELS} b, {WINDOW} w WHERE {sql.contains('w', 'b')}"

POLYGON_BOUNDS_MEETING_WINDOW = f"SELECT parcel_id, {_BOX_COLUMNS} FROM {_PARCELS} b, {WINDOW} w WHERE {sql.meets('w', 'b')}"

POLYGONS_MEETING_WINDOW = f"""
SELECT parcel_id, user_data FROM parcels WHERE parcel_id IN (
    SELECT id FROM {sql.edges("parcels", "parcel_id")} e, {WINDOW} w
    GROUP BY id HAVING {sql.polygon_meets_window("w")})"""

NEAREST_POINTS = f"""
SELECT row_number() OVER (ORDER BY dist, point_id)::INT place, *
FROM (SELECT point_id, p.x, p.y, {sql.distance("p", "q")} dist, user_data FROM {LANDMARKS} p, {QUERY_POINT} q)
QUALIFY place <= 1000"""

NEAREST_BOXES = f"""
SELECT row_number() OVER (ORDER BY dist, box_id)::INT place, *
FROM (SELECT box_id, {sql.box_distance("b", "q")} dist FROM {FEATURE_BOXES} b, {QUERY_POINT} q) QUALIFY place <= 1000"""

NEAREST_POLYGONS = f"""
SELECT row_number() OVER (ORDER BY round(dist, 10), id)::INT place, id parcel_id, dist
FROM {sql.polygon_distances(QUERY_POINT, "parcels", "parcel_id")} QUALIFY place <= 1000"""
