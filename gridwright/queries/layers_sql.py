"""DuckDB SQL equivalents of the queries in ``layers``."""

from gridwright.queries import inputs_sql as sql
from gridwright.queries.inputs_sql import BOUNDS, FEATURE_BOXES, LANDMARKS, NEAR_RADIUS

CIRCLES_AROUND_POINTS = f"""
SELECT point_id, x, y, {NEAR_RADIUS} radius, x - radius min_x, y - radius min_y, x + radius max_x, y + radius max_y
FROM {LANDMARKS}"""

CIRCLES_FROM_BOXES = f"""
SELECT box_id, min_x + radius x, min_y + radius y, radius
FROM (SELECT *, (max_x - min_x) / 2 radius FROM {FEATURE_BOXES})"""

POLYGON_BOUNDS = f"SELECT parcel_id, {BOUNDS} FROM {sql.polygons('parcels')}"

LAYER_EXTENTS = " UNION ALL ".join(
    f"""SELECT '{layer}' layer, count(*) n_shapes, (SELECT count(*) FROM {table}) - count(*) n_skipped,
        min(min_x) min_x, min(min_y) min_y, max(max_x) max_x, max(max_y) max_y FROM ({shapes})"""
    for layer, table, shapes in [
        (
            "points",
            "landmarks",
            f"SELECT x min_x, y min_y, x max_x, y max_y FROM {LANDMARKS}",
        ),
        ("circles", "landmarks", CIRCLES_AROUND_POINTS),
        ("boxes", "feature_boxes", FEATURE_BOXES),
        ("polygons", "parcels", POLYGON_BOUNDS),
    ]
)

DISTINCT_POSITIONS = f"SELECT min(point_id) point_id, x, y, count(*) n_points FROM {LANDMARKS} GROUP BY x, y"

EXTREME_BOXES = " UNION ALL ".join(
    f"""(SELECT '{side}' side, '{extreme}' extreme, box_id, {side} coordinate FROM {FEATURE_BOXES}
        ORDER BY {side} {direction}, box_id LIMIT 1)"""
    for side in BOUNDS.split(", ")
    for extreme, direction in [("lowest", "ASC"), ("highest", "DESC")]
)

POLYGON_STATUS = f"""
WITH sides AS {sql.edges("parcels", "parcel_id")},
crossing AS (
    SELECT id FROM sides e JOIN sides f USING (id)
    WHERE {sql.orientation("e", "f.x1", "f.y1")} * {sql.orientation("e", "f.x2", "f.y2")} < 0
        AND {sql.orientation("f", "e.x1", "e.y1")} * {sql.orientation("f", "e.x2", "e.y2")} < 0)
SELECT parcel_id, coalesce({sql.RING_DEFECT}, IF(parcel_id IN (SELECT id FROM crossing), 'crossing', 'ok')) status
FROM parcels"""
