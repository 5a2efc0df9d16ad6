"""DuckDB SQL for the valid rows of each table, and fragments shared by the other SQL modules.

The statements favour simplicity over performance and use brute-force pairwise comparisons.
"""

LANDMARKS = "(SELECT * FROM landmarks WHERE isfinite(x) AND isfinite(y))"
QUERY_POINTS = "(SELECT * FROM query_points WHERE isfinite(x) AND isfinite(y))"
NEAR_RADIUS = "(1 / 1024)"
BOUNDS = "min_x, min_y, max_x, max_y"
ORDERED_CORNERS = "least(x1, x2) min_x, least(y1, y2) min_y, greatest(x1, x2) max_x, greatest(y1, y2) max_y"
FINITE_CORNERS = "isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)"
FEATURE_BOXES = f"(SELECT box_id, user_data, {ORDERED_CORNERS} FROM feature_boxes WHERE {FINITE_CORNERS})"
POSTAL_WINDOWS = f"(SELECT DISTINCT window_id, {ORDERED_CORNERS} FROM postal_boxes WHERE {FINITE_CORNERS})"
WINDOW = "(SELECT -90.01e0 min_x, 30.01e0 min_y, -80.01e0 max_x, 40.01e0 max_y)"
QUERY_POINT = "(SELECT -84.01e0 x, 34.01e0 y)"

RING_DEFECT = """CASE
    WHEN rings IS NULL OR len(rings) = 0 THEN 'missing'
    WHEN len([1 FOR r IN rings IF r IS NULL OR len(r) < 4]) > 0 THEN 'short_ring'
    WHEN len([1 FOR v IN flatten(rings) IF (isfinite(v.x) AND isfinite(v.y)) IS NOT TRUE]) > 0 THEN 'bad_vertex'
    WHEN len([1 FOR r IN rings IF r[1].x != r[-1].x OR r[1].y != r[-1].y]) > 0 THEN 'open_ring' END"""


def polygons(table: str) -> str:
    return f"""(SELECT *,
        list_min([v.x FOR v IN flatten(rings)]) min_x, list_min([v.y FOR v IN flatten(rings)]) min_y,
        list_max([v.x FOR v IN flatten(rings)]) max_x, list_max([v.y FOR v IN flatten(rings)]) max_y
        FROM {table} WHERE ({RING_DEFECT}) IS NULL)"""


def edges(table: str, id_column: str) -> str:
    """Build a subquery listing the edges of each valid polygon, with the polygon's ``id`` and bounds."""
    return f"""(SELECT id, {BOUNDS}, e.x1, e.y1, e.x2, e.y2 FROM (
        SELECT {id_column} id, {BOUNDS}, unnest(flatten([
            [{{x1: r[i].x, y1: r[i].y, x2: r[i + 1].x, y2: r[i + 1].y}} FOR i IN range(1, len(r))] FOR r IN rings])) e
        FROM {polygons(table)}))"""


def orientation(edge: str, x: str, y: str) -> str:
    return f"sign(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def on_edge(x: str, y: str) -> str:
    """Build an aggregate over one polygon's edges ``e`` that tests whether the point is on its boundary."""
    return f"""bool_or({orientation("e", x, y)} = 0 AND {x} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
        AND {y} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))"""


def ray_cast_inside(x: str, y: str) -> str:
    """Build a ray-casting aggregate over one polygon's edges ``e``: true if an odd number lie above the point."""
    return f"count(*) FILTER ((e.x1 > {x}) != (e.x2 > {x}) AND {orientation('e', x, y)} = sign(e.x1 - e.x2)) % 2 = 1"


def point_in_polygon(points: str, table: str, id_column: str) -> str:
    """Build a subquery with ``inside`` and ``on_edge`` flags for each distinct point within each polygon's bounds."""
    return f"""(SELECT p.x, p.y, e.id, {on_edge("p.x", "p.y")} on_edge, {ray_cast_inside("p.x", "p.y")} AND NOT on_edge inside
        FROM (SELECT DISTINCT x, y FROM {points}) p JOIN {edges(table, id_column)} e
        ON p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) AND p.y BETWEEN e.min_y AND e.max_y
        GROUP BY p.x, p.y, e.id)"""


def polygon_distances(points: str, table: str, id_column: str) -> str:
    """Build a subquery with the distance ``dist`` from each distinct point to each polygon."""
    dx, dy = "(e.x2 - e.x1)", "(e.y2 - e.y1)"
    projection = f"((p.x - e.x1) * {dx} + (p.y - e.y1) * {dy}) / nullif({dx} * {dx} + {dy} * {dy}, 0)"
    t = f"least(greatest(coalesce({projection}, 0), 0), 1)"
    return f"""(SELECT p.x, p.y, e.id, IF({on_edge("p.x", "p.y")} OR {ray_cast_inside("p.x", "p.y")}, 0,
            min(sqrt(pow(p.x - e.x1 - {t} * {dx}, 2) + pow(p.y - e.y1 - {t} * {dy}, 2)))) dist
        FROM (SELECT DISTINCT x, y FROM {points}) p, {edges(table, id_column)} e GROUP BY p.x, p.y, e.id)"""


def holds(box: str, point: str) -> str:
    return f"{point}.x BETWEEN {box}.min_x AND {box}.max_x AND {point}.y BETWEEN {box}.min_y AND {box}.max_y"


def contains(a: str, b: str) -> str:
    return f"{a}.min_x <= {b}.min_x AND {a}.min_y <= {b}.min_y AND {a}.max_x >= {b}.max_x AND {a}.max_y >= {b}.max_y"


def meets(a: str, b: str) -> str:
    return f"{a}.min_x <= {b}.max_x AND {a}.max_x >= {b}.min_x AND {a}.min_y <= {b}.max_y AND {a}.max_y >= {b}.min_y"


def polygon_meets_window(window: str) -> str:
    """Build an aggregate over one polygon's edges ``e`` that tests whether the polygon intersects the window."""
    orientation_sum = " + ".join(
        orientation("e", f"{window}.{x}", f"{window}.{y}")
        for x in ("min_x", "max_x")
        for y in ("min_y", "max_y")
    )
    return f"""{ray_cast_inside(f"{window}.min_x", f"{window}.min_y")} OR bool_or(abs({orientation_sum}) < 4
        AND least(e.x1, e.x2) <= {window}.max_x AND greatest(e.x1, e.x2) >= {window}.min_x
        AND least(e.y1, e.y2) <= {window}.max_y AND greatest(e.y1, e.y2) >= {window}.min_y)"""


def distance(a: str, b: str) -> str:
    return (
        f"sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"
    )


def box_distance(box: str, point: str) -> str:
    dx, dy = (
        f"greatest({box}.min_{axis} - {point}.{axis}, 0, {point}.{axis} - {box}.max_{axis})"
        for axis in "xy"
    )
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def trip_ends(end: str = "pickup", trips: str = "taxi_trips") -> str:
    """Build a subquery of the pick-ups or drop-offs in the study area, adding ``ts, x, y`` and the cell ``cx, cy``."""
    return f"""(SELECT *, {end}_ts ts, {end}_lon x, {end}_lat y, floor(x * 100)::INT cx, floor(y * 100)::INT cy
        FROM {trips} WHERE {end}_lon BETWEEN -74.25e0 AND -73.70e0 AND {end}_lat BETWEEN 40.50e0 AND 40.90e0)"""
