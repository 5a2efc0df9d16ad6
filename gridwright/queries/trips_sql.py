"""DuckDB SQL equivalents of the queries in ``trips``."""

from gridwright.queries import inputs_sql as sql
from gridwright.queries.hotspots_sql import GI_STAR


def _locate_in_zones(endpoint: str) -> str:
    return sql.point_in_polygon(
        f"(SELECT {endpoint}_lon x, {endpoint}_lat y FROM taxi_trips)",
        "taxi_zones",
        "zone_id",
    )


def zone_lookup(endpoint: str, zone_column: str) -> str:
    """Build a subquery mapping each distinct pick-up or drop-off position to its zone, keyed by coordinates."""
    return f"(SELECT x {endpoint}_lon, y {endpoint}_lat, min(id) {zone_column} FROM {_locate_in_zones(endpoint)} WHERE inside GROUP BY x, y)"


TOTALS_PER_ZONE_AND_DATE = f"""
SELECT zone_id, pickup_ts::DATE pickup_date, count(*) n_trips, coalesce(sum(passenger_count), 0)::BIGINT passengers,
    sum(IF(isfinite(fare_amount), fare_amount, 0)) fares
FROM taxi_trips LEFT JOIN {zone_lookup("pickup", "zone_id")} USING (pickup_lon, pickup_lat)
WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

FLOWS_BETWEEN_ZONES = f"""
SELECT from_zone_id, to_zone_id, count(*) n_trips, count(*) / sum(count(*)) OVER (PARTITION BY from_zone_id) AS share
FROM taxi_trips JOIN {zone_lookup("pickup", "from_zone_id")} USING (pickup_lon, pickup_lat)
JOIN {zone_lookup("dropoff", "to_zone_id")} USING (dropoff_lon, dropoff_lat)
GROUP BY from_zone_id, to_zone_id"""

ZONE_SCORES = f"""
WITH sides AS {sql.edges("taxi_zones", "zone_id")},
counts AS (
    SELECT zone_id, count(*) FILTER (inside) v FROM {sql.polygons("taxi_zones")}
    LEFT JOIN ({_locate_in_zones("pickup")} JOIN taxi_trips ON x = pickup_lon AND y = pickup_lat) ON id = zone_id
    GROUP BY zone_id),
nested AS (
    SELECT e.id a, l.id b FROM {sql.point_in_polygon("(SELECT x1 x, y1 y FROM sides)", "taxi_zones", "zone_id")} l
    JOIN sides e ON x = x1 AND y = y1 WHERE inside OR on_edge),
touching AS (
    SELECT a, b FROM nested UNION SELECT b, a FROM nested UNION
    SELECT e.id, f.id FROM sides e JOIN sides f ON {sql.meets("e", "f")}
    WHERE {sql.orientation("e", "f.x1", "f.y1")} * {sql.orientation("e", "f.x2", "f.y2")} < 0
        AND {sql.orientation("f", "e.x1", "e.y1")} * {sql.orientation("f", "e.x2", "e.y2")} < 0),
blocks AS (SELECT a zone_id, count(*)::INT w, sum(v) t FROM touching JOIN counts ON b = counts.zone_id GROUP BY a)
SELECT zone_id, v n_trips, w n_neighbours, {GI_STAR} z
FROM counts JOIN blocks USING (zone_id), (SELECT count(*) n, avg(v) m, stddev_pop(v) s FROM counts)"""

WAITS_AFTER_DROPOFF = f"""
WITH drops AS MATERIALIZED (SELECT *, row_number() OVER () nth FROM {sql.trip_ends("dropoff")} WHERE ts IS NOT NULL),
waits AS (
    SELECT nth, min(epoch_us(p.ts) - epoch_us(d.ts)) / 1e6 wait
    FROM drops d JOIN {sql.trip_ends("pickup")} p ON p.ts BETWEEN d.ts AND d.ts + INTERVAL 300 SECOND
    WHERE p.trip_id != d.trip_id AND {sql.distance("p", "d")} < {sql.NEAR_RADIUS} GROUP BY nth)
SELECT cx, cy, count(*) n_dropoffs, count(wait) n_followed, avg(wait) mean_wait
FROM drops LEFT JOIN waits USING (nth) GROUP BY cx, cy"""

HEAT_MAP = f"""
SELECT *, n_trips / max(n_trips) OVER (PARTITION BY cells_per_degree) intensity FROM (
    SELECT 1000 // factor cells_per_degree,
        floor(floor(x * 1000) / factor)::INT cx, floor(floor(y * 1000) / factor)::INT cy, count(*) n_trips
    FROM (SELECT x, y FROM {sql.trip_ends()}), (VALUES (1), (10), (100)) levels(factor) GROUP BY ALL)"""
