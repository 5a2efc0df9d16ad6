"""DuckDB SQL equivalents of the final ``updates`` tables, each computed from scratch."""

from gridwright.queries import inputs_sql as sql
from gridwright.queries.readers_sql import CLASSIFIED_TRIP_LINES
from gridwright.queries.trips_sql import zone_lookup


def _daily_counts(trips_query: str) -> str:
    return f"""SELECT cx, cy, ts::DATE pickup_date, count(*) n_trips FROM {sql.trip_ends("pickup", f"({trips_query})")}
        WHERE ts IS NOT NULL GROUP BY ALL"""


CURRENT_TRIPS = """
SELECT trip_id, received_ts, pickup_ts, pickup_lon, pickup_lat, fare_amount FROM taxi_trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_ts DESC, pickup_ts DESC NULLS LAST,
    pickup_lon DESC NULLS LAST, pickup_lat DESC NULLS LAST, fare_amount DESC NULLS LAST) = 1"""

CURRENT_CELL_COUNTS = _daily_counts(CURRENT_TRIPS)

LINES_PER_CELL_AND_DATE = _daily_counts(CLASSIFIED_TRIP_LINES)

DISTINCT_TRIPS_PER_CELL_AND_HOUR = f"""
SELECT cx, cy, date_trunc('hour', ts) hour_start, count(DISTINCT trip_id) n_trips FROM {sql.trip_ends()}
WHERE ts IS NOT NULL GROUP BY ALL"""

REPORTS_PER_ZONE_AND_HOUR = f"""
SELECT zone_id, date_trunc('hour', pickup_ts) hour_start,
    count(*) FILTER (received_ts <= pickup_ts + INTERVAL 2 HOUR) n_on_time,
    count(*) FILTER (received_ts > pickup_ts + INTERVAL 2 HOUR) n_late
FROM taxi_trips JOIN {zone_lookup("pickup", "zone_id")} USING (pickup_lon, pickup_lat)
WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

DISTRICTS_PER_POINT = f"""
SELECT query_id, count(*) FILTER (inside)::INT n_districts,
    coalesce(list(id ORDER BY id) FILTER (inside), []) district_ids
FROM {sql.QUERY_POINTS} LEFT JOIN {sql.point_in_polygon(sql.QUERY_POINTS, "districts", "district_id")} USING (x, y)
GROUP BY query_id"""
