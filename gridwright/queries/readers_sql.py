"""DuckDB SQL equivalents of the queries in ``readers``, for the formats that can be parsed in SQL (CSV and TSV)."""

from gridwright.queries.inputs_sql import BOUNDS, FINITE_CORNERS, ORDERED_CORNERS


def _parse_decimal(field: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({field} AS DOUBLE)"
    return f"IF(regexp_full_match({field}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _parse_timestamp(field: str) -> str:
    value = f"try_strptime(trim({field}), '%Y-%m-%d %H:%M:%S')"
    return f"IF(strftime({value}, '%Y-%m-%d %H:%M:%S') = trim({field}), {value}, NULL)"


_NUMERIC_FIELDS = f"""(SELECT line_id, layer, line_text user_data, IF(file_format = 'csv', ',', chr(9)) separator,
        [{_parse_decimal("f")} FOR f IN string_split(rtrim(line_text, separator), separator)[field_offset + 1:]] n
    FROM geo_lines WHERE file_format IN ('csv', 'tsv'))"""

DELIMITED_POINTS = f"""
SELECT line_id, n[1] IS NOT NULL AND n[2] IS NOT NULL ok, IF(ok, n[1], NULL) x, IF(ok, n[2], NULL) y, user_data
FROM {_NUMERIC_FIELDS} WHERE layer = 'points'"""

VALID_BOXES = f"""(SELECT line_id, layer, {ORDERED_CORNERS}, user_data
    FROM (SELECT *, n[1] x1, n[2] y1, n[3] x2, n[4] y2 FROM {_NUMERIC_FIELDS}) WHERE {FINITE_CORNERS})"""

DELIMITED_BOXES = f"""
SELECT line_id, min_x IS NOT NULL ok, {BOUNDS}, line_text user_data
FROM geo_lines g LEFT JOIN {VALID_BOXES} USING (line_id)
WHERE g.layer IN ('boxes', 'windows') AND file_format IN ('csv', 'tsv')"""

DELIMITED_POLYGONS = f"""
SELECT line_id, len(n) >= 8 AND len(n) % 2 = 0 AND list_count(n) = len(n) AND n[1] = n[-2] AND n[2] = n[-1] ok,
    IF(ok, [[{{x: n[i], y: n[i + 1]}} FOR i IN range(1, len(n), 2)]], NULL) rings, user_data
FROM {_NUMERIC_FIELDS} WHERE layer = 'polygons'"""

CLASSIFIED_TRIP_LINES = f"""
WITH typed AS (
    SELECT line_id, line_text, {_parse_timestamp("f[2]")} pickup_ts, {_parse_decimal("f[6]")} pickup_lon, {_parse_decimal("f[7]")} pickup_lat,
        {_parse_timestamp("f[3]")} dropoff_ts, try_cast(regexp_extract(f[4], '^ *([0-9]{{1,9}}) *$', 1) AS INT) passenger_count,
        {_parse_decimal("f[10]")} dropoff_lon, {_parse_decimal("f[11]")} dropoff_lat, {_parse_decimal("f[13]")} fare_amount
    FROM (SELECT *, string_split(line_text, ',') f FROM trip_lines)),
statuses AS (
    SELECT line_id, CASE
        WHEN line_text = (SELECT arg_min(line_text, line_id) FROM trip_lines) THEN 'header'
        WHEN pickup_ts IS NULL OR pickup_lon IS NULL OR pickup_lat IS NULL THEN 'unreadable'
        WHEN pickup_lon BETWEEN -74.25e0 AND -73.70e0 AND pickup_lat BETWEEN 40.50e0 AND 40.90e0 THEN 'ok'
        ELSE 'outside' END status
    FROM typed)
SELECT s.*, t.* EXCLUDE (line_id, line_text)
FROM statuses s LEFT JOIN typed t ON t.line_id = IF(status IN ('ok', 'outside'), s.line_id, NULL)"""
