"""DuckDB reference SQL for the ``hotspots`` queries."""

from gridwright.queries.inputs_sql import trip_ends

_OFFSETS = "(SELECT * FROM range(-1, 2) a(dx), range(-1, 2) b(dy), range(-1, 2) c(dt))"
_IN_JANUARY = "ts >= '2015-01-01' AND ts < '2015-02-01'"
GI_STAR = (
    "IF(s = 0 OR n <= w, NULL, (t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))))"
)


def _block_sums_sql(cells: str, in_cube: str) -> str:
    return f"""(SELECT b.cx, b.cy, b.step, b.v, count(*)::INT w, coalesce(sum(c.v), 0)::BIGINT t
        FROM (SELECT *, cx + dx nx, cy + dy ny, step + dt nt FROM {cells}, {_OFFSETS}) b
        LEFT JOIN counts c ON c.cx = nx AND c.cy = ny AND c.step = nt
        WHERE {in_cube} GROUP BY b.cx, b.cy, b.step, b.v)"""


def fitted_cube_ctes(trips: str = "taxi_trips") -> str:
    """Build the ``extent``, ``counts`` and ``scores`` CTEs for a cube anchored at the pick-ups' lower-left corner."""
    in_cube = """nx BETWEEN 0 AND (SELECT floor((x1 - x0) * 100) + 1 FROM extent)
        AND ny BETWEEN 0 AND (SELECT floor((y1 - y0) * 100) + 1 FROM extent) AND nt BETWEEN 1 AND 31"""
    return f"""WITH kept AS (SELECT ts, x, y FROM {trip_ends("pickup", trips)} WHERE ts IS NOT NULL),
    extent AS (SELECT min(x) x0, min(y) y0, max(x) x1, max(y) y1 FROM kept),
    counts AS (
        SELECT greatest(ceil((x - x0) * 100) - 1, 0)::INT cx, greatest(ceil((y - y0) * 100) - 1, 0)::INT cy,
            day(ts)::INT step, count(*) v
        FROM kept, extent GROUP BY ALL),
    sums AS (SELECT count(*) n, sum(v) a, sum(v * v) b, avg(v) m, stddev_pop(v) s FROM counts),
    scores AS (SELECT *, {GI_STAR} z FROM {_block_sums_sql("counts", in_cube)}, sums)"""


def _month_cube_ctes(events: str = trip_ends(), agg_expr: str = "count(*)") -> str:
    """Build the ``counts`` and ``scores`` CTEs for the fixed cube covering the study area and month."""
    in_cube = "nx BETWEEN -7425 AND -7370 AND ny BETWEEN 4050 AND 4090 AND nt BETWEEN 1 AND 31"
    return f"""WITH RECURSIVE
    counts AS (SELECT cx, cy, day(ts)::INT step, {agg_expr}::BIGINT v FROM {events} WHERE {_IN_JANUARY} GROUP BY ALL),
    cells AS (
        SELECT cx::INT cx, cy::INT cy, step::INT step, coalesce(v, 0) v
        FROM (SELECT * FROM range(-7425, -7369) a(cx), range(4050, 4091) b(cy), range(1, 32) c(step))
        LEFT JOIN counts USING (cx, cy, step)),
    sums AS (SELECT count(*) n, avg(v) m, stddev_pop(v) s FROM cells),
    scores AS (SELECT *, {GI_STAR} z FROM {_block_sums_sql("cells", in_cube)}, sums WHERE s > 0)"""


_RANK_EXPR = "row_number() OVER (ORDER BY z DESC, step, cx, cy)::INT place"

CELL_COUNTS = f"{fitted_cube_ctes()} SELECT cx, cy, step AS day, v n_trips FROM counts"

CELL_SCORES = f"{fitted_cube_ctes()} SELECT cx, cy, step AS day, v n_trips, w block_cells, t block_trips, z FROM scores"

WHOLE_NUMBER_SCORES = f"""{fitted_cube_ctes()}
SELECT cx, cy, step AS day, IF(n <= w OR b // n = (a // n) * (a // n), NULL,
    (t - a // n * w) / (sqrt(b // n - (a // n) * (a // n)) * sqrt((n * w - w * w) // (n - 1)))) z
FROM scores"""

FULL_CUBE_SCORES = (
    f"{_month_cube_ctes()} SELECT cx, cy, step AS day, v n_trips, z FROM scores"
)

HOTTEST_PICKUP_CELLS = f"""{_month_cube_ctes()}
SELECT {_RANK_EXPR}, cx, cy, step AS day, v n_trips, z FROM scores WHERE v > 0 QUALIFY place <= 50"""

_DROPOFFS = f"(SELECT * FROM {trip_ends('dropoff')} WHERE passenger_count > 0)"

HOTTEST_DROPOFF_CELLS = f"""{_month_cube_ctes(_DROPOFFS, "sum(passenger_count)")}
SELECT {_RANK_EXPR}, cx, cy, step AS day, v passengers, z FROM scores WHERE v > 0 QUALIFY place <= 50"""

_IN_FINE_CUBE = "nx BETWEEN -74250 AND -73700 AND ny BETWEEN 40500 AND 40900 AND nt BETWEEN 0 AND 743"

HOTTEST_FINE_CELLS = f"""
WITH counts AS (
    SELECT floor(x * 1000)::INT cx, floor(y * 1000)::INT cy, ((day(ts) - 1) * 24 + hour(ts))::INT step, count(*) v
    FROM (SELECT ts, x, y FROM {trip_ends()}) WHERE {_IN_JANUARY} GROUP BY ALL),
sums AS (SELECT 551::BIGINT * 401 * 744 n, sum(v) / n m, sqrt(sum(v * v) / n - m * m) s FROM counts),
scores AS (SELECT *, {GI_STAR} z FROM {_block_sums_sql("counts", _IN_FINE_CUBE)}, sums)
SELECT {_RANK_EXPR}, cx, cy, step hour_no, v n_trips, z FROM scores QUALIFY place <= 50"""

HOT_DAYS_PER_PLACE = f"""{_month_cube_ctes()},
hot AS (SELECT *, step - row_number() OVER (PARTITION BY cx, cy ORDER BY step) run FROM scores WHERE z >= 1.96)
SELECT cx, cy, count(*)::INT hot_days, min(step) first_day, max(step) last_day, max(days)::INT longest_run, max(z) max_z
FROM (SELECT *, count(*) OVER (PARTITION BY cx, cy, run) AS days FROM hot) GROUP BY cx, cy"""

TREND_PER_PLACE = f"""{_month_cube_ctes()},
series AS (SELECT * FROM cells SEMI JOIN counts USING (cx, cy)),
pairs AS (
    SELECT cx, cy, sum(sign(b.v - a.v))::INT s FROM series a JOIN series b USING (cx, cy)
    WHERE a.step < b.step GROUP BY ALL),
ties AS (
    SELECT cx, cy, (31 * 30 * 67 - sum(t * (t - 1) * (2 * t + 5))) / 18 variance
    FROM (SELECT cx, cy, count(*) t FROM series GROUP BY cx, cy, v) GROUP BY ALL)
SELECT cx, cy, s, CASE WHEN s > 0 THEN (s - 1) / sqrt(variance) WHEN s < 0 THEN (s + 1) / sqrt(variance) ELSE 0 END
    trend_z, CASE WHEN trend_z >= 1.96 THEN 'rising' WHEN trend_z <= -1.96 THEN 'falling' ELSE 'none' END trend
FROM pairs JOIN ties USING (cx, cy)"""
