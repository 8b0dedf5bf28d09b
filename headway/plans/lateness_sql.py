"""Reference SQL (DuckDB dialect) for the lateness jobs, used to test them.

The statements read the stored tables as views under their own names and
restate each job independently of the Spark code: brackets come from
filtered, ordered aggregates over all timed stops of a trip instead of an
interval join, and the local clock comes from DuckDB's time-zone functions.
"""

# Shape segments, line facts, stop progress, located pings and bracketed,
# interpolated pings: the common part of every lateness statement.
LATENESS_CTES = r"""
WITH sh AS (
  SELECT shape_id, TRY_CAST(trim(shape_pt_sequence) AS INTEGER) AS seq,
         TRY_CAST(trim(shape_pt_lon) AS DOUBLE) AS lon, TRY_CAST(trim(shape_pt_lat) AS DOUBLE) AS lat
  FROM shapes
  WHERE shape_id IS NOT NULL AND TRY_CAST(trim(shape_pt_sequence) AS INTEGER) IS NOT NULL
    AND TRY_CAST(trim(shape_pt_lon) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(shape_pt_lat) AS DOUBLE) IS NOT NULL
), seg0 AS (
  SELECT shape_id, lon AS ax, lat AS ay,
         lead(lon) OVER (PARTITION BY shape_id ORDER BY seq, lon, lat) AS bx,
         lead(lat) OVER (PARTITION BY shape_id ORDER BY seq, lon, lat) AS by_,
         row_number() OVER (PARTITION BY shape_id ORDER BY seq, lon, lat) - 1 AS seg_no
  FROM sh
), seg1 AS (
  SELECT shape_id, seg_no, ax, ay, bx - ax AS dx, by_ - ay AS dy,
         (bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay) AS len2,
         sqrt((bx - ax) * (bx - ax) + (by_ - ay) * (by_ - ay)) AS seg_len
  FROM seg0 WHERE bx IS NOT NULL
), seg AS (
  SELECT *, coalesce(sum(seg_len) OVER (PARTITION BY shape_id ORDER BY seg_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum_before
  FROM seg1
), line AS (
  SELECT f.shape_id, coalesce(l.line_len, 0) AS line_len, f.first_lon, f.first_lat
  FROM (SELECT shape_id, first(lon ORDER BY seq, lon, lat) AS first_lon,
                first(lat ORDER BY seq, lon, lat) AS first_lat FROM sh GROUP BY shape_id) f
  LEFT JOIN (SELECT shape_id, max(cum_before + seg_len) AS line_len FROM seg GROUP BY shape_id) l USING (shape_id)
), tr AS (
  SELECT DISTINCT ON (trip_id) trip_id, route_id, shape_id, TRY_CAST(trim(direction_id) AS SMALLINT) AS direction_id,
         service_id, block_id
  FROM trips WHERE trip_id IS NOT NULL
  ORDER BY trip_id, route_id NULLS FIRST, service_id NULLS FIRST, trip_short_name NULLS FIRST,
           trip_headsign NULLS FIRST, TRY_CAST(trim(direction_id) AS SMALLINT) NULLS FIRST, block_id NULLS FIRST,
           shape_id NULLS FIRST
), st_raw AS (
  SELECT trip_id, stop_id, TRY_CAST(trim(stop_sequence) AS INTEGER) AS stop_sequence,
         CASE WHEN regexp_matches(trim(arrival_time), '^[0-9]+:[0-5][0-9]:[0-5][0-9]$') THEN
           CAST(split_part(trim(arrival_time), ':', 1) AS BIGINT) * 3600
           + CAST(split_part(trim(arrival_time), ':', 2) AS BIGINT) * 60
           + CAST(split_part(trim(arrival_time), ':', 3) AS BIGINT) END AS arrival_seconds,
         CASE WHEN regexp_matches(trim(departure_time), '^[0-9]+:[0-5][0-9]:[0-5][0-9]$') THEN
           CAST(split_part(trim(departure_time), ':', 1) AS BIGINT) * 3600
           + CAST(split_part(trim(departure_time), ':', 2) AS BIGINT) * 60
           + CAST(split_part(trim(departure_time), ':', 3) AS BIGINT) END AS departure_seconds
  FROM stop_times
), st AS (
  SELECT DISTINCT ON (trip_id, stop_sequence) * FROM st_raw WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
  ORDER BY trip_id, stop_sequence, stop_id NULLS FIRST, arrival_seconds NULLS FIRST, departure_seconds NULLS FIRST
), sp_raw AS (
  SELECT DISTINCT ON (stop_id) stop_id, TRY_CAST(trim(stop_lon) AS DOUBLE) AS x, TRY_CAST(trim(stop_lat) AS DOUBLE) AS y
  FROM stops WHERE stop_id IS NOT NULL
  ORDER BY stop_id, stop_name NULLS FIRST, TRY_CAST(trim(stop_lat) AS DOUBLE) NULLS FIRST,
           TRY_CAST(trim(stop_lon) AS DOUBLE) NULLS FIRST
), sp AS (
  SELECT * FROM sp_raw WHERE x IS NOT NULL AND y IS NOT NULL
), stop_pts AS (
  SELECT DISTINCT tr.shape_id, st.stop_id, sp.x, sp.y
  FROM st JOIN tr USING (trip_id) JOIN sp USING (stop_id) JOIN line ON line.shape_id = tr.shape_id
), stop_best AS (
  SELECT p.shape_id, p.stop_id,
         first(s.cum_before + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.seg_len
               ORDER BY (p.x - (s.ax + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.dx))
                      * (p.x - (s.ax + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.dx))
                      + (p.y - (s.ay + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.dy))
                      * (p.y - (s.ay + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.dy)),
                        s.seg_no) AS along
  FROM stop_pts p JOIN seg s ON s.shape_id = p.shape_id AND s.len2 > 0
  GROUP BY p.shape_id, p.stop_id
), stop_frac AS (
  SELECT p.shape_id, p.stop_id,
         CASE WHEN b.along IS NOT NULL AND l.line_len > 0 THEN least(b.along / l.line_len, 1.0) ELSE 0.0 END AS fraction
  FROM stop_pts p JOIN line l ON l.shape_id = p.shape_id
  LEFT JOIN stop_best b ON b.shape_id = p.shape_id AND b.stop_id = p.stop_id
), progress AS (
  SELECT st.trip_id, st.stop_sequence, st.stop_id, f.fraction
  FROM st JOIN tr USING (trip_id) JOIN stop_frac f ON f.shape_id = tr.shape_id AND f.stop_id = st.stop_id
), timed AS (
  SELECT p.trip_id, p.stop_sequence, p.stop_id, p.fraction, st.arrival_seconds
  FROM progress p JOIN st ON st.trip_id = p.trip_id AND st.stop_sequence = p.stop_sequence
  WHERE st.arrival_seconds IS NOT NULL
), pg AS (
  SELECT DISTINCT ping_id, received_at, vehicle_id, trip_id, start_date, vehicle_lon AS x, vehicle_lat AS y
  FROM vehicle_positions WHERE trip_id IS NOT NULL
), pm AS (
  SELECT pg.*, tr.route_id, tr.shape_id, tr.direction_id AS trip_direction_id
  FROM pg JOIN tr ON tr.trip_id = pg.trip_id JOIN line ON line.shape_id = tr.shape_id
), ping_best AS (
  SELECT p.ping_id,
         first(s.cum_before + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.seg_len
               ORDER BY (p.x - (s.ax + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.dx))
                      * (p.x - (s.ax + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.dx))
                      + (p.y - (s.ay + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.dy))
                      * (p.y - (s.ay + greatest(0.0, least(1.0, ((p.x - s.ax) * s.dx + (p.y - s.ay) * s.dy) / s.len2)) * s.dy)),
                        s.seg_no) AS along
  FROM pm p JOIN seg s ON s.shape_id = p.shape_id AND s.len2 > 0
  GROUP BY p.ping_id
), located AS (
  SELECT p.*, coalesce(p.start_date, CAST(timezone('America/Los_Angeles', p.received_at) AS DATE)) AS service_date,
         CASE WHEN b.along IS NOT NULL AND l.line_len > 0 THEN least(b.along / l.line_len, 1.0) ELSE 0.0 END
           AS actual_fraction
  FROM pm p JOIN line l ON l.shape_id = p.shape_id LEFT JOIN ping_best b ON b.ping_id = p.ping_id
), prev_stop AS (
  SELECT l.ping_id, t.fraction AS pf, t.arrival_seconds AS pa, t.stop_id AS prev_stop_id,
         t.stop_sequence AS prev_stop_sequence
  FROM located l JOIN timed t ON t.trip_id = l.trip_id AND t.fraction <= l.actual_fraction
  QUALIFY row_number() OVER (PARTITION BY l.ping_id ORDER BY t.fraction DESC, t.stop_sequence DESC) = 1
), next_stop AS (
  SELECT l.ping_id, t.fraction AS nf, t.arrival_seconds AS na, t.stop_id AS next_stop_id,
         t.stop_sequence AS next_stop_sequence
  FROM located l JOIN timed t ON t.trip_id = l.trip_id AND t.fraction > l.actual_fraction
  QUALIFY row_number() OVER (PARTITION BY l.ping_id ORDER BY t.fraction, t.stop_sequence) = 1
), br AS (
  SELECT * FROM prev_stop JOIN next_stop USING (ping_id)
), sched AS (
  SELECT l.*, b.prev_stop_id, b.next_stop_id, b.pf, b.pa, b.nf, b.na, b.prev_stop_sequence, b.next_stop_sequence,
         timezone('America/Los_Angeles', make_timestamp(
           epoch_us(CAST(l.service_date AS TIMESTAMP)) + b.pa * 1000000
           + CAST(round((l.actual_fraction - b.pf) / (b.nf - b.pf) * ((b.na - b.pa) * 1000000)) AS BIGINT)))
           AS scheduled_at
  FROM located l JOIN br b ON b.ping_id = l.ping_id
  WHERE b.pf IS NOT NULL AND b.nf IS NOT NULL
), lat AS (
  SELECT ping_id, vehicle_id, trip_id, route_id, received_at, service_date, actual_fraction, scheduled_at,
         CAST(CAST(epoch_us(received_at) - epoch_us(scheduled_at) AS DECIMAL(24, 0)) / 1000000 AS DECIMAL(18, 6))
           AS lateness_seconds,
         trip_direction_id, prev_stop_id, next_stop_id
  FROM sched
)
"""

PING_LATENESS_SQL = LATENESS_CTES + """
SELECT ping_id, vehicle_id, trip_id, route_id, received_at, service_date, actual_fraction, scheduled_at,
       lateness_seconds
FROM lat
"""

LATENESS_BY_ROUTE_SQL = LATENESS_CTES + """
SELECT route_id, count(*) AS pings,
       CAST(round(CAST(avg(lateness_seconds) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1)) AS mean_lateness_sec,
       CAST(round(CAST(quantile_cont(lateness_seconds, 0.5) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1)) AS median_lateness_sec,
       CAST(round(CAST(quantile_cont(lateness_seconds, 0.95) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1)) AS p95_lateness_sec,
       CAST(round(min(lateness_seconds), 1) AS DECIMAL(18, 1)) AS min_lateness_sec,
       CAST(round(max(lateness_seconds), 1) AS DECIMAL(18, 1)) AS max_lateness_sec
FROM lat WHERE abs(lateness_seconds) < 1800
GROUP BY route_id
ORDER BY median_lateness_sec DESC, route_id
"""

LATEST_PING_LATENESS_SQL = LATENESS_CTES + """
SELECT ping_id, vehicle_id, trip_id, route_id, received_at,
       CAST(round(CAST(actual_fraction AS DECIMAL(38, 12)), 4) AS DECIMAL(10, 4)) AS actual_fraction,
       scheduled_at, lateness_seconds
FROM lat ORDER BY received_at DESC, ping_id DESC LIMIT 20
"""

LATENESS_MATCH_DIAGNOSTICS_SQL = LATENESS_CTES + """
, dp AS (SELECT DISTINCT ping_id, trip_id, start_date FROM vehicle_positions)
SELECT 'total pings' AS stage, (SELECT count(*) FROM dp) AS pings
UNION ALL SELECT 'pings with trip_id', (SELECT count(*) FROM dp WHERE trip_id IS NOT NULL)
UNION ALL SELECT 'pings whose trip_id exists in gtfs_static.trips',
  (SELECT count(*) FROM dp WHERE EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = dp.trip_id))
UNION ALL SELECT 'pings whose trip has rows in trip_stop_progress',
  (SELECT count(*) FROM dp WHERE EXISTS (SELECT 1 FROM progress p WHERE p.trip_id = dp.trip_id))
UNION ALL SELECT 'pings with start_date populated', (SELECT count(*) FROM dp WHERE start_date IS NOT NULL)
UNION ALL SELECT 'pings with trip_id AND start_date AND matching static trip',
  (SELECT count(*) FROM dp WHERE trip_id IS NOT NULL AND start_date IS NOT NULL
     AND EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = dp.trip_id))
"""


def _r1(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1))"


KEPT = "abs(lateness_seconds) < 1800"

LATENESS_BY_ROUTE_HOUR_SQL = LATENESS_CTES + f"""
SELECT route_id, CAST(hour(timezone('America/Los_Angeles', received_at)) AS INTEGER) AS hour_of_day,
       count(*) AS pings, {_r1("avg(lateness_seconds)")} AS mean_lateness_sec,
       {_r1("quantile_cont(lateness_seconds, 0.5)")} AS median_lateness_sec,
       {_r1("quantile_cont(lateness_seconds, 0.95)")} AS p95_lateness_sec
FROM lat WHERE {KEPT} GROUP BY 1, 2
"""

LATENESS_BY_ROUTE_DIRECTION_SQL = LATENESS_CTES + f"""
SELECT route_id, trip_direction_id AS direction_id, count(*) AS pings,
       {_r1("avg(lateness_seconds)")} AS mean_lateness_sec,
       {_r1("quantile_cont(lateness_seconds, 0.5)")} AS median_lateness_sec,
       {_r1("quantile_cont(lateness_seconds, 0.95)")} AS p95_lateness_sec,
       {_r1("min(lateness_seconds)")} AS min_lateness_sec, {_r1("max(lateness_seconds)")} AS max_lateness_sec
FROM lat WHERE {KEPT} GROUP BY 1, 2
"""

LATENESS_BY_ROUTE_DAY_SQL = LATENESS_CTES + f"""
SELECT route_id, service_date, count(*) FILTER (WHERE {KEPT}) AS pings,
       count(*) FILTER (WHERE NOT ({KEPT})) AS trimmed_pings,
       {_r1(f"avg(lateness_seconds) FILTER (WHERE {KEPT})")} AS mean_lateness_sec,
       {_r1(f"quantile_cont(lateness_seconds, 0.5) FILTER (WHERE {KEPT})")} AS median_lateness_sec,
       {_r1(f"quantile_cont(lateness_seconds, 0.95) FILTER (WHERE {KEPT})")} AS p95_lateness_sec
FROM lat GROUP BY 1, 2 HAVING count(*) FILTER (WHERE {KEPT}) > 0
"""

LATENESS_BY_STOP_SEGMENT_SQL = LATENESS_CTES + f"""
SELECT route_id, prev_stop_id AS from_stop_id, next_stop_id AS to_stop_id, count(*) AS pings,
       {_r1("avg(lateness_seconds)")} AS mean_lateness_sec,
       {_r1("quantile_cont(lateness_seconds, 0.5)")} AS median_lateness_sec
FROM lat WHERE {KEPT} GROUP BY 1, 2, 3
"""

TRIP_RUN_LATENESS_SQL = LATENESS_CTES + f"""
SELECT trip_id, service_date, any_value(route_id) AS route_id, count(DISTINCT vehicle_id) AS vehicles,
       count(*) AS pings,
       {_r1("arg_min(lateness_seconds, (received_at, ping_id))")} AS first_lateness_sec,
       {_r1("arg_max(lateness_seconds, (received_at, ping_id))")} AS last_lateness_sec,
       {_r1("avg(lateness_seconds)")} AS mean_lateness_sec, {_r1("max(lateness_seconds)")} AS max_lateness_sec
FROM lat GROUP BY 1, 2
"""

ON_TIME_SHARE_BY_ROUTE_SQL = LATENESS_CTES + f"""
SELECT route_id, count(*) AS pings, count(*) FILTER (WHERE lateness_seconds < -60) AS early,
       count(*) FILTER (WHERE lateness_seconds BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (WHERE lateness_seconds > 300) AS late,
       CAST(round(CAST(count(*) FILTER (WHERE lateness_seconds BETWEEN -60 AND 300) AS DECIMAL(38, 12))
                  / count(*), 4) AS DECIMAL(10, 4)) AS on_time_share
FROM lat WHERE {KEPT} GROUP BY 1
"""

LATENESS_BY_VEHICLE_SQL = LATENESS_CTES + f"""
SELECT vehicle_id, count(*) AS pings, count(DISTINCT (trip_id, service_date)) AS trip_runs,
       count(*) FILTER (WHERE NOT ({KEPT})) AS outlier_pings,
       {_r1(f"quantile_cont(lateness_seconds, 0.5) FILTER (WHERE {KEPT})")} AS median_lateness_sec
FROM lat GROUP BY 1
"""

MOST_LATE_TRIP_RUNS_SQL = LATENESS_CTES + f"""
SELECT trip_id, service_date, any_value(route_id) AS route_id, count(*) AS pings,
       {_r1("quantile_cont(lateness_seconds, 0.5)")} AS median_lateness_sec
FROM lat WHERE {KEPT} GROUP BY 1, 2 HAVING count(*) >= 5
ORDER BY median_lateness_sec DESC, trip_id, service_date LIMIT 20
"""

TIMED_STOP_POSITIONS_SQL = LATENESS_CTES + """
SELECT trip_id, stop_sequence, stop_id, fraction, arrival_seconds FROM timed
"""

PING_STOP_BRACKETS_SQL = LATENESS_CTES + """
SELECT ping_id, trip_id, actual_fraction, prev_stop_sequence, pf AS prev_fraction, pa AS prev_arrival_seconds,
       next_stop_sequence, nf AS next_fraction, na AS next_arrival_seconds
FROM sched
"""

PING_CURRENT_STOP_SQL = LATENESS_CTES + """
, cur AS (
  SELECT l.ping_id, p.stop_id, p.stop_sequence
  FROM located l JOIN progress p ON p.trip_id = l.trip_id AND p.fraction <= l.actual_fraction
  QUALIFY row_number() OVER (PARTITION BY l.ping_id ORDER BY p.fraction DESC, p.stop_sequence DESC) = 1
)
SELECT l.ping_id, l.trip_id, l.actual_fraction, c.stop_id, c.stop_sequence AS current_stop_seq
FROM located l LEFT JOIN cur c USING (ping_id)
"""

PING_STOP_FANOUT_SQL = LATENESS_CTES + """
SELECT l.ping_id, l.vehicle_id, l.received_at, l.route_id, l.actual_fraction AS ping_fraction, p.stop_sequence,
       p.stop_id, p.fraction AS stop_fraction
FROM located l JOIN progress p ON p.trip_id = l.trip_id
"""

VEHICLE_BEARING_SQL = """
WITH dp AS (SELECT DISTINCT ping_id, vehicle_id, trip_id, received_at,
                   coalesce(start_date, CAST(timezone('America/Los_Angeles', received_at) AS DATE)) AS sd,
                   vehicle_lon, vehicle_lat
            FROM vehicle_positions WHERE vehicle_id <> ''),
w AS (SELECT *, vehicle_lon - lag(vehicle_lon) OVER x AS dx, vehicle_lat - lag(vehicle_lat) OVER x AS dy
      FROM dp WINDOW x AS (PARTITION BY vehicle_id, trip_id, sd ORDER BY received_at, ping_id))
SELECT ping_id, vehicle_id, trip_id, received_at,
       CASE WHEN NOT (dx = 0 AND dy = 0) THEN
         (degrees(atan2(dx, dy)) + 360) - floor((degrees(atan2(dx, dy)) + 360) / 360) * 360 END AS bearing_deg
FROM w
"""

OBSERVED_STOP_PASSAGES_SQL = LATENESS_CTES + """
, pairs AS (
  SELECT trip_id, service_date, lag(actual_fraction) OVER x AS f1, actual_fraction AS f2,
         lag(received_at) OVER x AS t1, received_at AS t2
  FROM located WINDOW x AS (PARTITION BY trip_id, service_date ORDER BY received_at, ping_id)
), hits AS (
  SELECT q.trip_id, q.service_date, p.stop_sequence, p.stop_id,
         make_timestamp(epoch_us(q.t1) + CAST(round((p.fraction - q.f1) / (q.f2 - q.f1)
                        * (epoch_us(q.t2) - epoch_us(q.t1))) AS BIGINT)) AS passed
  FROM pairs q JOIN progress p ON p.trip_id = q.trip_id AND q.f1 < p.fraction AND p.fraction <= q.f2
  WHERE q.f1 IS NOT NULL AND q.f1 < q.f2
), firsts AS (
  SELECT trip_id, service_date, stop_sequence, any_value(stop_id) AS stop_id, min(passed) AS passed_at
  FROM hits GROUP BY 1, 2, 3
)
SELECT f.trip_id, f.service_date, f.stop_sequence, f.stop_id, CAST(f.passed_at AS TIMESTAMPTZ) AS passed_at,
       CASE WHEN st.arrival_seconds IS NOT NULL THEN CAST(CAST(epoch_us(CAST(f.passed_at AS TIMESTAMPTZ))
         - epoch_us(timezone('America/Los_Angeles', make_timestamp(epoch_us(CAST(f.service_date AS TIMESTAMP))
             + st.arrival_seconds * 1000000))) AS DECIMAL(24, 0)) / 1000000 AS DECIMAL(18, 6)) END AS delay_seconds
FROM firsts f LEFT JOIN st ON st.trip_id = f.trip_id AND st.stop_sequence = f.stop_sequence
"""

# Each route's trimmed lateness in the last seven service dates and in the seven before.
WEEKLY_LATENESS_CHANGE_SQL = LATENESS_CTES + """
, kept AS (
  SELECT route_id, service_date, lateness_seconds, max(service_date) OVER () AS last_date
  FROM lat WHERE abs(lateness_seconds) < 1800
), weeks AS (
  SELECT route_id, service_date > last_date - 7 AS recent, lateness_seconds FROM kept WHERE service_date > last_date - 14
), per_route AS (
  SELECT route_id, count(*) FILTER (recent) AS recent_pings, count(*) FILTER (NOT recent) AS prior_pings,
         CAST(round(CAST(quantile_cont(lateness_seconds, 0.5) FILTER (recent) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1)) AS recent_median_sec,
         CAST(round(CAST(quantile_cont(lateness_seconds, 0.5) FILTER (NOT recent) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1)) AS prior_median_sec,
         CAST(round(CAST(quantile_cont(lateness_seconds, 0.95) FILTER (recent) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1)) AS recent_p95_sec,
         CAST(round(CAST(quantile_cont(lateness_seconds, 0.95) FILTER (NOT recent) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1)) AS prior_p95_sec
  FROM weeks GROUP BY route_id
)
SELECT route_id, recent_pings, prior_pings, recent_median_sec, prior_median_sec,
       recent_median_sec - prior_median_sec AS change_sec, recent_p95_sec, prior_p95_sec
FROM per_route
"""

# Trips without a usable shape, with the shape that most trips with the same stops use.
BORROWED_SHAPES_SQL = LATENESS_CTES + """
, pattern AS (SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS stops FROM st GROUP BY trip_id)
, t AS (SELECT tr.trip_id, tr.shape_id, stops, line.shape_id IS NOT NULL AS drawn FROM tr JOIN pattern USING (trip_id) LEFT JOIN line USING (shape_id))
, best AS (SELECT stops, shape_id AS new_shape_id, count(*) AS n FROM t WHERE drawn GROUP BY stops, shape_id
           QUALIFY row_number() OVER (PARTITION BY stops ORDER BY count(*) DESC, shape_id) = 1)
SELECT t.trip_id, t.shape_id, new_shape_id, coalesce(n, 0) AS n FROM t LEFT JOIN best USING (stops) WHERE NOT drawn
"""

# Their pings and lateness, over a `trips` view that has the borrowed shapes, which the table `links` lists.
RECOVERED_PINGS_SQL = LATENESS_CTES + """
SELECT k.trip_id, k.shape_id, k.new_shape_id, k.n,
       (SELECT count(DISTINCT ping_id) FROM vehicle_positions v WHERE v.trip_id = k.trip_id) AS pings,
       (SELECT count(*) FROM lat WHERE lat.trip_id = k.trip_id) AS recovered,
       (SELECT CAST(round(CAST(quantile_cont(lateness_seconds, 0.5) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1))
        FROM lat WHERE lat.trip_id = k.trip_id AND abs(lateness_seconds) < 1800) AS median
FROM links k
"""
