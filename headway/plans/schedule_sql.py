"""Reference SQL (DuckDB dialect) for the schedule, geometry and validation jobs, used to test them."""

from headway.plans.lateness_sql import LATENESS_CTES

_TYPED_CAL = """
WITH cal AS (
  SELECT DISTINCT ON (service_id) service_id,
         trim(monday) = '1' AS mo, trim(tuesday) = '1' AS tu, trim(wednesday) = '1' AS we,
         trim(thursday) = '1' AS th, trim(friday) = '1' AS fr, trim(saturday) = '1' AS sa, trim(sunday) = '1' AS su,
         strptime(trim(start_date), '%Y%m%d')::DATE AS sd, strptime(trim(end_date), '%Y%m%d')::DATE AS ed
  FROM calendar WHERE service_id IS NOT NULL ORDER BY service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday
), cd AS (
  SELECT service_id, strptime(trim(date), '%Y%m%d')::DATE AS d, CAST(trim(exception_type) AS INTEGER) AS et
  FROM calendar_dates
), days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-10-25', DATE '2026-11-08', INTERVAL 1 DAY) t(d)
), reg AS (
  SELECT cal.service_id, days.d FROM cal JOIN days ON days.d BETWEEN cal.sd AND cal.ed
  WHERE CASE dayofweek(days.d) WHEN 0 THEN su WHEN 1 THEN mo WHEN 2 THEN tu WHEN 3 THEN we
                               WHEN 4 THEN th WHEN 5 THEN fr ELSE sa END
), active AS (
  SELECT service_id, d AS service_date, false AS added FROM reg
  WHERE NOT EXISTS (SELECT 1 FROM cd WHERE cd.service_id = reg.service_id AND cd.d = reg.d AND cd.et = 2)
  UNION
  SELECT service_id, d, true FROM cd WHERE et = 1 AND d BETWEEN DATE '2026-10-25' AND DATE '2026-11-07'
), active_dates AS (
  SELECT service_id, service_date, bool_and(added) AS added FROM active GROUP BY ALL
)
"""

ACTIVE_SERVICE_DATES_SQL = _TYPED_CAL + "SELECT * FROM active_dates"

_SECS = """CASE WHEN regexp_matches(trim({c}), '^[0-9]+:[0-5][0-9]:[0-5][0-9]$') THEN
           CAST(split_part(trim({c}), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim({c}), ':', 2) AS BIGINT) * 60
           + CAST(split_part(trim({c}), ':', 3) AS BIGINT) END"""

_STOPS_TRIPS = """
, trp AS (
  SELECT DISTINCT ON (trip_id) trip_id, route_id, service_id, TRY_CAST(trim(direction_id) AS SMALLINT) AS direction_id
  FROM trips WHERE trip_id IS NOT NULL
  ORDER BY trip_id, route_id NULLS FIRST, service_id NULLS FIRST, trip_short_name NULLS FIRST,
           trip_headsign NULLS FIRST, TRY_CAST(trim(direction_id) AS SMALLINT) NULLS FIRST, block_id NULLS FIRST,
           shape_id NULLS FIRST
), stt AS (
  SELECT DISTINCT ON (trip_id, seq) * FROM (
    SELECT trip_id, TRY_CAST(trim(stop_sequence) AS INTEGER) AS seq, stop_id,
           """ + _SECS.format(c="arrival_time") + """ AS arr, """ + _SECS.format(c="departure_time") + """ AS dep
    FROM stop_times WHERE trip_id IS NOT NULL AND TRY_CAST(trim(stop_sequence) AS INTEGER) IS NOT NULL)
  ORDER BY trip_id, seq, stop_id NULLS FIRST, arr NULLS FIRST, dep NULLS FIRST
), tstat AS (
  SELECT trip_id, count(*) AS n_stops, count(arr) AS n_timed, min(arr) AS start_seconds, max(arr) AS end_seconds,
         arg_min(dep, seq) AS first_departure, arg_max(arr, seq) AS last_arrival
  FROM stt GROUP BY trip_id
)
"""

TRIP_SCHEDULE_SPAN_SQL = _TYPED_CAL + _STOPS_TRIPS + """
SELECT s.trip_id, t.route_id, s.n_stops, s.n_timed, s.start_seconds, s.end_seconds,
       s.end_seconds - s.start_seconds AS duration_seconds, s.end_seconds >= 86400 AS past_midnight
FROM tstat s LEFT JOIN trp t USING (trip_id)
"""

SCHEDULED_TRIPS_BY_ROUTE_DATE_SQL = _TYPED_CAL + _STOPS_TRIPS + """
SELECT t.route_id, a.service_date, count(*) AS trips, CAST(coalesce(sum(s.n_timed), 0) AS BIGINT) AS stop_events,
       min(s.first_departure) AS first_departure, max(s.last_arrival) AS last_arrival
FROM trp t JOIN active_dates a USING (service_id) LEFT JOIN tstat s USING (trip_id)
GROUP BY ALL
"""

SCHEDULED_HEADWAYS_SQL = _TYPED_CAL + _STOPS_TRIPS + """
, ev AS (SELECT t.route_id, t.direction_id, t.service_id, s.stop_id, s.trip_id, s.seq AS stop_sequence,
                s.arr AS arrival_seconds
         FROM stt s JOIN trp t USING (trip_id) WHERE s.arr IS NOT NULL),
w AS (SELECT *, lag(trip_id) OVER x AS prev_trip_id, arrival_seconds - lag(arrival_seconds) OVER x AS headway_seconds,
             row_number() OVER x AS rn
      FROM ev WINDOW x AS (PARTITION BY route_id, direction_id, service_id, stop_id
                           ORDER BY arrival_seconds, trip_id, stop_sequence))
SELECT route_id, direction_id, service_id, stop_id, trip_id, stop_sequence, arrival_seconds, prev_trip_id,
       headway_seconds FROM w WHERE rn > 1
"""

UNOBSERVED_TRIP_RUNS_SQL = _TYPED_CAL + _STOPS_TRIPS + """
, seen AS (SELECT DISTINCT trip_id, coalesce(start_date, CAST(timezone('America/Los_Angeles', received_at) AS DATE))
                  AS service_date FROM vehicle_positions WHERE trip_id IS NOT NULL)
SELECT t.trip_id, a.service_date, t.route_id, s.start_seconds
FROM trp t JOIN tstat s USING (trip_id) JOIN active_dates a USING (service_id)
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.trip_id = t.trip_id AND seen.service_date = a.service_date)
"""

PING_TRIP_SERVICE_MISMATCH_SQL = _TYPED_CAL + _STOPS_TRIPS + """
, p AS (SELECT DISTINCT ping_id, trip_id, coalesce(start_date,
               CAST(timezone('America/Los_Angeles', received_at) AS DATE)) AS service_date
        FROM vehicle_positions WHERE trip_id IS NOT NULL),
pt AS (SELECT p.*, t.service_id FROM p JOIN trp t USING (trip_id)),
chk AS (
  SELECT pt.*,
    (EXISTS (SELECT 1 FROM cd WHERE cd.service_id = pt.service_id AND cd.d = pt.service_date AND cd.et = 1)
     OR (EXISTS (SELECT 1 FROM cal WHERE cal.service_id = pt.service_id AND pt.service_date BETWEEN cal.sd AND cal.ed
                 AND CASE dayofweek(pt.service_date) WHEN 0 THEN su WHEN 1 THEN mo WHEN 2 THEN tu WHEN 3 THEN we
                     WHEN 4 THEN th WHEN 5 THEN fr ELSE sa END)
         AND NOT EXISTS (SELECT 1 FROM cd WHERE cd.service_id = pt.service_id AND cd.d = pt.service_date AND cd.et = 2)))
      AS runs,
    (EXISTS (SELECT 1 FROM cd WHERE cd.service_id = pt.service_id AND cd.d = pt.service_date - 1 AND cd.et = 1)
     OR (EXISTS (SELECT 1 FROM cal WHERE cal.service_id = pt.service_id
                 AND pt.service_date - 1 BETWEEN cal.sd AND cal.ed
                 AND CASE dayofweek(pt.service_date - 1) WHEN 0 THEN su WHEN 1 THEN mo WHEN 2 THEN tu WHEN 3 THEN we
                     WHEN 4 THEN th WHEN 5 THEN fr ELSE sa END)
         AND NOT EXISTS (SELECT 1 FROM cd WHERE cd.service_id = pt.service_id AND cd.d = pt.service_date - 1
                         AND cd.et = 2))) AS runs_previous_day
  FROM pt)
SELECT ping_id, trip_id, service_id, service_date, runs_previous_day FROM chk WHERE NOT runs
"""

STOP_ORDER_ANOMALIES_SQL = LATENESS_CTES + """
, w AS (SELECT trip_id, stop_sequence, stop_id, fraction,
               lag(fraction) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS prev_fraction FROM progress)
SELECT * FROM w WHERE fraction < prev_fraction
"""

STOP_POINTS_SQL = """
SELECT DISTINCT ON (stop_id) stop_id,
       {'lon': TRY_CAST(trim(stop_lon) AS DOUBLE), 'lat': TRY_CAST(trim(stop_lat) AS DOUBLE)} AS geom,
       stop_name, parent_station
FROM stops
WHERE stop_id IN (SELECT stop_id FROM (
  SELECT DISTINCT ON (stop_id) stop_id, TRY_CAST(trim(stop_lat) AS DOUBLE) AS la, TRY_CAST(trim(stop_lon) AS DOUBLE) AS lo
  FROM stops ORDER BY stop_id, stop_name NULLS FIRST, TRY_CAST(trim(stop_lat) AS DOUBLE) NULLS FIRST,
                      TRY_CAST(trim(stop_lon) AS DOUBLE) NULLS FIRST) WHERE la IS NOT NULL AND lo IS NOT NULL)
ORDER BY stop_id, stop_name NULLS FIRST, TRY_CAST(trim(stop_lat) AS DOUBLE) NULLS FIRST,
         TRY_CAST(trim(stop_lon) AS DOUBLE) NULLS FIRST
"""

SHAPE_POLYLINES_SQL = """
WITH sh AS (
  SELECT shape_id, TRY_CAST(trim(shape_pt_sequence) AS INTEGER) AS seq,
         TRY_CAST(trim(shape_pt_lon) AS DOUBLE) AS lon, TRY_CAST(trim(shape_pt_lat) AS DOUBLE) AS lat
  FROM shapes)
SELECT shape_id, coalesce(list({'lon': lon, 'lat': lat} ORDER BY seq, lon, lat)
         FILTER (WHERE seq IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL), []) AS geom,
       CAST(count(*) AS INTEGER) AS n_points
FROM sh WHERE shape_id IS NOT NULL
GROUP BY shape_id
"""

STOP_STATION_ROOTS_SQL = """
WITH RECURSIVE s AS (
  SELECT DISTINCT stop_id, parent_station FROM stops WHERE stop_id IS NOT NULL
), ids AS (SELECT DISTINCT stop_id FROM s),
link AS (SELECT s.stop_id, CASE WHEN s.parent_station IN (SELECT stop_id FROM ids) THEN s.parent_station END AS anc FROM s),
walk(stop_id, cur, depth) AS (
  SELECT stop_id, stop_id, 0 FROM link
  UNION ALL
  SELECT w.stop_id, l.anc, w.depth + 1 FROM walk w JOIN link l ON l.stop_id = w.cur
  WHERE l.anc IS NOT NULL AND w.depth < (SELECT count(*) FROM ids)
), ends AS (
  SELECT w.stop_id, w.cur, w.depth FROM walk w JOIN link l ON l.stop_id = w.cur WHERE l.anc IS NULL
)
SELECT i.stop_id, e.cur AS root_stop_id, CAST(e.depth AS INTEGER) AS depth
FROM ids i LEFT JOIN ends e USING (stop_id)
"""

REQUIRED_COLUMN_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'stops' AS table_name, 'stop_lat' AS column_name, count(*) FILTER (WHERE stop_lat IS NULL) AS null_rows FROM stops
  UNION ALL SELECT 'stops', 'stop_lon', count(*) FILTER (WHERE stop_lon IS NULL) FROM stops
  UNION ALL SELECT 'stops', 'stop_name', count(*) FILTER (WHERE stop_name IS NULL) FROM stops
  UNION ALL SELECT 'stops', 'stop_id', count(*) FILTER (WHERE stop_id IS NULL) FROM stops
  UNION ALL SELECT 'shapes', 'shape_id', count(*) FILTER (WHERE shape_id IS NULL) FROM shapes
  UNION ALL SELECT 'shapes', 'shape_pt_sequence', count(*) FILTER (WHERE shape_pt_sequence IS NULL) FROM shapes
  UNION ALL SELECT 'shapes', 'shape_pt_lat', count(*) FILTER (WHERE shape_pt_lat IS NULL) FROM shapes
  UNION ALL SELECT 'shapes', 'shape_pt_lon', count(*) FILTER (WHERE shape_pt_lon IS NULL) FROM shapes
  UNION ALL SELECT 'trips', 'route_id', count(*) FILTER (WHERE route_id IS NULL) FROM trips
  UNION ALL SELECT 'trips', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM trips
  UNION ALL SELECT 'trips', 'service_id', count(*) FILTER (WHERE service_id IS NULL) FROM trips
  UNION ALL SELECT 'stop_times', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM stop_times
  UNION ALL SELECT 'stop_times', 'stop_id', count(*) FILTER (WHERE stop_id IS NULL) FROM stop_times
  UNION ALL SELECT 'stop_times', 'stop_sequence', count(*) FILTER (WHERE stop_sequence IS NULL) FROM stop_times
  UNION ALL SELECT 'routes', 'agency_id', count(*) FILTER (WHERE agency_id IS NULL) FROM routes
  UNION ALL SELECT 'routes', 'route_id', count(*) FILTER (WHERE route_id IS NULL) FROM routes
  UNION ALL SELECT 'routes', 'route_type', count(*) FILTER (WHERE route_type IS NULL) FROM routes
  UNION ALL SELECT 'agency', 'agency_id', count(*) FILTER (WHERE agency_id IS NULL) FROM agency
  UNION ALL SELECT 'agency', 'agency_name', count(*) FILTER (WHERE agency_name IS NULL) FROM agency
  UNION ALL SELECT 'agency', 'agency_url', count(*) FILTER (WHERE agency_url IS NULL) FROM agency
  UNION ALL SELECT 'agency', 'agency_timezone', count(*) FILTER (WHERE agency_timezone IS NULL) FROM agency
  UNION ALL SELECT 'calendar_dates', 'service_id', count(*) FILTER (WHERE service_id IS NULL) FROM calendar_dates
  UNION ALL SELECT 'calendar_dates', 'date', count(*) FILTER (WHERE date IS NULL) FROM calendar_dates
  UNION ALL SELECT 'calendar_dates', 'exception_type', count(*) FILTER (WHERE exception_type IS NULL) FROM calendar_dates
  UNION ALL SELECT 'calendar', 'service_id', count(*) FILTER (WHERE service_id IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'monday', count(*) FILTER (WHERE monday IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'tuesday', count(*) FILTER (WHERE tuesday IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'wednesday', count(*) FILTER (WHERE wednesday IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'thursday', count(*) FILTER (WHERE thursday IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'friday', count(*) FILTER (WHERE friday IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'saturday', count(*) FILTER (WHERE saturday IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'sunday', count(*) FILTER (WHERE sunday IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM calendar
  UNION ALL SELECT 'calendar', 'end_date', count(*) FILTER (WHERE end_date IS NULL) FROM calendar
) WHERE null_rows > 0
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'routes' AS table_name, 'agency_id' AS column_name, agency_id AS value, count(*) AS rows FROM routes
  WHERE agency_id IS NOT NULL AND agency_id NOT IN (SELECT agency_id FROM agency WHERE agency_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'trips', 'route_id', route_id, count(*) FROM trips
  WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'stop_times', 'trip_id', trip_id, count(*) FROM stop_times
  WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'stop_times', 'stop_id', stop_id, count(*) FROM stop_times
  WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'stops', 'parent_station', parent_station, count(*) FROM stops
  WHERE parent_station IS NOT NULL AND parent_station NOT IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL)
  GROUP BY ALL
"""

KEY_UNIQUENESS_VIOLATIONS_SQL = """
SELECT 'agency' AS table_name, coalesce(agency_id, '') AS key_value, count(*) AS occurrences FROM agency GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'routes', coalesce(route_id, ''), count(*) FROM routes GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'stops', coalesce(stop_id, ''), count(*) FROM stops GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'calendar', coalesce(service_id, ''), count(*) FROM calendar GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'calendar_dates', coalesce(service_id, '') || '|' ||
    coalesce(strftime(TRY_CAST(strptime(trim(date), '%Y%m%d') AS DATE), '%Y-%m-%d'), date, ''), count(*)
  FROM calendar_dates GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'shapes', coalesce(shape_id, '') || '|' ||
    coalesce(CAST(TRY_CAST(trim(shape_pt_sequence) AS INTEGER) AS VARCHAR), shape_pt_sequence, ''), count(*)
  FROM shapes GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'trips', coalesce(trip_id, ''), count(*) FROM trips GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'stop_times', coalesce(trip_id, '') || '|' ||
    coalesce(CAST(TRY_CAST(trim(stop_sequence) AS INTEGER) AS VARCHAR), stop_sequence, ''), count(*)
  FROM stop_times GROUP BY 2 HAVING count(*) > 1
"""
