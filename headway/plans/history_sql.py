"""Reference SQL (DuckDB dialect) for the ping history and load log jobs, used to test them.

Views carry the stored tables' names. Local times use DuckDB's time-zone
functions; whole-table windows stand in for the bucketed previous-row lookup.
"""

CURRENT_SNAPSHOT_LOAD_SQL = """
SELECT ingest_id, source_name, snapshot_date, completed_at,
       CAST(coalesce(list_sum(map_values(row_counts)), 0) AS BIGINT) AS total_rows
FROM ingest_log WHERE status = 'completed'
ORDER BY completed_at DESC NULLS LAST, ingest_id DESC LIMIT 1
"""

LOAD_ROW_COUNTS_SQL = """
WITH c AS (SELECT ingest_id, snapshot_date, completed_at, row_counts FROM ingest_log WHERE status = 'completed'),
prev AS (
  SELECT a.ingest_id,
         (SELECT b.ingest_id FROM c b WHERE b.completed_at < a.completed_at
          ORDER BY b.completed_at DESC, b.ingest_id DESC LIMIT 1) AS prev_id
  FROM c a),
e AS (SELECT ingest_id, snapshot_date, unnest(map_keys(row_counts)) AS table_name,
             unnest(map_values(row_counts)) AS row_count FROM c)
SELECT e.ingest_id, e.snapshot_date, e.table_name, e.row_count, pe.row_count AS previous_count
FROM e JOIN prev p ON p.ingest_id = e.ingest_id
LEFT JOIN e pe ON pe.ingest_id = p.prev_id AND pe.table_name = e.table_name
"""

FEED_DELAY_BY_HOUR_SQL = """
WITH dp AS (SELECT DISTINCT ping_id, received_at, feed_timestamp FROM vehicle_positions WHERE feed_timestamp IS NOT NULL),
polls AS (SELECT received_at, max(feed_timestamp) AS feed, count(*) AS pings FROM dp GROUP BY received_at),
h AS (SELECT *, CAST(make_timestamp(epoch_us(received_at)
                  - epoch_us(timezone('America/Los_Angeles', received_at)) % 3600000000) AS TIMESTAMPTZ) AS hour_start,
             CAST(epoch_us(received_at) - epoch_us(feed) AS DECIMAL(24, 0)) / 1000000 AS delay FROM polls)
SELECT hour_start, count(*) AS polls, CAST(sum(pings) AS BIGINT) AS pings,
       CAST(round(CAST(quantile_cont(delay, 0.5) AS DECIMAL(38, 12)), 1) AS DECIMAL(18, 1)) AS median_delay_sec,
       CAST(round(max(delay), 1) AS DECIMAL(18, 1)) AS max_delay_sec
FROM h GROUP BY hour_start
"""

STALE_FEED_POLLS_SQL = """
WITH dp AS (SELECT DISTINCT ping_id, received_at, feed_timestamp FROM vehicle_positions),
polls AS (SELECT received_at, min(feed_timestamp) AS feed_time, count(*) AS pings FROM dp GROUP BY received_at),
s AS (SELECT *, lag(feed_time) OVER (ORDER BY received_at) AS prev_ft,
             CAST(epoch_us(received_at) - epoch_us(feed_time) AS DECIMAL(24, 0)) / 1000000 AS lag_s FROM polls)
SELECT received_at, feed_time, CAST(round(lag_s, 1) AS DECIMAL(18, 1)) AS lag_seconds,
       coalesce(feed_time = prev_ft, false) AS repeated, pings
FROM s WHERE lag_s > 300 OR coalesce(feed_time = prev_ft, false) OR feed_time IS NULL
"""

REPEATED_VEHICLE_STATES_SQL = """
WITH dp AS (SELECT DISTINCT ping_id, vehicle_id, received_at, feed_timestamp, vehicle_lat, vehicle_lon, trip_id
            FROM vehicle_positions WHERE vehicle_id <> ''),
s AS (SELECT *, lag(ping_id) OVER w AS prev_ping_id, lag(received_at) OVER w AS prev_received_at,
             lag(feed_timestamp) OVER w AS pft, lag(vehicle_lat) OVER w AS plat, lag(vehicle_lon) OVER w AS plon,
             lag(trip_id) OVER w AS ptrip, row_number() OVER w AS rn
      FROM dp WINDOW w AS (PARTITION BY vehicle_id ORDER BY received_at, ping_id))
SELECT ping_id, vehicle_id, received_at, prev_ping_id, prev_received_at FROM s
WHERE rn > 1 AND feed_timestamp = pft AND vehicle_lat = plat AND vehicle_lon = plon AND trip_id IS NOT DISTINCT FROM ptrip
"""

REPLAYED_PING_ROWS_SQL = """
WITH v AS (SELECT ping_id, received_at, feed_timestamp, vehicle_id, trip_id, route_id, direction_id, start_date,
                  vehicle_lat, vehicle_lon, bearing, speed, current_status, current_stop_seq, stop_id,
                  geom.lon AS glon, geom.lat AS glat, count(*) AS n
           FROM vehicle_positions GROUP BY ALL)
SELECT ping_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM v GROUP BY ping_id HAVING sum(n) > 1
"""

PING_HISTORY_DEDUP_SQL = """
SELECT DISTINCT * FROM vehicle_positions
"""

PING_HISTORY_COMPACTION_SQL = """
SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS received_date FROM vehicle_positions
"""

VEHICLE_TRIP_CHANGES_SQL = """
WITH dp AS (SELECT DISTINCT ping_id, vehicle_id, received_at, trip_id FROM vehicle_positions WHERE vehicle_id <> ''),
s AS (SELECT *, lag(trip_id) OVER w AS from_trip_id, lag(received_at) OVER w AS prev_at, row_number() OVER w AS rn
      FROM dp WINDOW w AS (PARTITION BY vehicle_id ORDER BY received_at, ping_id))
SELECT vehicle_id, received_at, ping_id, from_trip_id, trip_id AS to_trip_id,
       CAST(round(CAST(epoch_us(received_at) - epoch_us(prev_at) AS DECIMAL(24, 0)) / 1000000, 1) AS DECIMAL(18, 1))
         AS gap_seconds
FROM s WHERE rn > 1 AND trip_id IS DISTINCT FROM from_trip_id
"""

VEHICLE_DAILY_SUMMARY_SQL = """
WITH dp AS (SELECT DISTINCT ping_id, vehicle_id, trip_id, received_at FROM vehicle_positions)
SELECT vehicle_id, CAST(timezone('America/Los_Angeles', received_at) AS DATE) AS local_date, count(*) AS pings,
       count(DISTINCT trip_id) AS trips, count(*) FILTER (WHERE trip_id IS NULL) AS unassigned,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM dp GROUP BY ALL
"""

PINGS_IN_AREA_SQL = """
SELECT DISTINCT ping_id, received_at, vehicle_id, trip_id, route_id, vehicle_lon, vehicle_lat
FROM vehicle_positions
WHERE vehicle_lon BETWEEN -122.40 AND -122.20 AND vehicle_lat BETWEEN 47.40 AND 47.60
  AND received_at >= TIMESTAMPTZ '2026-10-28 00:00:00+00' AND received_at < TIMESTAMPTZ '2026-10-30 00:00:00+00'
"""

TRIP_PING_HISTORY_SQL = """
WITH top AS (SELECT trip_id FROM vehicle_positions WHERE trip_id IS NOT NULL GROUP BY trip_id
             ORDER BY count(*) DESC, trip_id LIMIT 1)
SELECT DISTINCT * FROM vehicle_positions WHERE trip_id = (SELECT trip_id FROM top)
ORDER BY received_at, ping_id
"""

RECENT_PINGS_SQL = """
SELECT DISTINCT * FROM vehicle_positions
WHERE received_at > (SELECT max(received_at) FROM vehicle_positions) - INTERVAL 300 SECOND
  AND received_at <= (SELECT max(received_at) FROM vehicle_positions)
ORDER BY received_at DESC, ping_id DESC
"""

HOURLY_SERVICE_CURVE_SQL = """
WITH dp AS (SELECT DISTINCT ping_id, received_at, vehicle_id FROM vehicle_positions),
h AS (SELECT CAST(make_timestamp(epoch_us(received_at)
                  - epoch_us(timezone('America/Los_Angeles', received_at)) % 3600000000) AS TIMESTAMPTZ) AS hour_start,
             date_trunc('hour', timezone('America/Los_Angeles', received_at)) AS local_hour,
             CASE WHEN vehicle_id <> '' THEN vehicle_id END AS v FROM dp)
SELECT hour_start, local_hour, count(*) AS pings, count(DISTINCT v) AS vehicles
FROM h GROUP BY GROUPING SETS ((hour_start, local_hour), ())
"""

# Pings within 0.001 degrees of each stop per local hour; of repeated stop ids the smallest row counts.
STOP_AREA_ACTIVITY_SQL = """
WITH sp AS (
  SELECT DISTINCT ON (stop_id) stop_id, TRY_CAST(trim(stop_lon) AS DOUBLE) AS x, TRY_CAST(trim(stop_lat) AS DOUBLE) AS y
  FROM stops WHERE stop_id IS NOT NULL
  ORDER BY stop_id, stop_name NULLS FIRST, TRY_CAST(trim(stop_lat) AS DOUBLE) NULLS FIRST,
           TRY_CAST(trim(stop_lon) AS DOUBLE) NULLS FIRST
), p AS (
  SELECT DISTINCT ping_id, received_at, vehicle_id, trip_id, vehicle_lon, vehicle_lat FROM vehicle_positions
)
SELECT stop_id, CAST(hour(timezone('America/Los_Angeles', received_at)) AS INTEGER) AS hour_of_day, count(*) AS pings,
       count(DISTINCT vehicle_id) FILTER (vehicle_id <> '') AS vehicles,
       count(*) FILTER (trip_id IS NULL OR trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL)) AS unscheduled_pings
FROM p JOIN sp ON abs(vehicle_lon - x) <= 0.001 AND abs(vehicle_lat - y) <= 0.001
GROUP BY ALL
"""
