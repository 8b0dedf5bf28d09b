"""Reference SQL (DuckDB dialect) for the planners' reports and the history roll-up, used to test them."""

from headway.plans.lateness_sql import LATENESS_CTES, OBSERVED_STOP_PASSAGES_SQL, TRIP_RUN_LATENESS_SQL, _r1
from headway.plans.schedule_sql import ACTIVE_SERVICE_DATES_SQL

SEGMENT_RUNNING_TIMES_SQL = LATENESS_CTES + f"""
, passages AS ({OBSERVED_STOP_PASSAGES_SQL}), segments AS (
  SELECT trip_id, stop_sequence AS s1, stop_id AS from_stop_id, arrival_seconds AS a1,
         lead(stop_sequence) OVER w AS s2, lead(stop_id) OVER w AS to_stop_id, lead(arrival_seconds) OVER w AS a2
  FROM st WHERE arrival_seconds IS NOT NULL WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)
), runs AS (
  SELECT tr.route_id, tr.direction_id, g.from_stop_id, g.to_stop_id,
         CAST(hour(timezone('America/Los_Angeles', p1.passed_at)) AS INTEGER) AS hour_of_day,
         CAST(g.a2 - g.a1 AS DOUBLE) AS planned, (epoch_us(p2.passed_at) - epoch_us(p1.passed_at)) / 1e6 AS seen
  FROM segments g JOIN passages p1 ON p1.trip_id = g.trip_id AND p1.stop_sequence = g.s1
  JOIN passages p2 ON p2.trip_id = g.trip_id AND p2.stop_sequence = g.s2 AND p2.service_date = p1.service_date
  JOIN tr ON tr.trip_id = g.trip_id
)
SELECT route_id, direction_id, from_stop_id, to_stop_id, hour_of_day, count(*) AS runs,
       {_r1("quantile_cont(planned, 0.5)")} AS scheduled_median_sec, {_r1("quantile_cont(seen, 0.5)")} AS observed_median_sec,
       {_r1("quantile_cont(seen, 0.95)")} AS observed_p95_sec
FROM runs GROUP BY 1, 2, 3, 4, 5
"""

# All predictions, whatever the distance of the ping from its shape.
ARRIVAL_PREDICTION_ACCURACY_SQL = LATENESS_CTES + f"""
, passages AS ({OBSERVED_STOP_PASSAGES_SQL}), errors AS (
  SELECT l.route_id, CAST((epoch_us(p.passed_at) - epoch_us(l.received_at)) // 300000000 * 5 AS INTEGER) AS minutes_ahead,
         (epoch_us(timezone('America/Los_Angeles', make_timestamp(epoch_us(CAST(l.service_date AS TIMESTAMP))
            + t.arrival_seconds * 1000000))) - epoch_us(p.passed_at)) / 1e6 + CAST(l.lateness_seconds AS DOUBLE) AS error
  FROM lat l JOIN timed t ON t.trip_id = l.trip_id AND t.fraction > l.actual_fraction
  JOIN passages p ON p.trip_id = l.trip_id AND p.service_date = l.service_date AND p.stop_sequence = t.stop_sequence
  WHERE abs(l.lateness_seconds) < 1800 AND p.passed_at > l.received_at
)
SELECT route_id, minutes_ahead, count(*) AS predictions, {_r1("quantile_cont(error, 0.5)")} AS median_error_sec,
       {_r1("quantile_cont(abs(error), 0.5)")} AS median_abs_error_sec,
       {_r1("quantile_cont(abs(error), 0.95)")} AS p95_abs_error_sec
FROM errors GROUP BY 1, 2
"""

BLOCK_DELAY_CARRYOVER_SQL = LATENESS_CTES + f"""
, seen AS ({TRIP_RUN_LATENESS_SQL}), running AS ({ACTIVE_SERVICE_DATES_SQL}), span AS (
  SELECT trip_id, min(arrival_seconds) AS s, max(arrival_seconds) AS e FROM st WHERE arrival_seconds IS NOT NULL GROUP BY 1
), runs AS (
  SELECT r.service_date, tr.block_id, tr.trip_id, s, e,
         row_number() OVER (PARTITION BY r.service_date, tr.block_id ORDER BY s, tr.trip_id) AS nth
  FROM tr JOIN span USING (trip_id) JOIN running r ON r.service_id = tr.service_id WHERE tr.block_id IS NOT NULL
)
SELECT b.service_date, b.block_id, a.trip_id AS from_trip_id, b.trip_id AS to_trip_id, b.s - a.e AS layover_sec,
       x.last_lateness_sec AS arrival_lateness_sec, y.first_lateness_sec AS departure_lateness_sec,
       CAST(greatest(x.last_lateness_sec - (b.s - a.e), 0) AS DECIMAL(18, 1)) AS carried_sec
FROM runs a JOIN runs b ON b.service_date = a.service_date AND b.block_id = a.block_id AND b.nth = a.nth + 1
JOIN seen x ON x.trip_id = a.trip_id AND x.service_date = a.service_date
JOIN seen y ON y.trip_id = b.trip_id AND y.service_date = b.service_date
"""

# Seven days are kept.
HISTORY_RETENTION_ROLLUP_SQL = LATENESS_CTES + f"""
, days AS (
  SELECT DISTINCT ping_id, vehicle_id, trip_id, route_id,
         coalesce(start_date, CAST(timezone('America/Los_Angeles', received_at) AS DATE)) AS service_date
  FROM vehicle_positions
), old AS (
  SELECT d.ping_id, d.vehicle_id, d.service_date,
         CASE WHEN tr.trip_id IS NULL THEN d.route_id ELSE tr.route_id END AS route_id, late.lateness_seconds AS late
  FROM days d LEFT JOIN tr ON tr.trip_id = d.trip_id
  LEFT JOIN (SELECT ping_id, lateness_seconds FROM lat WHERE abs(lateness_seconds) < 1800) late ON late.ping_id = d.ping_id
  WHERE d.service_date < (SELECT max(CAST(timezone('America/Los_Angeles', received_at) AS DATE)) FROM vehicle_positions) - 7
)
SELECT service_date, route_id, count(*) AS pings, count(DISTINCT nullif(vehicle_id, '')) AS vehicles,
       count(late) AS lateness_pings, {_r1("avg(late)")} AS mean_lateness_sec,
       {_r1("quantile_cont(late, 0.5)")} AS median_lateness_sec, {_r1("quantile_cont(late, 0.95)")} AS p95_lateness_sec
FROM old GROUP BY 1, 2
"""
