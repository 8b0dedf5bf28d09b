"""The lateness jobs agree with independent reference SQL over the stored tables."""

import pytest

from conftest import data_dir
from frames import assert_same_rows, duck_rows, duckdb_over, spark_rows
from headway.plans import lateness_jobs as J
from headway.plans import lateness_sql as Q

CASES = [
    ("ping_lateness", J.ping_lateness, Q.PING_LATENESS_SQL, 2e-6, False),
    ("lateness_by_route", J.lateness_by_route, Q.LATENESS_BY_ROUTE_SQL, 1e-9, True),
    ("latest_ping_lateness", J.latest_ping_lateness, Q.LATEST_PING_LATENESS_SQL, 2e-6, True),
    ("lateness_match_diagnostics", J.lateness_match_diagnostics, Q.LATENESS_MATCH_DIAGNOSTICS_SQL, 0, False),
    ("lateness_by_route_hour", J.lateness_by_route_hour, Q.LATENESS_BY_ROUTE_HOUR_SQL, 1e-9, False),
    ("lateness_by_route_direction", J.lateness_by_route_direction, Q.LATENESS_BY_ROUTE_DIRECTION_SQL, 1e-9, False),
    ("lateness_by_route_day", J.lateness_by_route_day, Q.LATENESS_BY_ROUTE_DAY_SQL, 1e-9, False),
    ("lateness_by_stop_segment", J.lateness_by_stop_segment, Q.LATENESS_BY_STOP_SEGMENT_SQL, 1e-9, False),
    ("trip_run_lateness", J.trip_run_lateness, Q.TRIP_RUN_LATENESS_SQL, 1e-9, False),
    ("on_time_share_by_route", J.on_time_share_by_route, Q.ON_TIME_SHARE_BY_ROUTE_SQL, 1e-9, False),
    ("lateness_by_vehicle", J.lateness_by_vehicle, Q.LATENESS_BY_VEHICLE_SQL, 1e-9, False),
    ("most_late_trip_runs", J.most_late_trip_runs, Q.MOST_LATE_TRIP_RUNS_SQL, 1e-9, True),
    ("timed_stop_positions", J.timed_stop_positions_job, Q.TIMED_STOP_POSITIONS_SQL, 1e-12, False),
    ("ping_stop_brackets", J.ping_stop_brackets, Q.PING_STOP_BRACKETS_SQL, 1e-12, False),
    ("ping_current_stop", J.ping_current_stop, Q.PING_CURRENT_STOP_SQL, 1e-12, False),
    ("ping_stop_fanout", J.ping_stop_fanout, Q.PING_STOP_FANOUT_SQL, 1e-12, False),
    ("vehicle_bearing", J.vehicle_bearing, Q.VEHICLE_BEARING_SQL, 1e-9, False),
    ("observed_stop_passages", J.observed_stop_passages, Q.OBSERVED_STOP_PASSAGES_SQL, 2e-6, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,tol,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, tol, ordered):
    folder = data_dir(scale)
    cols, got = spark_rows(job(spark, folder))
    dcols, want = duck_rows(duckdb_over(folder), sql)
    assert cols == dcols
    assert_same_rows(got, want, tol=tol, ordered=ordered)
