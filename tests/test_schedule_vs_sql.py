"""Schedule, geometry and validation jobs agree with reference SQL over the stored tables."""

import pytest

from conftest import data_dir
from frames import assert_same_rows, duck_rows, duckdb_over, spark_rows
from headway.plans import schedule_jobs as J
from headway.plans import schedule_sql as Q

CASES = [
    ("active_service_dates", Q.ACTIVE_SERVICE_DATES_SQL),
    ("trip_schedule_span", Q.TRIP_SCHEDULE_SPAN_SQL),
    ("scheduled_trips_by_route_date", Q.SCHEDULED_TRIPS_BY_ROUTE_DATE_SQL),
    ("scheduled_headways", Q.SCHEDULED_HEADWAYS_SQL),
    ("unobserved_trip_runs", Q.UNOBSERVED_TRIP_RUNS_SQL),
    ("ping_trip_service_mismatch", Q.PING_TRIP_SERVICE_MISMATCH_SQL),
    ("stop_order_anomalies", Q.STOP_ORDER_ANOMALIES_SQL),
    ("stop_points", Q.STOP_POINTS_SQL),
    ("shape_polylines", Q.SHAPE_POLYLINES_SQL),
    ("stop_station_roots", Q.STOP_STATION_ROOTS_SQL),
    ("required_column_violations", Q.REQUIRED_COLUMN_VIOLATIONS_SQL),
    ("foreign_key_orphans", Q.FOREIGN_KEY_ORPHANS_SQL),
    ("key_uniqueness_violations", Q.KEY_UNIQUENESS_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    cols, got = spark_rows(getattr(J, name)(spark, folder))
    dcols, want = duck_rows(duckdb_over(folder), sql)
    assert cols == dcols
    assert_same_rows(got, want, tol=1e-9)
