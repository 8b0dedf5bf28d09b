"""The ping history and load log jobs agree with reference SQL over the stored tables."""

import pytest

from conftest import data_dir
from frames import assert_same_rows, duck_rows, duckdb_over, spark_rows
from headway.plans import history_jobs as J
from headway.plans import history_sql as Q

CASES = [
    ("current_snapshot_load", Q.CURRENT_SNAPSHOT_LOAD_SQL, True),
    ("load_row_counts", Q.LOAD_ROW_COUNTS_SQL, False),
    ("feed_delay_by_hour", Q.FEED_DELAY_BY_HOUR_SQL, False),
    ("stale_feed_polls", Q.STALE_FEED_POLLS_SQL, False),
    ("repeated_vehicle_states", Q.REPEATED_VEHICLE_STATES_SQL, False),
    ("replayed_ping_rows", Q.REPLAYED_PING_ROWS_SQL, False),
    ("ping_history_dedup", Q.PING_HISTORY_DEDUP_SQL, False),
    ("ping_history_compaction", Q.PING_HISTORY_COMPACTION_SQL, False),
    ("vehicle_trip_changes", Q.VEHICLE_TRIP_CHANGES_SQL, False),
    ("vehicle_daily_summary", Q.VEHICLE_DAILY_SUMMARY_SQL, False),
    ("pings_in_area", Q.PINGS_IN_AREA_SQL, False),
    ("trip_ping_history", Q.TRIP_PING_HISTORY_SQL, True),
    ("recent_pings", Q.RECENT_PINGS_SQL, True),
    ("hourly_service_curve", Q.HOURLY_SERVICE_CURVE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, ordered):
    folder = data_dir(scale)
    cols, got = spark_rows(getattr(J, name)(spark, folder))
    dcols, want = duck_rows(duckdb_over(folder), sql)
    assert cols == dcols
    assert_same_rows(got, want, tol=1e-9, ordered=ordered)


def test_approx_distinct_vehicles_within_bounds(spark):
    folder = data_dir("sf0.01")
    approx = {r["hour_start"]: r for r in J.approx_distinct_vehicles_by_hour(spark, folder).collect()}
    exact = {r["hour_start"]: r for r in J.hourly_service_curve(spark, folder).collect() if r["hour_start"] is not None}
    assert approx.keys() == exact.keys()
    for h, e in exact.items():
        a = approx[h]
        assert a["pings"] == e["pings"]
        if e["vehicles"] < 100:
            assert a["approx_vehicles"] == e["vehicles"]
        else:
            assert abs(a["approx_vehicles"] - e["vehicles"]) <= 0.05 * e["vehicles"]
