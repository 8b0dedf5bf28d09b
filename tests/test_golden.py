"""A hand-computed case: one L-shaped route, two trips, ten pings."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from headway.functions.timecols import seconds_to_interval
from headway.operators import lateness as L
from headway.operators import reports as R
from headway.operators.locate import locate_on_shapes
from headway.operators.progress import timed_stop_positions, trip_stop_progress

UTC = dt.timezone.utc


def _tables(spark):
    shapes = spark.createDataFrame(
        [("s1", 3, 47.75, -122.25), ("s1", 1, 47.5, -122.5), ("s1", 2, 47.5, -122.25)],
        "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")
    stops = spark.createDataFrame(
        [("A", "A", 47.5, -122.4375, None), ("B", "B", 47.5, -122.25, None), ("C", "C", 47.625, -122.25, None),
         ("D", "D", 47.75, -122.25, None)],
        "stop_id string, stop_name string, stop_lat double, stop_lon double, parent_station string")
    trips = spark.createDataFrame([("t1", "r1", "s1", None), ("t2", "r1", "s1", None)],
                                  "trip_id string, route_id string, shape_id string, direction_id smallint")
    times = [("t1", 1, "A", 8 * 3600), ("t1", 2, "B", 8 * 3600 + 360), ("t1", 3, "C", None),
             ("t1", 4, "D", 8 * 3600 + 960), ("t2", 1, "A", 24 * 3600 + 3000), ("t2", 2, "B", 24 * 3600 + 3360),
             ("t2", 3, "C", None), ("t2", 4, "D", 25 * 3600 + 360)]
    st = spark.createDataFrame(times, "trip_id string, stop_sequence int, stop_id string, s bigint") \
        .withColumn("arrival_time", seconds_to_interval("s"))

    def at(*a):
        return dt.datetime(*a, tzinfo=UTC)

    pings = spark.createDataFrame([
        (1, "v", "t1", -122.375, 47.5, None, at(2026, 6, 24, 15, 3, 30)),
        (2, "v", "t1", -122.25, 47.5, None, at(2026, 6, 24, 15, 5, 30)),
        (3, "v", "t1", -122.24, 47.625, None, at(2026, 6, 24, 15, 13, 0)),
        (4, "v", "t1", -122.5, 47.5, None, at(2026, 6, 24, 14, 58, 0)),
        (5, "v", "t1", -122.25, 47.75, None, at(2026, 6, 24, 15, 17, 0)),
        (6, "v", "t1", -122.375, 47.5, None, at(2026, 6, 24, 15, 32, 0)),
        (7, "v", "t2", -122.375, 47.5, dt.date(2026, 6, 24), at(2026, 6, 25, 7, 53, 0)),
        (8, "v", "t2", -122.375, 47.5, None, at(2026, 6, 25, 7, 53, 0)),
        (9, "v", "unknown", -122.375, 47.5, None, at(2026, 6, 24, 15, 0, 0)),
        (10, "v", None, -122.375, 47.5, None, at(2026, 6, 24, 15, 0, 0)),
    ], "ping_id long, vehicle_id string, trip_id string, vehicle_lon double, vehicle_lat double, start_date date, "
       "received_at timestamp")
    return shapes, stops, trips, st, pings


def test_golden_lateness_and_reports(spark):
    shapes, stops, trips, st, pings = _tables(spark)
    progress = trip_stop_progress(st, trips, stops, shapes)
    fr = {r.stop_id: r.fraction for r in progress.where("trip_id = 't1'").collect()}
    assert fr == {"A": 0.125, "B": 0.5, "C": 0.75, "D": 1.0}
    located = L.located_pings(pings, trips, shapes)
    lat = L.ping_lateness(located, timed_stop_positions(progress, st))
    got = {r.ping_id: r.lateness_seconds for r in lat.collect()}
    assert got == {1: Decimal("90"), 2: Decimal("-30"), 3: Decimal("120"), 6: Decimal("1800"), 7: Decimal("60"),
                   8: Decimal("-86340")}
    rep = R.lateness_by_route(lat).collect()
    assert [(r.pings, r.mean_lateness_sec, r.median_lateness_sec, r.p95_lateness_sec, r.min_lateness_sec,
             r.max_lateness_sec) for r in rep] == [(4, Decimal("60.0"), Decimal("75.0"), Decimal("115.5"),
                                                   Decimal("-30.0"), Decimal("120.0"))]
    diag = {r.stage: r.pings for r in L.match_diagnostics(pings, trips, progress).collect()}
    assert list(diag.values()) == [10, 9, 8, 8, 1, 1]


def test_spread_and_broadcast_locate_agree(spark):
    shapes, stops, trips, st, pings = _tables(spark)
    # Other pings under one id, a missing position and a shape of a single point.
    points = pings.select(F.lit(1).alias("ping_id"), F.lit("s1").alias("shape_id"), "vehicle_lon", "vehicle_lat")
    points = points.unionByName(spark.createDataFrame(
        [(2, "s1", None, 1.0), (3, "dot", 5.0, 5.0), (4, "none", 5.0, 5.0), (5, None, 5.0, 5.0)], "ping_id int, shape_id string, vehicle_lon double, vehicle_lat double"))
    shapes = shapes.unionByName(spark.createDataFrame([("dot", 7.0, 8.0, 1)],
        "shape_id string, shape_pt_lon double, shape_pt_lat double, shape_pt_sequence int"), allowMissingColumns=True)
    a, b = (sorted(map(tuple, locate_on_shapes(points, shapes, lon_col="vehicle_lon", lat_col="vehicle_lat", method=m).collect()))
            for m in ("broadcast", "spread"))
    assert a == b and len(a) == pings.where("vehicle_lon is not null and vehicle_lat is not null").count() + 1
    assert (3, "dot", 5.0, 5.0, 0.0, 7.0, 8.0) in a
