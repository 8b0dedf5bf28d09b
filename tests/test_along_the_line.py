"""Metres along shapes, vehicle status at stops, approximate quantiles and file checks on hand-computed rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from headway.operators.geometry import shape_lengths
from headway.operators.lateness import ping_shape_location
from headway.operators.progress import trip_stop_progress
from headway.operators.reports import approx_lateness_quantiles_by_route
from headway.operators.validate import snapshot_cast_failures, snapshot_column_alignment

# A degree of the equator is a 360th of the ellipsoid's circumference there; the first degree of a meridian is shorter.
EQUATOR_DEGREE, MERIDIAN_DEGREE = 111319.490793, 110574.388558


def shapes_of(spark):
    return spark.createDataFrame(
        [("bent", 1, 0.0, 0.0), ("bent", 2, 0.0, 1.0), ("bent", 10, 1.0, 1.0), ("bent", 11, 1.0, 1.0), ("dot", 1, 5.0, 5.0),
         # Two trig points whose distance is published with the method.
         ("hills", 1, -(37 + 57 / 60 + 3.7203 / 3600), 144 + 25 / 60 + 29.5244 / 3600),
         ("hills", 2, -(37 + 39 / 60 + 10.1561 / 3600), 143 + 55 / 60 + 35.3839 / 3600)],
        "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")


def test_lengths_and_metres_along_a_shape(spark):
    shapes = shapes_of(spark)
    bent = EQUATOR_DEGREE + MERIDIAN_DEGREE
    lengths = {r.shape_id: (r.length_m, r.planar_length_deg) for r in shape_lengths(shapes).collect()}
    assert lengths["bent"] == pytest.approx((bent, 2.0), abs=1e-3) and lengths["dot"] == (0, 0)
    assert lengths["hills"][0] == pytest.approx(54972.271, abs=2e-3)
    trips = spark.createDataFrame([("T", "bent"), ("P", "dot"), ("none", None)], "trip_id string, shape_id string")
    stops = spark.createDataFrame([("A", "A", 0.1, 0.5, None), ("B", "B", 2.0, 1.0, None), ("lost", "C", None, 1.0, None)],
                                  "stop_id string, stop_name string, stop_lat double, stop_lon double, parent_station string")
    times = spark.createDataFrame([("T", 1, "A"), ("T", 2, "B"), ("T", 3, "lost"), ("P", 1, "A"), ("none", 1, "A")],
                                  "trip_id string, stop_sequence int, stop_id string")
    got = {(r.trip_id, r.stop_id): (r.fraction, r.distance_meters) for r in trip_stop_progress(times, trips, stops, shapes).collect()}
    assert got == {("T", "A"): pytest.approx((0.25, bent / 4), abs=1e-3), ("T", "B"): pytest.approx((1, bent), abs=1e-3), ("P", "A"): (0, 0)}
    located = spark.createDataFrame([(1, "bent", 0.75)], "ping_id long, shape_id string, actual_fraction double")
    for name in ("vehicle_id", "trip_id", "route_id", "received_at", "service_date"):
        located = located.withColumn(name, F.lit(None).cast("string"))
    assert ping_shape_location(located, shapes).first().distance_meters == pytest.approx(bent * 0.75, abs=1e-3)


def test_approximate_quantiles_leave_outliers_out(spark):
    rows = spark.range(1001).select(F.lit("r").alias("route_id"), F.col("id").cast("decimal(18,6)").alias("lateness_seconds"))
    rows = rows.unionByName(rows.withColumn("lateness_seconds", F.lit(Decimal(1800)).cast("decimal(18,6)")))
    assert [tuple(r) for r in approx_lateness_quantiles_by_route(rows).collect()] == [("r", 1001, 500.0, 950.0)]


def test_columns_and_values_that_do_not_fit(spark):
    dates = spark.createDataFrame([("WK", "20260230", "1", "x"), ("WK", " 20260228 ", "one", "y"), (None, None, "99999", "z")],
                                  "service_id string, ` date ` string, exception_type string, note string")
    agency = spark.createDataFrame([("A",)], "Agency_Id string")
    status = {(r.table_name, r.column_name): r.status for r in snapshot_column_alignment(spark, {"calendar_dates": dates, "agency": agency}).collect()}
    assert {k[1]: v for k, v in status.items() if k[0] == "calendar_dates"} == {
        "service_id": "shared", "date": "shared", "exception_type": "shared", "note": "skipped"}
    assert status["agency", "agency_id"] == "absent" and status["agency", "Agency_Id"] == "skipped"
    failures = {r.column_name: (r["values"], r.failures) for r in snapshot_cast_failures({"calendar_dates": dates}).collect()}
    assert failures == {"date": (2, 1), "exception_type": (3, 2)}
