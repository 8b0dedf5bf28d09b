"""Schedule, geometry and validation jobs over a dataset folder: (spark, root) -> DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import calendar as C
from headway.operators import geometry as G
from headway.operators import validate as V
from headway.operators.lateness import DEFAULT_TZ, distinct_pings
from headway.functions.timecols import service_date as service_date_of
from headway.operators.ordered_stops import ordered_stop_progress
from headway.operators.progress import trip_stop_progress
from headway.operators.stations import stop_station_roots as station_roots
from headway.sources.tables import Dataset

# Default service-date range of the calendar jobs: the span the ping history covers.
DEFAULT_FROM = dt.date(2026, 10, 25)
DEFAULT_TO = dt.date(2026, 11, 7)


def stop_points(spark: SparkSession, root: str) -> DataFrame:
    """Point, name and parent station of every stop with coordinates."""
    return G.stop_points(Dataset(spark, root).schedule["stops"])


def shape_polylines(spark: SparkSession, root: str) -> DataFrame:
    """Ordered polyline and vertex count of every shape."""
    return G.shape_polylines(Dataset(spark, root).schedule["shapes"])


def shape_lengths(spark: SparkSession, root: str) -> DataFrame:
    """WGS84 and planar length of every shape."""
    return G.shape_lengths(Dataset(spark, root).schedule["shapes"])


def ordered_stop_progress_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stop time placed along its trip's shape in the order of service, so that loops get right positions."""
    s = Dataset(spark, root).schedule
    return ordered_stop_progress(s["stop_times"], s["trips"], s["stops"], s["shapes"])


def stop_station_roots(spark: SparkSession, root: str) -> DataFrame:
    """Top-level station and depth of every stop."""
    return station_roots(Dataset(spark, root).schedule["stops"])


def active_service_dates(spark: SparkSession, root: str, from_date=DEFAULT_FROM, to_date=DEFAULT_TO) -> DataFrame:
    """Dates each service runs in the range."""
    s = Dataset(spark, root).schedule
    return C.active_service_dates(s["calendar"], s["calendar_dates"], from_date, to_date)


def scheduled_trips_by_route_date(spark: SparkSession, root: str, from_date=DEFAULT_FROM,
                                  to_date=DEFAULT_TO) -> DataFrame:
    """Scheduled trips and timed stop events per route and service date."""
    s = Dataset(spark, root).schedule
    return C.scheduled_trips_by_route_date(s["calendar"], s["calendar_dates"], s["trips"], s["stop_times"],
                                           from_date, to_date)


def trip_schedule_span(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled start, end and stop counts of every trip."""
    s = Dataset(spark, root).schedule
    return C.trip_schedule_span(s["trips"], s["stop_times"])


def scheduled_headways(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled gaps between consecutive trips at each stop."""
    s = Dataset(spark, root).schedule
    return C.scheduled_headways(s["trips"], s["stop_times"])


def stop_order_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Stops placed behind their predecessor along the shape."""
    s = Dataset(spark, root).schedule
    return C.stop_order_anomalies(trip_stop_progress(s["stop_times"], s["trips"], s["stops"], s["shapes"]))


def unobserved_trip_runs(spark: SparkSession, root: str, from_date=DEFAULT_FROM, to_date=DEFAULT_TO,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    """Scheduled trip runs no ping was matched to."""
    ds = Dataset(spark, root)
    s = ds.schedule
    runs = C.active_service_dates(s["calendar"], s["calendar_dates"], from_date, to_date).select("service_id", "service_date")
    span = C.trip_schedule_span(s["trips"], s["stop_times"])
    sched = s["trips"].select("trip_id", "service_id").join(span, "trip_id", "inner").join(runs, "service_id", "inner")
    seen = distinct_pings(ds.pings.where(F.col("trip_id").isNotNull()), ["trip_id", "start_date", "received_at"]) \
        .select("trip_id", service_date_of("start_date", "received_at", tz).alias("service_date")).distinct()
    return sched.join(seen, ["trip_id", "service_date"], "left_anti").select(
        "trip_id", "service_date", "route_id", "start_seconds")


def ping_trip_service_mismatch(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pings whose service date is not a day their trip's service runs."""
    ds = Dataset(spark, root)
    s = ds.schedule
    p = distinct_pings(ds.pings.where(F.col("trip_id").isNotNull()), ["ping_id", "trip_id", "start_date", "received_at"])
    p = p.join(s["trips"].select("trip_id", "service_id"), "trip_id", "inner") \
         .withColumn("service_date", service_date_of("start_date", "received_at", tz)) \
         .withColumn("_prev_day", F.date_sub("service_date", 1))
    p = C.runs_on(p, s["calendar"], s["calendar_dates"], "service_id", "service_date", "_runs")
    p = C.runs_on(p, s["calendar"], s["calendar_dates"], "service_id", "_prev_day", "runs_previous_day")
    return p.where(~F.col("_runs")).select("ping_id", "trip_id", "service_id", "service_date", "runs_previous_day")


def snapshot_column_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Shared, absent and skipped columns of each schedule file."""
    return V.snapshot_column_alignment(spark, Dataset(spark, root).raw_schedule())


def snapshot_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Values per typed column that do not convert."""
    return V.snapshot_cast_failures(Dataset(spark, root).raw_schedule())


def required_column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Required columns with nulls."""
    return V.required_column_violations(Dataset(spark, root).raw_schedule())


def key_uniqueness_violations(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate primary-key values."""
    return V.key_uniqueness_violations(Dataset(spark, root).raw_schedule())


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """References to missing parent rows."""
    return V.foreign_key_orphans(Dataset(spark, root).raw_schedule())
