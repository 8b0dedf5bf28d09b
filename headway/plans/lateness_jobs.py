"""Lateness jobs over a dataset folder: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import headways as H
from headway.operators import inference as I
from headway.operators import lateness as L
from headway.operators import motion as M
from headway.operators import planning as P
from headway.operators import reports as R
from pyspark import StorageLevel

from headway.operators.calendar import services_on
from headway.functions.timecols import service_date
from headway.plans.inputs import LatenessInputs
from headway.plans.lateness_table import stored_lateness
from headway.sources.tables import Dataset


def ping_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of every bracketed ping against its trip's interpolated schedule."""
    return LatenessInputs(spark, root).lateness()


def lateness_by_route(spark: SparkSession, root: str, bound: float = L.DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Trimmed per-route lateness distribution, by median descending."""
    return R.lateness_by_route(stored_lateness(spark, root), bound)


def latest_ping_lateness(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n most recent bracketed pings with schedule time and lateness."""
    return L.latest_ping_lateness(stored_lateness(spark, root), n)


def lateness_match_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Six independent counts of pings surviving each matching condition."""
    inp = LatenessInputs(spark, root)
    return L.match_diagnostics(inp.ds.pings, inp.trips, inp.progress())


def ping_shape_location(spark: SparkSession, root: str) -> DataFrame:
    """Pings matched to trip and shape, with fraction and along-line metres."""
    inp = LatenessInputs(spark, root)
    return L.ping_shape_location(inp.located(), inp.shapes, inp.lengths())


def trip_stop_progress_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stop time placed along its trip's shape, computed anew."""
    return LatenessInputs(spark, root).placed_stops()


def timed_stop_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Timed stops of each trip with fraction and arrival seconds."""
    return LatenessInputs(spark, root).timed()


def ping_stop_brackets(spark: SparkSession, root: str) -> DataFrame:
    """Timed stops just behind and just ahead of each located ping."""
    inp = LatenessInputs(spark, root)
    b = L.bracketed_pings(inp.located(), intervals=inp.intervals())
    return b.select("ping_id", "trip_id", "actual_fraction", "prev_stop_sequence", "prev_fraction",
                    "prev_arrival_seconds", "next_stop_sequence", "next_fraction", "next_arrival_seconds")


def lateness_by_route_hour(spark: SparkSession, root: str, bound: float = L.DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Trimmed lateness per route and local hour of day."""
    return R.lateness_by_route_hour(stored_lateness(spark, root), bound)


def lateness_by_route_direction(spark: SparkSession, root: str, bound: float = L.DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Trimmed lateness per route and the trip's travel direction."""
    lateness = stored_lateness(spark, root).withColumnRenamed("trip_direction_id", "direction_id")
    return R.lateness_by_route_direction(lateness, bound)


def lateness_by_route_day(spark: SparkSession, root: str, bound: float = L.DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Daily trimmed lateness per route and service date, with trimmed counts."""
    return R.lateness_by_route_day(stored_lateness(spark, root), bound)


def lateness_by_stop_segment(spark: SparkSession, root: str, bound: float = L.DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Trimmed lateness per route segment between consecutive timed stops."""
    return R.lateness_by_stop_segment(stored_lateness(spark, root), bound)


def trip_run_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per trip run: first, last, mean and max lateness, untrimmed."""
    return R.trip_run_lateness(stored_lateness(spark, root))


def on_time_share_by_route(spark: SparkSession, root: str, early_sec: float = 60, late_sec: float = 300,
                           bound: float = L.DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Share of trimmed pings within [-early_sec, late_sec] per route."""
    return R.on_time_share_by_route(stored_lateness(spark, root), early_sec, late_sec, bound)


def lateness_by_vehicle(spark: SparkSession, root: str, bound: float = L.DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Per vehicle lateness summary across all its trips."""
    return R.lateness_by_vehicle(stored_lateness(spark, root), bound)


def most_late_trip_runs(spark: SparkSession, root: str, k: int = 20, min_pings: int = 5) -> DataFrame:
    """The k trip runs with the highest median lateness."""
    return R.most_late_trip_runs(stored_lateness(spark, root), k, min_pings)


def approx_lateness_quantiles_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-memory approximate per-route median and p95."""
    return R.approx_lateness_quantiles_by_route(stored_lateness(spark, root))


def _located_with_distance(inp: LatenessInputs, extra=()) -> DataFrame:
    loc = L.located_pings(inp.ds.pings, inp.trips, inp.shapes, inp.tz, tuple(extra), index=inp.index)
    return loc.join(inp.lengths().select("shape_id", "length_m"), "shape_id", "inner").withColumn(
        "distance_meters", F.col("actual_fraction") * F.col("length_m"))


def vehicle_speed(spark: SparkSession, root: str) -> DataFrame:
    """Along-route speed between consecutive pings of each trip run."""
    return M.vehicle_speed(_located_with_distance(LatenessInputs(spark, root)))


def vehicle_bearing(spark: SparkSession, root: str) -> DataFrame:
    """Heading between consecutive pings of each vehicle."""
    return M.vehicle_bearing(Dataset(spark, root).pings)


def ping_current_stop(spark: SparkSession, root: str) -> DataFrame:
    """Current stop and sequence of each located ping."""
    inp = LatenessInputs(spark, root)
    return M.ping_current_stop(inp.located(), inp.progress())


def ping_stop_status(spark: SparkSession, root: str, stopped_m: float = 25.0, incoming_m: float = 200.0) -> DataFrame:
    """Stopped at / approaching / in transit for each located ping."""
    inp = LatenessInputs(spark, root)
    return M.ping_stop_status(_located_with_distance(inp), inp.progress(), stopped_m, incoming_m)


def _passages(inp: LatenessInputs) -> DataFrame:
    return M.observed_stop_passages(inp.located(), inp.progress(), inp.stop_times, inp.tz, counted=inp.ds.pings)


def observed_stop_passages(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated passing time and delay of each stop per trip run."""
    return _passages(LatenessInputs(spark, root))


def _assigned_dates(inp: LatenessInputs) -> DataFrame:
    """The service dates of pings that name a trip."""
    return inp.ds.pings.where(F.col("trip_id").isNotNull()).select(
        service_date("start_date", "received_at", inp.tz).alias("service_date")).distinct()


def segment_running_times(spark: SparkSession, root: str) -> DataFrame:
    """Observed against scheduled running times between timed stops, per hour of the day."""
    inp = LatenessInputs(spark, root)
    return P.segment_running_times(_passages(inp), inp.stop_times, inp.trips, inp.tz)


def block_delay_carryover(spark: SparkSession, root: str) -> DataFrame:
    """Delay handed from one trip of a block to the next because the layover was too short."""
    inp = LatenessInputs(spark, root)
    s = inp.ds.schedule
    running = services_on(_assigned_dates(inp), s["calendar"], s["calendar_dates"])
    return P.block_delay_carryover(R.trip_run_lateness(stored_lateness(spark, root)), inp.trips, inp.stop_times, running)


def arrival_prediction_accuracy(spark: SparkSession, root: str, max_offset_m: float = 100.0) -> DataFrame:
    """Error of arrivals predicted from each vehicle's current lateness, by how far ahead they look.

    Pings farther than ``max_offset_m`` from their shape are left out.
    """
    inp = LatenessInputs(spark, root)
    located = M.with_offset(inp.located()).where(F.col("offset_m") <= F.lit(max_offset_m)).drop("offset_m") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    passages = M.observed_stop_passages(located, inp.progress(), inp.stop_times, inp.tz)
    lateness = L.ping_lateness(located, tz=inp.tz, intervals=inp.intervals())
    return P.arrival_prediction_accuracy(lateness, passages, inp.timed())


def observed_headway_bunching(spark: SparkSession, root: str, bunch_share: float = H.DEFAULT_BUNCH_SHARE) -> DataFrame:
    """Observed gaps between consecutive trip runs at each stop against the scheduled gaps of that day.

    The schedule is expanded only for the service dates the pings cover.
    """
    inp = LatenessInputs(spark, root)
    s = inp.ds.schedule
    # Two steps look passages up; without this, each would locate all pings.
    passages = _passages(inp).drop("delay_seconds").persist(StorageLevel.MEMORY_AND_DISK)
    dates = _assigned_dates(inp)
    events = H.scheduled_stop_events(inp.trips, inp.stop_times, s["calendar"], s["calendar_dates"], dates, inp.tz)
    return H.observed_headways(passages, inp.trips, H.scheduled_event_headways(events), bunch_share)


def unassigned_ping_trip_inference(spark: SparkSession, root: str) -> DataFrame:
    """Most likely scheduled trip run for every ping reported without a trip_id."""
    inp = LatenessInputs(spark, root)
    s = inp.ds.schedule
    return I.infer_trips(inp.ds.pings, inp.trips, inp.shapes, inp.stop_times, s["calendar"], s["calendar_dates"],
                         inp.intervals(), inp.tz, index=inp.index)


def off_route_pings(spark: SparkSession, root: str, max_offset_m: float = 100.0) -> DataFrame:
    """Pings farther than max_offset_m from their trip's shape."""
    return M.off_route_pings(LatenessInputs(spark, root).located(), max_offset_m)


def ping_stop_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Every located ping paired with every stop position of its trip."""
    inp = LatenessInputs(spark, root)
    return M.ping_stop_fanout(inp.located(), inp.progress())


def live_vehicle_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every vehicle with that ping's lateness (null when not bracketed)."""
    inp = LatenessInputs(spark, root)
    return status_of_latest(inp, inp.ds.pings)


def status_of_latest(inp: LatenessInputs, pings: DataFrame) -> DataFrame:
    """Latest ping per non-empty vehicle, with route (trip's, else feed's) and lateness."""
    cols = ["ping_id", "received_at", "vehicle_id", "trip_id", "route_id", "start_date", "vehicle_lat", "vehicle_lon"]
    p = pings.where(F.col("vehicle_id") != "").select(*cols)
    latest = p.groupBy("vehicle_id").agg(F.max_by(F.struct(*cols), F.struct("received_at", "ping_id")).alias("_l"))
    latest = latest.select("_l.*")
    lat = L.ping_lateness(L.located_pings(latest, inp.trips, inp.shapes, inp.tz, index=inp.index, dedupe=False),
                          tz=inp.tz, intervals=inp.intervals()).select("ping_id", "lateness_seconds")
    trips = inp.trips.select("trip_id", F.col("route_id").alias("_trip_route"))
    out = latest.join(trips, "trip_id", "left").join(lat, "ping_id", "left")
    return out.select("vehicle_id", "ping_id", "received_at", "trip_id",
                      F.coalesce("_trip_route", "route_id").alias("route_id"), "vehicle_lat", "vehicle_lon",
                      "lateness_seconds")
