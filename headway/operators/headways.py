"""Observed headways at stops against the schedule, to detect bunching.

A headway is the gap between consecutive vehicles of one route and direction
passing one stop. The observed headway pairs each stop passage with the
previous passage of any trip run on the same (route, direction, stop); the
scheduled headway pairs the run's scheduled stop event with the previous
scheduled event of a trip running that day. Both previous-row lookups split a
stop's history into hourly buckets, so a busy stop is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.numeric import micros_to_seconds
from headway.functions.timecols import (MICROS_PER_SECOND, interval_seconds, micros_between, service_day_wall_micros,
                                        wall_micros_to_instant)
from headway.operators.calendar import services_on
from headway.operators.sequence import with_previous

# Observed gap below this share of the scheduled gap marks a bunched pair.
DEFAULT_BUNCH_SHARE = 0.25
HEADWAY_KEYS = ["route_id", "direction_id", "stop_id"]


def _hour_bucket(ts: str) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(3600 * MICROS_PER_SECOND))


def scheduled_stop_events(trips: DataFrame, stop_times: DataFrame, calendar: DataFrame, calendar_dates: DataFrame,
                          dates: DataFrame, tz: str) -> DataFrame:
    """Scheduled instant of every timed stop event of the trips running on ``dates``.

    ``dates`` has one column, service_date; only those days are expanded, so
    the result grows with the observed days, not with the calendar's range.
    Columns: trip_id, service_date, stop_sequence, stop_id, route_id,
    direction_id, scheduled_at.
    """
    runs = services_on(dates, calendar, calendar_dates)
    tr = trips.select("trip_id", "route_id", "direction_id", "service_id").join(runs, "service_id", "inner")
    st = stop_times.select("trip_id", "stop_sequence", "stop_id", interval_seconds("arrival_time").alias("_arr")) \
        .where(F.col("_arr").isNotNull())
    ev = st.join(tr, "trip_id", "inner")
    wall = service_day_wall_micros("service_date", F.col("_arr") * F.lit(MICROS_PER_SECOND))
    return ev.select("trip_id", "service_date", "stop_sequence", "stop_id", "route_id", "direction_id",
                     wall_micros_to_instant(wall, tz).alias("scheduled_at"))


def scheduled_event_headways(events: DataFrame) -> DataFrame:
    """Each scheduled stop event with the gap to the previous scheduled event at its stop."""
    order = ["scheduled_at", "trip_id", "service_date", "stop_sequence"]
    s = with_previous(events, HEADWAY_KEYS, order, ["trip_id", "scheduled_at"], _hour_bucket("scheduled_at"),
                      prefix="sched_prev_")
    return s.select("trip_id", "service_date", "stop_sequence", "scheduled_at",
                    F.col("sched_prev_trip_id").alias("scheduled_prev_trip_id"),
                    F.when(F.col("sched_prev_exists"), micros_to_seconds(
                        micros_between("scheduled_at", "sched_prev_scheduled_at"))).alias("scheduled_headway_seconds"))


def observed_headways(passages: DataFrame, trips: DataFrame, scheduled: DataFrame,
                      bunch_share: float = DEFAULT_BUNCH_SHARE) -> DataFrame:
    """Observed gap between consecutive stop passages with the scheduled gap of the same event.

    ``passages`` has trip_id, service_date, stop_sequence, stop_id and
    passed_at (one row per trip run and stop); ``scheduled`` comes from
    ``scheduled_event_headways``. headway_ratio is observed over scheduled;
    bunched is true when the observed gap is below ``bunch_share`` of the
    scheduled one. The first passage of a stop has no predecessor and is left
    out.
    """
    p = passages.select("trip_id", "service_date", "stop_sequence", "stop_id", "passed_at") \
        .join(trips.select("trip_id", "route_id", "direction_id"), "trip_id", "inner")
    order = ["passed_at", "trip_id", "service_date", "stop_sequence"]
    o = with_previous(p, HEADWAY_KEYS, order, ["trip_id", "service_date", "passed_at"], _hour_bucket("passed_at"))
    o = o.where("prev_exists").withColumn(
        "observed_headway_seconds", micros_to_seconds(micros_between("passed_at", "prev_passed_at")))
    out = o.join(scheduled, ["trip_id", "service_date", "stop_sequence"], "left")
    obs, sch = F.col("observed_headway_seconds"), F.col("scheduled_headway_seconds")
    ratio = F.when(sch > 0, (obs / sch).cast("double"))
    return out.select(
        "route_id", "direction_id", "stop_id", "trip_id", "service_date", "stop_sequence", "passed_at",
        "prev_trip_id", "prev_service_date", "prev_passed_at", "observed_headway_seconds", "scheduled_at",
        "scheduled_prev_trip_id", "scheduled_headway_seconds", ratio.alias("headway_ratio"),
        F.coalesce(ratio < F.lit(bunch_share), F.lit(False)).alias("bunched"))
