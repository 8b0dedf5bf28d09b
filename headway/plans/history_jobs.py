"""Ping history and load log jobs over a dataset folder: (spark, root) -> DataFrame."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from headway.operators import history as H
from headway.operators.lateness import DEFAULT_TZ
from headway.plans.store import dataset_store, written
from headway.sources.tables import Dataset

# Default lookup parameters for the jobs below (the operators take any values).
DEFAULT_AREA = dict(min_lon=-122.40, max_lon=-122.20, min_lat=47.40, max_lat=47.60)
DEFAULT_AREA_TIMES = (dt.datetime(2026, 10, 28, 0, 0, tzinfo=dt.timezone.utc),
                      dt.datetime(2026, 10, 30, 0, 0, tzinfo=dt.timezone.utc))
DEFAULT_MAX_LAG_SECONDS = 300


def current_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """The latest completed static load."""
    return H.current_snapshot_load(Dataset(spark, root).ingest_log)


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per table of every completed load, with the previous load's count."""
    return H.load_row_counts(Dataset(spark, root).ingest_log)


def feed_delay_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Feed header delay per local hour."""
    return H.feed_delay_by_hour(Dataset(spark, root).pings, DEFAULT_TZ)


def stale_feed_polls(spark: SparkSession, root: str, max_lag_seconds: float = DEFAULT_MAX_LAG_SECONDS) -> DataFrame:
    """Polls with a lagging, repeated or missing feed header time."""
    return H.stale_feed_polls(Dataset(spark, root).pings, max_lag_seconds)


def repeated_vehicle_states(spark: SparkSession, root: str) -> DataFrame:
    """Pings repeating their vehicle's previous state under a new id."""
    return H.repeated_vehicle_states(Dataset(spark, root).pings)


def replayed_ping_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ping ids stored more than once."""
    return H.replayed_ping_rows(Dataset(spark, root).pings)


def ping_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The history with each ping id once, written as a new table."""
    return written(H.ping_history_dedup(Dataset(spark, root).pings),
                   os.path.join(dataset_store(spark, root), "deduplicated_history"))


def ping_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The history in large files partitioned by received_date, written as a new table."""
    return written(H.ping_history_compaction(Dataset(spark, root).pings),
                   os.path.join(dataset_store(spark, root), "compacted_history"), "received_date")


def vehicle_trip_changes(spark: SparkSession, root: str) -> DataFrame:
    """Moments when a vehicle switches trips."""
    return H.vehicle_trip_changes(Dataset(spark, root).pings)


def vehicle_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and local day summary."""
    return H.vehicle_daily_summary(Dataset(spark, root).pings)


def pings_in_area(spark: SparkSession, root: str, area: dict | None = None, times: tuple | None = None) -> DataFrame:
    """Pings inside a lon/lat box during a time range."""
    a = area or DEFAULT_AREA
    t0, t1 = times or DEFAULT_AREA_TIMES
    return H.pings_in_area(Dataset(spark, root).pings, a["min_lon"], a["max_lon"], a["min_lat"], a["max_lat"], t0, t1)


def trip_ping_history(spark: SparkSession, root: str, trip_id: str | None = None) -> DataFrame:
    """All pings of one trip; by default the trip with the most stored pings."""
    from pyspark.sql import functions as F
    pings = Dataset(spark, root).pings
    if trip_id is None:
        top = (pings.where(F.col("trip_id").isNotNull()).groupBy("trip_id").count()
               .orderBy(F.col("count").desc(), "trip_id").limit(1).collect())
        trip_id = top[0]["trip_id"] if top else ""
    return H.trip_ping_history(pings, trip_id)


def recent_pings(spark: SparkSession, root: str, as_of=None, window_seconds: float = 300) -> DataFrame:
    """Pings in the last window before as_of (default: the latest receipt)."""
    return H.recent_pings(Dataset(spark, root).pings, as_of, window_seconds)


def hourly_service_curve(spark: SparkSession, root: str) -> DataFrame:
    """Pings and active vehicles per local hour, plus an overall row."""
    return H.hourly_service_curve(Dataset(spark, root).pings)


def approx_distinct_vehicles_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-memory distinct vehicles per local hour."""
    return H.approx_distinct_vehicles_by_hour(Dataset(spark, root).pings)
