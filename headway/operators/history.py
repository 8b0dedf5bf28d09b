"""Operators over the append-only ping history and the static load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.numeric import micros_to_seconds, round_half_away
from headway.functions.timecols import (MICROS_PER_DAY, local_date, local_hour_start, local_hour_wall,
                                        micros_between)
from headway.operators.lateness import DEFAULT_TZ, PING_COLUMNS, distinct_pings, split_by_repetition, stored_pings_once
from headway.operators.quantiles import grouped_distribution, percentile_column
from headway.operators.sequence import with_previous


def utc_date(ts) -> F.Column:
    """UTC calendar date of an instant (independent of the session zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


# ---------------------------------------------------------------- load log

def completed_loads(log: DataFrame) -> DataFrame:
    return log.where(F.col("status") == "completed")


def current_snapshot_load(log: DataFrame) -> DataFrame:
    """The completed load readers must use: latest completed_at, then larger ingest_id."""
    total = F.aggregate(F.coalesce(F.map_values("row_counts"), F.array().cast("array<bigint>")),
                        F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")))
    best = completed_loads(log).orderBy(F.col("completed_at").desc_nulls_last(), F.col("ingest_id").desc()).limit(1)
    return best.select("ingest_id", "source_name", "snapshot_date", "completed_at", total.alias("total_rows"))


def load_row_counts(log: DataFrame) -> DataFrame:
    """Per completed load and table: row count and the count in the previous completed load.

    The previous load is the one with the latest completed_at strictly before
    this load's (the larger ingest_id among equals). The load log holds one row
    per load attempt, so ordering all loads in one window is cheap.
    """
    loads = completed_loads(log).select("ingest_id", "snapshot_date", "completed_at", "row_counts")
    micros = F.unix_micros("completed_at")
    w = Window.orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    loads = loads.withColumn("_prev", F.max(F.struct(micros.alias("t"), F.col("ingest_id").alias("id"))).over(w))
    counts = loads.select("ingest_id", "snapshot_date", F.col("_prev.id").alias("_prev_id"),
                          F.explode("row_counts").alias("table_name", "row_count"))
    prev = completed_loads(log).select(F.col("ingest_id").alias("_prev_id"),
                                       F.explode("row_counts").alias("table_name", "previous_count"))
    return counts.join(prev, ["_prev_id", "table_name"], "left").select(
        "ingest_id", "snapshot_date", "table_name", "row_count", "previous_count")


# ---------------------------------------------------------------- replays and copies

def replayed_ping_rows(pings: DataFrame) -> DataFrame:
    """Ping ids stored in more than one row, and whether all copies agree on every column."""
    _, repeated = split_by_repetition(pings.select(*PING_COLUMNS))
    variants = repeated.groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("ping_id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
    return per_id.where(F.col("copies") > 1).select("ping_id", F.col("copies").cast("bigint"),
                                                    (F.col("_variants") == 1).alias("identical"))


def ping_history_dedup(pings: DataFrame) -> DataFrame:
    """One row per distinct ping_id with all columns (copies of an id are identical)."""
    return stored_pings_once(pings)


def ping_history_compaction(pings: DataFrame) -> DataFrame:
    """All rows (copies included) with received_date, clustered for date-partitioned storage.

    Range partitioning on (received_date, trip_id, received_at) splits a busy day
    over many tasks, and each task's rows come out sorted by (trip_id,
    received_at) within the date.
    """
    out = pings.select(*PING_COLUMNS, utc_date("received_at").alias("received_date"))
    return out.repartitionByRange("received_date", "trip_id", "received_at") \
              .sortWithinPartitions("received_date", "trip_id", "received_at")


# ---------------------------------------------------------------- per-vehicle sequences

def _vehicle_sequence(pings: DataFrame, value_cols: list[str], tz: str) -> DataFrame:
    cols = list(dict.fromkeys(["ping_id", "vehicle_id", "received_at", *value_cols]))
    p = distinct_pings(pings.where(F.col("vehicle_id") != ""), cols)
    return with_previous(p, ["vehicle_id"], ["received_at", "ping_id"], ["ping_id", "received_at", *value_cols],
                         local_date("received_at", tz))


def repeated_vehicle_states(pings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pings repeating the vehicle's previous report (feed time, position, trip) under a new id."""
    s = _vehicle_sequence(pings, ["feed_timestamp", "vehicle_lat", "vehicle_lon", "trip_id"], tz)
    same = (F.col("feed_timestamp").isNotNull() & (F.col("prev_feed_timestamp") == F.col("feed_timestamp"))
            & (F.col("prev_vehicle_lat") == F.col("vehicle_lat")) & (F.col("prev_vehicle_lon") == F.col("vehicle_lon"))
            & F.col("prev_trip_id").eqNullSafe(F.col("trip_id")))
    return s.where(F.col("prev_exists") & same).select(
        "ping_id", "vehicle_id", "received_at", "prev_ping_id", "prev_received_at")


def vehicle_trip_changes(pings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pings whose trip_id differs from the vehicle's previous ping (null counts as a value)."""
    s = _vehicle_sequence(pings, ["trip_id"], tz)
    changed = F.col("prev_exists") & ~F.col("prev_trip_id").eqNullSafe(F.col("trip_id"))
    gap = round_half_away(micros_to_seconds(micros_between("received_at", "prev_received_at")), 1)
    return s.where(changed).select("vehicle_id", "received_at", "ping_id", F.col("prev_trip_id").alias("from_trip_id"),
                                   F.col("trip_id").alias("to_trip_id"), gap.alias("gap_seconds"))


def vehicle_daily_summary(pings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per vehicle and local day: pings, distinct trips, unassigned pings, first and last report."""
    p = distinct_pings(pings, ["ping_id", "vehicle_id", "trip_id", "received_at"]) \
        .withColumn("local_date", local_date("received_at", tz))
    return p.groupBy("vehicle_id", "local_date").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("trip_id").alias("trips"),
        F.count_if(F.col("trip_id").isNull()).alias("unassigned"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))


# ---------------------------------------------------------------- lookups

def pings_in_area(pings: DataFrame, min_lon: float, max_lon: float, min_lat: float, max_lat: float,
                  t0, t1) -> DataFrame:
    """Distinct pings inside a lon/lat box (inclusive) received in [t0, t1)."""
    cond = (F.col("vehicle_lon").between(min_lon, max_lon) & F.col("vehicle_lat").between(min_lat, max_lat)
            & (F.col("received_at") >= F.lit(t0).cast("timestamp")) & (F.col("received_at") < F.lit(t1).cast("timestamp")))
    return distinct_pings(pings.where(cond), ["ping_id", "received_at", "vehicle_id", "trip_id", "route_id",
                                              "vehicle_lon", "vehicle_lat"])


def trip_ping_history(pings: DataFrame, trip_id: str) -> DataFrame:
    """Every distinct ping of one trip over the whole history, in time order."""
    return distinct_pings(pings.where(F.col("trip_id") == F.lit(trip_id))).orderBy("received_at", "ping_id")


def recent_pings(pings: DataFrame, as_of=None, window_seconds: float = 300) -> DataFrame:
    """Distinct pings with as_of - window < received_at <= as_of, newest first.

    ``as_of`` defaults to the latest received_at in the table (a scalar subquery).
    """
    hi = pings.select(F.max("received_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    lo = F.timestamp_micros(F.unix_micros(hi) - F.lit(int(round(window_seconds * 1_000_000))))
    sel = pings.where((F.col("received_at") > lo) & (F.col("received_at") <= hi))
    return distinct_pings(sel).orderBy(F.col("received_at").desc(), F.col("ping_id").desc())


# ---------------------------------------------------------------- feed health

def _polls(pings: DataFrame) -> DataFrame:
    """One row per poll (distinct received_at): min/max feed time and distinct pings."""
    p = distinct_pings(pings, ["ping_id", "received_at", "feed_timestamp"])
    return p.groupBy("received_at").agg(F.min("feed_timestamp").alias("feed_time"),
                                        F.max("feed_timestamp").alias("feed_time_max"),
                                        F.count(F.lit(1)).alias("pings"))


def feed_delay_by_hour(pings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local clock hour: polls, pings and the median and maximum feed delay."""
    p = distinct_pings(pings.where(F.col("feed_timestamp").isNotNull()), ["ping_id", "received_at", "feed_timestamp"])
    polls = p.groupBy("received_at").agg(F.max("feed_timestamp").alias("_feed"), F.count(F.lit(1)).alias("_pings"))
    polls = polls.withColumn("_delay", micros_to_seconds(micros_between("received_at", "_feed"))) \
                 .withColumn("hour_start", local_hour_start("received_at", tz))
    counts = polls.groupBy("hour_start").agg(F.count(F.lit(1)).alias("polls"), F.sum("_pings").alias("pings"))
    d = grouped_distribution(polls, ["hour_start"], "_delay", [0.5])
    out = counts.join(d, "hour_start", "inner")
    return out.select("hour_start", "polls", F.col("pings").cast("bigint"),
                      round_half_away(F.col(percentile_column(0.5)), 1).alias("median_delay_sec"),
                      round_half_away(F.col("max"), 1).alias("max_delay_sec"))


def stale_feed_polls(pings: DataFrame, max_lag_seconds: float, tz: str = DEFAULT_TZ) -> DataFrame:
    """Polls lagging more than the threshold, repeating the previous feed time, or without one."""
    polls = _polls(pings)
    s = with_previous(polls, [], ["received_at"], ["feed_time"], utc_date("received_at"))
    lag = micros_to_seconds(micros_between("received_at", "feed_time"))
    repeated = (F.col("prev_exists") & F.col("feed_time").isNotNull()
                & (F.col("prev_feed_time") == F.col("feed_time")))
    s = s.withColumn("lag_seconds", round_half_away(lag, 1)).withColumn("repeated", F.coalesce(repeated, F.lit(False)))
    cond = (lag > F.lit(max_lag_seconds)) | F.col("repeated") | F.col("feed_time").isNull()
    return s.where(cond).select("received_at", "feed_time", "lag_seconds", "repeated",
                                F.col("pings").cast("bigint"))


def hourly_service_curve(pings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pings and distinct non-empty vehicles per local clock hour, plus one overall row."""
    p = distinct_pings(pings, ["ping_id", "received_at", "vehicle_id"]).select(
        local_hour_start("received_at", tz).alias("hour_start"), local_hour_wall("received_at", tz).alias("local_hour"),
        F.when(F.col("vehicle_id") != "", F.col("vehicle_id")).alias("_vehicle"))
    return p.groupingSets([["hour_start", "local_hour"], []], "hour_start", "local_hour").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("_vehicle").alias("vehicles"))


def approx_distinct_vehicles_by_hour(pings: DataFrame, tz: str = DEFAULT_TZ, lg_k: int = 14) -> DataFrame:
    """Per local hour: exact distinct pings and an HLL estimate of distinct vehicles.

    The sketch has a fixed size (2^lg_k registers) per group and counts
    exactly while a group's cardinality is small.
    """
    p = distinct_pings(pings, ["ping_id", "received_at", "vehicle_id"]).select(
        local_hour_start("received_at", tz).alias("hour_start"),
        F.when(F.col("vehicle_id") != "", F.col("vehicle_id")).alias("_vehicle"))
    agg = p.groupBy("hour_start").agg(F.count(F.lit(1)).alias("pings"),
                                      F.hll_sketch_agg("_vehicle", lg_k).alias("_sk"))
    return agg.select("hour_start", "pings", F.hll_sketch_estimate("_sk").cast("double").alias("approx_vehicles"))
