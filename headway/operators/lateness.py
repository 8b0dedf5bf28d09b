"""Ping lateness: match pings to the schedule, locate, bracket and interpolate.

The chain for one ping:

1. keep pings with a trip_id known to ``trips`` whose shape has points
   (route_id and shape_id come from ``trips``, not from the feed);
2. locate the ping on the shape (``actual_fraction``);
3. service date = the feed's start_date, else the local date of receipt;
4. bracket the position between the trip's timed stops (behind and ahead);
5. interpolate the scheduled wall time between the two arrivals, read it on the
   local clock (later instant in a repeated hour), and subtract it from the
   receipt time.

Replayed copies of a ping (same ping_id) are removed once, right after the scan,
so every later step sees each ping once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.numeric import micros_to_seconds, round_half_away
from headway.functions.timecols import (MICROS_PER_SECOND, micros_between, service_date,
                                        service_day_wall_micros, wall_micros_to_instant)
from headway.operators.brackets import bracket, stop_intervals
from headway.operators.geometry import shape_lengths
from headway.operators.joins import broadcast_if_small, fits
from headway.operators.locate import ShapeIndex, locate_on_shapes

DEFAULT_TZ = "America/Los_Angeles"
DEFAULT_TRIM_SECONDS = 1800
# Repeated ping ids sent to all tasks, about 60 bytes each.
MAX_REPEATED_IDS = 2_000_000

PING_COLUMNS = ["ping_id", "received_at", "feed_timestamp", "vehicle_id", "trip_id", "route_id", "direction_id",
                "start_date", "vehicle_lat", "vehicle_lon", "bearing", "speed", "current_status",
                "current_stop_seq", "stop_id", "geom"]

#: What locating a ping needs and keeps of it.
LOCATED_COLUMNS = ["ping_id", "received_at", "vehicle_id", "trip_id", "start_date", "vehicle_lon", "vehicle_lat"]

PING_LATENESS_COLUMNS = ["ping_id", "vehicle_id", "trip_id", "route_id", "received_at", "service_date",
                         "actual_fraction", "scheduled_at", "lateness_seconds"]


def distinct_pings(pings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ping_id (replayed copies are identical rows, so a distinct suffices)."""
    return pings.select(*(columns or PING_COLUMNS)).distinct()


def split_by_repetition(pings: DataFrame, max_ids: int = MAX_REPEATED_IDS) -> tuple[DataFrame | None, DataFrame]:
    """Pings whose id occurs once, and those that may have copies.

    Only ids are counted and shuffled for this, by their hashes: ids that share one just count as repeated. With too many
    repeated ids the first part is None and the second holds all pings.
    """
    key = F.xxhash64("ping_id")
    ids = pings.groupBy(key.alias("_repeated")).count().where("count > 1").select("_repeated").persist(StorageLevel.MEMORY_AND_DISK)
    if not fits(ids, max_ids):
        ids.unpersist()
        return None, pings
    repeated = key == F.col("_repeated")
    return pings.join(F.broadcast(ids), repeated, "left_anti"), pings.join(F.broadcast(ids), repeated, "left_semi")


def stored_pings_once(pings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``distinct_pings`` of a stored history, which is cheap to read again: only pings with copies are compared and shuffled."""
    once, repeated = split_by_repetition(pings.select(*(columns or PING_COLUMNS)))
    return repeated.distinct() if once is None else once.unionByName(repeated.distinct())


def located_pings(pings: DataFrame, trips: DataFrame, shapes: DataFrame, tz: str = DEFAULT_TZ,
                  extra_columns: tuple[str, ...] = (), method: str = "auto",
                  index: ShapeIndex | None = None, dedupe: bool = True) -> DataFrame:
    """Pings matched to their scheduled trip and located on the trip's shape.

    With ``dedupe`` (the default) replayed copies of a ping id count once, for
    which the pings are read again; without it every input row is its own ping.

    Columns: ping_id, received_at, vehicle_id, trip_id, start_date, vehicle_lon,
    vehicle_lat, the extra columns, route_id, shape_id and trip_direction_id
    (from trips), service_date, actual_fraction, closest_lon, closest_lat.
    """
    cols = [*LOCATED_COLUMNS, *[c for c in extra_columns if c not in ("route_id",)]]
    p = pings.where(F.col("trip_id").isNotNull())
    p = stored_pings_once(p, cols) if dedupe else p.select(*cols)
    tr = trips.where(F.col("shape_id").isNotNull()).select(
        "trip_id", "route_id", "shape_id", F.col("direction_id").alias("trip_direction_id"))
    p = p.join(tr if p.isStreaming else broadcast_if_small(tr), "trip_id", "inner")
    p = locate_on_shapes(p, shapes, shape_col="shape_id", lon_col="vehicle_lon",
                         lat_col="vehicle_lat", method=method, index=index)
    return p.withColumn("service_date", service_date("start_date", "received_at", tz))


def ping_shape_location(located: DataFrame, shapes: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Located pings with along-line metres (fraction times the shape's WGS84 length)."""
    lengths = (lengths if lengths is not None else shape_lengths(shapes)).select("shape_id", "length_m")
    return located.join(lengths, "shape_id", "inner").select(
        "ping_id", "vehicle_id", "trip_id", "route_id", "shape_id", "received_at", "service_date",
        "actual_fraction", (F.col("actual_fraction") * F.col("length_m")).alias("distance_meters"))


def timed_intervals(timed: DataFrame) -> DataFrame:
    """Consecutive timed-stop pairs of each trip, the lookup table of ``bracketed_pings``."""
    return stop_intervals(timed, ["arrival_seconds", "stop_id"])


def bracketed_pings(located: DataFrame, timed: DataFrame | None = None,
                    intervals: DataFrame | None = None) -> DataFrame:
    """Located pings with the timed stops just behind (prev_*) and ahead (next_*).

    Adds prev_/next_ stop_sequence, fraction, arrival_seconds and stop_id.
    Pass ``intervals`` (from ``timed_intervals``) to reuse a prepared lookup.
    """
    iv = intervals if intervals is not None else timed_intervals(timed)
    return bracket(located, iv)


def with_lateness(bracketed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Interpolated scheduled instant and lateness for bracketed pings.

    The instant is made by an explode of one element: Spark would otherwise repeat the conversion of time zones wherever lateness is
    used, and for a filter on lateness even for every stop pair of the trip, inside the join.
    """
    x, pf, nf = F.col("actual_fraction"), F.col("prev_fraction"), F.col("next_fraction")
    pa, na = F.col("prev_arrival_seconds"), F.col("next_arrival_seconds")
    ratio = (x - pf) / (nf - pf)
    offset = pa * F.lit(MICROS_PER_SECOND) + F.round(ratio * ((na - pa) * F.lit(MICROS_PER_SECOND))).cast("bigint")
    wall = service_day_wall_micros("service_date", offset)
    out = bracketed.withColumn("scheduled_at", F.explode(F.array(wall_micros_to_instant(wall, tz))))
    return out.withColumn("lateness_seconds", micros_to_seconds(micros_between("received_at", "scheduled_at")))


def ping_lateness(located: DataFrame, timed: DataFrame | None = None, tz: str = DEFAULT_TZ,
                  keep: tuple[str, ...] = (), intervals: DataFrame | None = None) -> DataFrame:
    """Per-ping lateness (positive is late) for every bracketed ping.

    Columns: ping_id, vehicle_id, trip_id, route_id, received_at, service_date,
    actual_fraction, scheduled_at, lateness_seconds (decimal(18,6)) and ``keep``.
    """
    return with_lateness(bracketed_pings(located, timed, intervals), tz).select(*PING_LATENESS_COLUMNS, *keep)


def latest_ping_lateness(lateness: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest bracketed pings, newest first (ties by ping_id descending)."""
    top = lateness.orderBy(F.col("received_at").desc(), F.col("ping_id").desc()).limit(n)
    return top.select("ping_id", "vehicle_id", "trip_id", "route_id", "received_at",
                      round_half_away(F.col("actual_fraction"), 4, 10).alias("actual_fraction"),
                      "scheduled_at", "lateness_seconds")


MATCH_STAGES = [
    "total pings",
    "pings with trip_id",
    "pings whose trip_id exists in gtfs_static.trips",
    "pings whose trip has rows in trip_stop_progress",
    "pings with start_date populated",
    "pings with trip_id AND start_date AND matching static trip",
]


def match_diagnostics(pings: DataFrame, trips: DataFrame, progress: DataFrame, dedupe: bool = True) -> DataFrame:
    """Six independent ping counts that explain drop-outs from the lateness reports.

    One scan of the distinct pings (every row when ``dedupe`` is off), flagged
    by two lookups of distinct trip keys; every count is a conditional count of
    the same aggregate.
    """
    cols = ["ping_id", "trip_id", "start_date"]
    p = distinct_pings(pings, cols) if dedupe else pings.select(*cols)
    known = trips.select("trip_id").where(F.col("trip_id").isNotNull()).distinct().withColumn("_in_trips", F.lit(True))
    placed = progress.select("trip_id").distinct().withColumn("_in_progress", F.lit(True))
    f = p.join(known, "trip_id", "left").join(placed, "trip_id", "left")
    has_trip = F.col("trip_id").isNotNull()
    in_trips = F.coalesce(F.col("_in_trips"), F.lit(False))
    in_prog = F.coalesce(F.col("_in_progress"), F.lit(False))
    has_date = F.col("start_date").isNotNull()
    counts = f.agg(
        F.count(F.lit(1)).alias("c0"), F.count_if(has_trip).alias("c1"), F.count_if(in_trips).alias("c2"),
        F.count_if(in_prog).alias("c3"), F.count_if(has_date).alias("c4"),
        F.count_if(has_trip & has_date & in_trips).alias("c5"))
    stages = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s).alias("stage"), F.col(f"c{i}").cast("bigint").alias("pings"))
                       for i, s in enumerate(MATCH_STAGES)])
    return counts.select(F.explode(stages).alias("s")).select("s.stage", "s.pings")
