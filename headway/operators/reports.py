"""Lateness reports: grouped distributions of per-ping lateness.

Every report starts from ``ping_lateness`` rows. Trimmed reports keep
``abs(lateness_seconds) < bound`` strictly. Means, medians and percentiles are
exact (continuous percentiles by linear interpolation) and all seconds are
rounded to one decimal, half away from zero.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.numeric import round_half_away
from headway.functions.timecols import local_hour_of_day
from headway.operators.lateness import DEFAULT_TRIM_SECONDS, DEFAULT_TZ
from headway.operators.quantiles import (distribution_from_counts, distribution_in_two_passes, grouped_distribution,
                                         percentile_column, value_counts)

MEDIAN, P95 = percentile_column(0.5), percentile_column(0.95)


def trimmed(lateness: DataFrame, bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Rows with abs(lateness_seconds) < bound (gross outliers removed)."""
    return lateness.where(F.abs(F.col("lateness_seconds")) < F.lit(bound))


def _r1(c: str) -> F.Column:
    return round_half_away(F.col(c), 1)


def _distribution(df: DataFrame, groups: list[str], probs: list[float]) -> DataFrame:
    return grouped_distribution(df, groups, "lateness_seconds", probs)


def route_summary(distribution: DataFrame) -> DataFrame:
    """The route report's columns from per-route distributions of lateness."""
    return distribution.select(
        "route_id", F.col("n").cast("bigint").alias("pings"), _r1("mean").alias("mean_lateness_sec"),
        _r1(MEDIAN).alias("median_lateness_sec"), _r1(P95).alias("p95_lateness_sec"),
        _r1("min").alias("min_lateness_sec"), _r1("max").alias("max_lateness_sec"))


def lateness_by_route(lateness: DataFrame, bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Per route: pings, mean, median, p95, min and max lateness, by median descending."""
    out = route_summary(_distribution(trimmed(lateness, bound), ["route_id"], [0.5, 0.95]))
    return out.orderBy(F.col("median_lateness_sec").desc(), F.col("route_id").asc())


def lateness_by_route_and_origin(lateness: DataFrame, origin: str, bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """The route report, with the number of pings for which the boolean column ``origin`` holds as ``payload_pings``.

    Both parts read one table of value counts, so lateness is computed once.
    """
    counts = value_counts(trimmed(lateness, bound), ["route_id", origin], "lateness_seconds") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    marked = counts.groupBy(F.col("route_id").alias("_r")).agg(
        F.sum(F.when(F.col(origin), F.col("_c")).otherwise(0)).cast("bigint").alias("payload_pings"))
    out = route_summary(distribution_from_counts(counts, ["route_id"], [0.5, 0.95]))
    first, *rest = [c for c in out.columns if c != "pings"]
    return out.join(marked, out["route_id"].eqNullSafe(marked["_r"])).select(first, "pings", "payload_pings", *rest)


def lateness_by_route_hour(lateness: DataFrame, bound: float = DEFAULT_TRIM_SECONDS, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per route and local hour of receipt: pings, mean, median and p95."""
    df = trimmed(lateness, bound).withColumn("hour_of_day", local_hour_of_day("received_at", tz))
    d = _distribution(df, ["route_id", "hour_of_day"], [0.5, 0.95])
    return d.select("route_id", "hour_of_day", F.col("n").alias("pings"), _r1("mean").alias("mean_lateness_sec"),
                    _r1(MEDIAN).alias("median_lateness_sec"), _r1(P95).alias("p95_lateness_sec"))


def lateness_by_route_direction(lateness_with_direction: DataFrame, bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Per route and the trip's direction_id (null is its own group)."""
    d = _distribution(trimmed(lateness_with_direction, bound), ["route_id", "direction_id"], [0.5, 0.95])
    return d.select("route_id", F.col("direction_id").cast("smallint").alias("direction_id"),
                    F.col("n").alias("pings"), _r1("mean").alias("mean_lateness_sec"),
                    _r1(MEDIAN).alias("median_lateness_sec"), _r1(P95).alias("p95_lateness_sec"),
                    _r1("min").alias("min_lateness_sec"), _r1("max").alias("max_lateness_sec"))


def lateness_by_route_day(lateness: DataFrame, bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Per route and service date, with the count of rows the bound removed."""
    flagged = lateness.withColumn("_kept", F.abs(F.col("lateness_seconds")) < F.lit(bound))
    counts = flagged.groupBy(F.col("route_id").alias("_r"), F.col("service_date").alias("_d")).agg(
        F.count_if(~F.col("_kept")).alias("trimmed_pings"))
    d = _distribution(flagged.where("_kept"), ["route_id", "service_date"], [0.5, 0.95])
    # Null-safe keys: a trip without a route still forms its own (null, date) group.
    on = d["route_id"].eqNullSafe(counts["_r"]) & d["service_date"].eqNullSafe(counts["_d"])
    out = d.join(counts, on, "inner")
    return out.select("route_id", "service_date", F.col("n").alias("pings"), "trimmed_pings",
                      _r1("mean").alias("mean_lateness_sec"), _r1(MEDIAN).alias("median_lateness_sec"),
                      _r1(P95).alias("p95_lateness_sec"))


def lateness_by_stop_segment(bracketed_lateness: DataFrame, bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Per route and pair of consecutive timed stops (from_stop_id, to_stop_id)."""
    df = trimmed(bracketed_lateness, bound).withColumnRenamed("prev_stop_id", "from_stop_id") \
        .withColumnRenamed("next_stop_id", "to_stop_id")
    d = distribution_in_two_passes(df, ["route_id", "from_stop_id", "to_stop_id"], "lateness_seconds", [0.5])
    return d.select("route_id", "from_stop_id", "to_stop_id", F.col("n").alias("pings"),
                    _r1("mean").alias("mean_lateness_sec"), _r1(MEDIAN).alias("median_lateness_sec"))


def trip_run_lateness(lateness: DataFrame) -> DataFrame:
    """Per trip run (trip_id, service_date), untrimmed: first, last, mean and max lateness."""
    key = F.struct("received_at", "ping_id")
    agg = lateness.groupBy("trip_id", "service_date").agg(
        F.first("route_id").alias("route_id"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count(F.lit(1)).alias("pings"),
        F.min_by("lateness_seconds", key).alias("_first"),
        F.max_by("lateness_seconds", key).alias("_last"),
        F.avg("lateness_seconds").alias("_mean"),
        F.max("lateness_seconds").alias("_max"))
    return agg.select("trip_id", "service_date", "route_id", "vehicles", "pings",
                      _r1("_first").alias("first_lateness_sec"), _r1("_last").alias("last_lateness_sec"),
                      _r1("_mean").alias("mean_lateness_sec"), _r1("_max").alias("max_lateness_sec"))


def on_time_share_by_route(lateness: DataFrame, early_sec: float, late_sec: float,
                           bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Per route: early, on-time and late counts for tolerances (inclusive bounds)."""
    x = F.col("lateness_seconds")
    agg = trimmed(lateness, bound).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(x < F.lit(-early_sec)).alias("early"),
        F.count_if(x > F.lit(late_sec)).alias("late"))
    agg = agg.withColumn("on_time", F.col("pings") - F.col("early") - F.col("late"))
    share = round_half_away(F.col("on_time").cast("decimal(38,12)") / F.col("pings").cast("decimal(38,12)"), 4, 10)
    return agg.select("route_id", "pings", "early", "on_time", "late", share.alias("on_time_share"))


def lateness_by_vehicle(lateness: DataFrame, bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """Per vehicle: pings, trip runs, outliers (abs >= bound) and trimmed median."""
    counts = lateness.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("trip_id", "service_date").alias("trip_runs"),
        F.count_if(F.abs(F.col("lateness_seconds")) >= F.lit(bound)).alias("outlier_pings"))
    d = _distribution(trimmed(lateness, bound), ["vehicle_id"], [0.5]).select(
        F.col("vehicle_id").alias("_v"), _r1(MEDIAN).alias("median_lateness_sec"))
    out = counts.join(d, counts["vehicle_id"].eqNullSafe(d["_v"]), "left")
    return out.select("vehicle_id", "pings", "trip_runs", "outlier_pings", "median_lateness_sec")


def most_late_trip_runs(lateness: DataFrame, k: int = 20, min_pings: int = 5,
                        bound: float = DEFAULT_TRIM_SECONDS) -> DataFrame:
    """The ``k`` trip runs with the highest rounded median lateness (ties: trip_id, date)."""
    # route_id is a function of trip_id, so grouping by it as well changes no group.
    d = _distribution(trimmed(lateness, bound), ["trip_id", "service_date", "route_id"], [0.5])
    out = d.where(F.col("n") >= min_pings).select(
        "trip_id", "service_date", "route_id", F.col("n").alias("pings"), _r1(MEDIAN).alias("median_lateness_sec"))
    return out.orderBy(F.col("median_lateness_sec").desc(), "trip_id", "service_date").limit(k)


def approx_lateness_quantiles_by_route(lateness: DataFrame, bound: float = DEFAULT_TRIM_SECONDS,
                                       accuracy: int = 10_000) -> DataFrame:
    """Per route: exact count and bounded-memory approximate median and p95.

    ``percentile_approx`` keeps a fixed-size sketch per group and returns
    observed values whose rank error is at most n/accuracy.
    """
    agg = trimmed(lateness, bound).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.percentile_approx("lateness_seconds", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("route_id", "pings",
                      round_half_away(F.col("_q")[0], 1).cast("double").alias("approx_median_sec"),
                      round_half_away(F.col("_q")[1], 1).cast("double").alias("approx_p95_sec"))
