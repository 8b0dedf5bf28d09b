"""Backward and forward as-of lookups of a position among a trip's stops.

A trip's stops sorted by (fraction, stop_sequence) cut the line into intervals
[f_i, f_i+1). The stop just behind a position x (largest fraction <= x, highest
sequence on ties) and the one just ahead (smallest fraction > x, lowest
sequence on ties) are the two ends of the interval holding x. So both lookups
become one equi-join on trip_id with a range condition, which Spark evaluates
inside the hash join without materialising non-matching pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.joins import broadcast_if_small


def stop_intervals(stops_on_trip: DataFrame, value_cols: list[str]) -> DataFrame:
    """Consecutive stop pairs of each trip in (fraction, stop_sequence) order.

    ``stops_on_trip`` has trip_id, stop_sequence, fraction and ``value_cols``.
    Output: trip_id, lo, hi and prev_*/next_* copies of stop_sequence, fraction
    and the value columns; only pairs with lo < hi (a non-empty interval).
    """
    w = Window.partitionBy("trip_id").orderBy("fraction", "stop_sequence")
    cols = ["stop_sequence", "fraction"] + value_cols
    nxt = [F.lead(c).over(w).alias(f"next_{c}") for c in cols]
    prev = [F.col(c).alias(f"prev_{c}") for c in cols]
    pairs = stops_on_trip.select("trip_id", *prev, *nxt)
    return (pairs.where(F.col("next_fraction").isNotNull() & (F.col("next_fraction") > F.col("prev_fraction")))
            .withColumn("lo", F.col("prev_fraction")).withColumn("hi", F.col("next_fraction")))


def bracket(points: DataFrame, intervals: DataFrame, fraction_col: str = "actual_fraction",
            max_broadcast_rows: int | None = None) -> DataFrame:
    """Attach the surrounding stop pair to each point; points without both ends drop out."""
    iv = broadcast_if_small(intervals.withColumnRenamed("trip_id", "_trip"), max_broadcast_rows)
    cond = ((points["trip_id"] == iv["_trip"]) & (iv["lo"] <= points[fraction_col]) & (points[fraction_col] < iv["hi"]))
    return points.join(iv, cond, "inner").drop("_trip", "lo", "hi")


def last_at_or_before(points: DataFrame, stops_on_trip: DataFrame, value_cols: list[str],
                      fraction_col: str = "actual_fraction", max_broadcast_rows: int | None = None) -> DataFrame:
    """Left as-of lookup: the trip's stop with the largest fraction <= the point's.

    On equal fractions the highest stop_sequence wins. Points before every stop
    keep null stop columns. Columns added: cur_stop_sequence, cur_fraction and
    ``cur_<value>`` for the value columns.
    """
    w = Window.partitionBy("trip_id").orderBy("fraction", "stop_sequence")
    cols = ["stop_sequence", "fraction"] + value_cols
    spans = stops_on_trip.select(
        F.col("trip_id").alias("_trip"), *[F.col(c).alias(f"cur_{c}") for c in cols],
        F.col("fraction").alias("lo"),
        F.coalesce(F.lead("fraction").over(w), F.lit(float("inf"))).alias("hi"))
    spans = spans.where(F.col("hi") > F.col("lo"))
    spans = broadcast_if_small(spans, max_broadcast_rows)
    cond = ((points["trip_id"] == spans["_trip"]) & (spans["lo"] <= points[fraction_col])
            & (points[fraction_col] < spans["hi"]))
    return points.join(spans, cond, "left").drop("_trip", "lo", "hi")
