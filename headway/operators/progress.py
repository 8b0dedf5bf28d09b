"""Trip stop progress: every scheduled stop placed along its trip's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.timecols import interval_seconds
from headway.operators.geometry import shape_lengths, stop_points
from headway.operators.locate import ShapeIndex, locate_on_shapes


def trip_stop_progress(stop_times: DataFrame, trips: DataFrame, stops: DataFrame, shapes: DataFrame,
                       method: str = "auto", index: ShapeIndex | None = None,
                       lengths: DataFrame | None = None) -> DataFrame:
    """Fraction and along-line metres of every stop time on its trip's shape.

    Stop times whose trip has no shape with points, or whose stop lacks
    coordinates, drop out. Each distinct (shape, stop) pair is located once and
    joined back, so a stop served by many trips costs one locate.
    Columns: trip_id, stop_sequence, stop_id, fraction, distance_meters.
    """
    st = stop_times.select("trip_id", "stop_sequence", "stop_id")
    tr = trips.where(F.col("shape_id").isNotNull()).select("trip_id", "shape_id")
    st = st.join(tr, "trip_id", "inner")
    pts = stop_points(stops).select("stop_id", F.col("geom.lon").alias("lon"), F.col("geom.lat").alias("lat"))
    pairs = st.select("shape_id", "stop_id").distinct().join(pts, "stop_id", "inner")
    located = locate_on_shapes(pairs, shapes, method=method, index=index)
    lengths = (lengths if lengths is not None else shape_lengths(shapes)).select("shape_id", "length_m")
    out = (st.join(located.select("shape_id", "stop_id", F.col("actual_fraction").alias("fraction")),
                   ["shape_id", "stop_id"], "inner")
           .join(lengths, "shape_id", "inner"))
    return out.select("trip_id", "stop_sequence", "stop_id", "fraction",
                      (F.col("fraction") * F.col("length_m")).alias("distance_meters"))


def timed_stop_positions(progress: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Progress rows of stops with an arrival time, with arrival as service-day seconds.

    Columns: trip_id, stop_sequence, stop_id, fraction, arrival_seconds.
    """
    arr = (stop_times.where(F.col("arrival_time").isNotNull())
           .select("trip_id", "stop_sequence", interval_seconds("arrival_time").alias("arrival_seconds")))
    return progress.join(arr, ["trip_id", "stop_sequence"], "inner").select(
        "trip_id", "stop_sequence", "stop_id", "fraction", "arrival_seconds")
