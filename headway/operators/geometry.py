"""Stop points, shape polylines, shape segments and shape lengths.

Geometry is planar in degrees (x = longitude, y = latitude) for locating points,
and ellipsoidal (WGS84) for lengths in metres. A point is
``struct<lon:double, lat:double>``; a polyline is an array of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.geodesy import geodesic_distance_m

POINT = "struct<lon:double,lat:double>"


def stop_points(stops: DataFrame) -> DataFrame:
    """Point of every stop with both coordinates (stations included).

    Columns: stop_id, geom, stop_name (as written), parent_station.
    """
    return (stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
            .select("stop_id",
                    F.struct(F.col("stop_lon").alias("lon"), F.col("stop_lat").alias("lat")).alias("geom"),
                    "stop_name", "parent_station"))


def shape_vertices(shapes: DataFrame) -> DataFrame:
    """Typed shape points: shape_id, seq, lon, lat (one row per placeable point).

    A point without a sequence number or a coordinate cannot be placed on its
    line and is left out.
    """
    return shapes.select("shape_id", F.col("shape_pt_sequence").alias("seq"),
                         F.col("shape_pt_lon").alias("lon"), F.col("shape_pt_lat").alias("lat")) \
        .where(F.col("shape_id").isNotNull() & F.col("seq").isNotNull() & F.col("lon").isNotNull()
               & F.col("lat").isNotNull())


def shape_polylines(shapes: DataFrame) -> DataFrame:
    """Each shape's points ordered by numeric sequence, with its vertex count.

    A shape is one bounded group (its own vertices), so it is assembled with one
    aggregate per shape; repeated vertices are kept. ``n_points`` counts all rows
    of the shape, also those that lack a sequence number or coordinate and so
    have no place on the line.
    """
    point = F.struct(F.col("shape_pt_sequence").alias("seq"), F.col("shape_pt_lon").alias("lon"),
                     F.col("shape_pt_lat").alias("lat"))
    placeable = F.expr("shape_pt_sequence is not null and shape_pt_lon is not null and shape_pt_lat is not null")
    agg = shapes.where("shape_id is not null").groupBy("shape_id").agg(
        F.array_sort(F.collect_list(F.when(placeable, point))).alias("_pts"), F.count("*").cast("int").alias("n_points"))
    return agg.select("shape_id",
                      F.transform("_pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
                      .alias("geom"),
                      "n_points")


def shape_segments(shapes: DataFrame) -> DataFrame:
    """One row per consecutive vertex pair of every shape, in sequence order.

    Columns: shape_id, seg_no (0-based), ax, ay, bx, by, dx, dy, len2 (squared
    planar length), seg_len (planar length in degrees), cum_before (planar
    length of all earlier segments) and line_len (planar length of the line).
    Zero-length segments are kept here (they add nothing to lengths); the
    locate step ignores them.
    """
    pts = shape_vertices(shapes)
    # Equal sequence numbers (an invalid snapshot) are ordered by position, so the result is deterministic.
    w = Window.partitionBy("shape_id").orderBy("seq", "lon", "lat")
    segs = (pts.select("shape_id", "seq", F.col("lon").alias("ax"), F.col("lat").alias("ay"),
                       F.lead("lon").over(w).alias("bx"), F.lead("lat").over(w).alias("by"),
                       (F.row_number().over(w) - 1).alias("seg_no"))
            .where(F.col("bx").isNotNull()))
    segs = segs.select("shape_id", "seg_no", "ax", "ay", "bx", "by",
                       (F.col("bx") - F.col("ax")).alias("dx"), (F.col("by") - F.col("ay")).alias("dy"))
    segs = segs.withColumn("len2", F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")) \
               .withColumn("seg_len", F.sqrt("len2"))
    w2 = Window.partitionBy("shape_id").orderBy("seg_no")
    segs = segs.withColumn(
        "cum_before",
        F.coalesce(F.sum("seg_len").over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    segs = segs.withColumn("line_len", F.max(F.col("cum_before") + F.col("seg_len")).over(
        Window.partitionBy("shape_id")))
    return segs


def shape_lengths(shapes: DataFrame) -> DataFrame:
    """Length of each shape: metres on the WGS84 ellipsoid, and planar degrees.

    Columns: shape_id, length_m, planar_length_deg. A one-point shape has 0.
    """
    segs = shape_segments(shapes).withColumn(
        "geo_m", geodesic_distance_m(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")))
    lens = segs.groupBy("shape_id").agg(F.sum("geo_m").alias("length_m"),
                                        F.max(F.col("cum_before") + F.col("seg_len")).alias("planar_length_deg"))
    ids = shapes.select("shape_id").distinct()
    return (ids.join(lens, "shape_id", "left")
            .select("shape_id", F.coalesce("length_m", F.lit(0.0)).alias("length_m"),
                    F.coalesce("planar_length_deg", F.lit(0.0)).alias("planar_length_deg")))
