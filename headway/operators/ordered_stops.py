"""Stops placed along a shape in the order they are served.

Taken one by one, the first and last stop of a loop land on the same place, and a stop where a line crosses itself may
land on the wrong pass. Here a trip's stops are placed together: positions never go back, and the sum of
squared planar distances between the stops and their places is the smallest possible.

Dynamic programming over the stops keeps, as a function of the position x, the least sum for which all stops so far lie at
or before x. On each stretch of the line this is a parabola or a constant, so it is held exactly in a few arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.geometry import shape_lengths, shape_polylines, stop_points

#: Sums of squared degrees closer than this count as equal (about a centimetre of distance).
TIE = 1e-14


@dataclass
class Stretches:
    """Sums on stretches of the line: a * u**2 + b * u + c for u from `low` to `high`, measured from the start of a segment."""

    segment: np.ndarray
    low: np.ndarray
    high: np.ndarray
    a: np.ndarray
    b: np.ndarray
    c: np.ndarray

    def at(self, u: np.ndarray) -> np.ndarray:
        return (self.a * u + self.b) * u + self.c

    def lowest(self, high: np.ndarray) -> np.ndarray:
        """Where each parabola, cut off at `high`, is lowest."""
        return np.clip(-self.b / (2 * self.a), self.low, np.maximum(high, self.low))


def least_so_far(sums: Stretches) -> Stretches:
    """The least sum at or before every position."""
    turn = sums.lowest(sums.high)
    value = sums.at(turn)
    before = np.concatenate([[np.inf], np.minimum.accumulate(value)[:-1]])
    # Where the sum falls below everything before, the curve is followed from there down to its lowest point.
    falls = value < before
    vertex = -sums.b / (2 * sums.a)
    bottom = sums.c - sums.a * vertex * vertex
    enters = np.clip(vertex - np.sqrt(np.maximum((before - bottom) / sums.a, 0.0)), sums.low, turn)
    enters, leaves = np.where(falls, enters, sums.high), np.where(falls, turn, sums.high)
    zero = np.zeros_like(value)
    rows = [np.stack(x, axis=1).ravel() for x in (
        (sums.segment,) * 3, (sums.low, enters, leaves), (enters, leaves, sums.high),
        (zero, sums.a, zero), (zero, sums.b, zero), (before, sums.c, np.minimum(before, value)))]
    keep = rows[2] > rows[1]
    segment, low, high, a, b, c = (x[keep] for x in rows)
    # Constant stretches that continue the one before are joined to it, so that their number stays small.
    new = np.ones(len(segment), bool)
    new[1:] = (segment[1:] != segment[:-1]) | (a[1:] > 0) | (a[:-1] > 0) | (c[1:] != c[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(segment) - 1)
    return Stretches(segment[new], low[new], high[last], a[new], b[new], c[new])


def place_in_order(line_lon: np.ndarray, line_lat: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Shares of the line's planar length at which the stops lie, none before the one in front of it.

    Of equally good placements, the last stop lies as far along as possible, and the others as early as possible.
    """
    dx, dy = np.diff(line_lon), np.diff(line_lat)
    length = np.hypot(dx, dy)
    real = length > 0
    if not real.any():
        return np.zeros(len(lon))
    x, y, dx, dy, length = line_lon[:-1][real], line_lat[:-1][real], dx[real], dy[real], length[real]
    start = np.concatenate([[0.0], np.cumsum(length)[:-1]])
    zero = np.zeros(len(length))
    least = Stretches(np.arange(len(length)), zero, length, zero, zero, zero)
    history: list[Stretches] = []
    for px, py in zip(lon, lat):
        along = ((px - x) * dx + (py - y) * dy) / length
        away = (px - x) ** 2 + (py - y) ** 2
        s = least.segment
        history.append(Stretches(s, least.low, least.high, least.a + 1, least.b - 2 * along[s], least.c + away[s]))
        least = least_so_far(history[-1])
    places = np.empty(len(lon))
    limit = np.inf
    for i in range(len(lon) - 1, -1, -1):
        sums = history[i]
        reach = limit - start[sums.segment]
        open_ = np.flatnonzero(reach >= sums.low)
        low = sums.lowest(np.minimum(sums.high, reach))
        value = sums.at(low)[open_]
        best = open_[value <= value.min() + TIE]
        chosen = best[-1] if i == len(lon) - 1 else best[0]
        limit = places[i] = min(limit, start[sums.segment[chosen]] + low[chosen])
    return np.minimum(places / (start[-1] + length[-1]), 1.0)


def _place_patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["fractions"] = [place_in_order(*(np.asarray(v, float) for v in row)) for row in
                              zip(batch.pop("line_lon"), batch.pop("line_lat"), batch["lon"], batch["lat"])]
        yield batch


def ordered_stop_progress(stop_times: DataFrame, trips: DataFrame, stops: DataFrame, shapes: DataFrame,
                          lengths: DataFrame | None = None) -> DataFrame:
    """Fraction and along-line metres of every stop time, never falling with ``stop_sequence`` within a trip.

    Stop times drop out as in ``trip_stop_progress``. Trips with the same shape and stops are placed once. A task
    holds one trip's stops and one shape at a time; memory is about 50 bytes for each pair of stop and segment.
    Columns: trip_id, stop_sequence, stop_id, fraction, distance_meters.
    """
    points = stop_points(stops).select("stop_id", F.col("geom.lon").alias("lon"), F.col("geom.lat").alias("lat"))
    lines = shape_polylines(shapes).where(F.size("geom") > 0).select(
        "shape_id", F.col("geom.lon").alias("line_lon"), F.col("geom.lat").alias("line_lat"))
    served = (stop_times.select("trip_id", "stop_sequence", "stop_id").join(points, "stop_id")
              .groupBy("trip_id").agg(F.array_sort(F.collect_list(F.struct("stop_sequence", "stop_id", "lon", "lat"))).alias("served"))
              .join(trips.where("shape_id is not null").select("trip_id", "shape_id"), "trip_id")
              .select("trip_id", "shape_id", "served", F.col("served.lon").alias("lon"), F.col("served.lat").alias("lat")))
    pattern = ["shape_id", "lon", "lat"]
    placed = served.select(*pattern).distinct().join(lines, "shape_id").mapInPandas(
        _place_patterns, "shape_id string, lon array<double>, lat array<double>, fractions array<double>")
    lengths = (lengths if lengths is not None else shape_lengths(shapes)).select("shape_id", "length_m")
    rows = served.join(placed, pattern).select("trip_id", "shape_id", F.explode(F.arrays_zip("served", "fractions")).alias("stop"))
    return rows.join(lengths, "shape_id").select(
        "trip_id", "stop.served.stop_sequence", "stop.served.stop_id", F.col("stop.fractions").alias("fraction"),
        (F.col("stop.fractions") * F.col("length_m")).alias("distance_meters"))
