"""Linear referencing: place points on shape polylines.

For every point the closest point on its shape's polyline is found in planar
(degree) geometry. Per segment A->B with ``t = clamp(dot(P-A, B-A)/|B-A|^2, 0, 1)``
the candidate is ``A + t (B-A)``; the segment with the smallest squared distance
wins, the earliest segment on a tie; a tree of boxes finds it without visiting them all. The fraction is
``(cum_before + t |B-A|) / line_len``. Zero-length segments are ignored, and a
line with no extent (one point, or one repeated point) gives fraction 0 at its
first vertex.

Two execution strategies give identical results:

* ``broadcast`` (default when the shape table is small enough): the segment
  table is checked against a row bound, shipped once to every executor, and a
  vectorised NumPy kernel places the point batches where they already are.
  Points are never shuffled or grouped by shape, so a hot shape cannot skew it.
* ``spread``: points and vertices are dealt by shape and a salt, so that each
  partition reads a shape's vertices before its points and runs the same kernel.
  It needs no size bound: a task holds one shape's segments and one batch of
  points, and a hot shape is spread over all its salts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators.geometry import shape_vertices
from headway.operators.line_tree import LineTree

# Largest segment table shipped to executors (about 80 bytes per segment with its share of the boxes).
DEFAULT_MAX_BROADCAST_SEGMENTS = 2_000_000
# Partitions over which the points of one shape are dealt when the segments are not shipped.
_SALTS = 64

LOCATE_FIELDS = [
    T.StructField("actual_fraction", T.DoubleType()),
    T.StructField("closest_lon", T.DoubleType()),
    T.StructField("closest_lat", T.DoubleType()),
]


class Lines:
    """Lines to place points on, numbered in the order in which their vertices (longitudes, latitudes) are given."""

    def __init__(self, lines: list[tuple[np.ndarray, np.ndarray]]):
        self.first = np.array([(lon[0], lat[0]) for lon, lat in lines]).reshape(-1, 2).T
        self.length = np.zeros(len(lines))
        segments, along = [], [np.empty((2, 0))]
        for i, (lon, lat) in enumerate(lines):
            dx, dy = np.diff(lon), np.diff(lat)
            seg_len = np.sqrt(dx * dx + dy * dy)
            ends = np.concatenate([[0.0], np.cumsum(seg_len)])
            keep = seg_len > 0
            self.length[i] = ends[-1]
            segments.append(np.stack([lon[:-1], lat[:-1], dx, dy])[:, keep])
            along.append(np.stack([ends[:-1], seg_len])[:, keep])
        self.before, self.seg_len = np.concatenate(along, axis=1)
        self.tree = LineTree(segments)

    def place(self, line: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
        """Fraction and closest position (three rows) of points on their lines; NaN without a line (-1) or a finite coordinate."""
        out = np.full((3, len(lon)), np.nan)
        known = np.flatnonzero((line >= 0) & np.isfinite(lon) & np.isfinite(lat))
        extent = self.length[line[known]] > 0
        still, known = known[~extent], known[extent]
        out[0, still], out[1:, still] = 0.0, self.first[:, line[still]]
        if len(known):
            segment, share = self.tree.nearest(line[known], lon[known], lat[known])
            ax, ay, dx, dy = self.tree.segments[:, segment]
            along = self.before[segment] + share * self.seg_len[segment]
            out[:, known] = np.minimum(along / self.length[line[known]], 1.0), ax + share * dx, ay + share * dy
        return out


def _lines_of_shapes(vertices: pd.DataFrame) -> tuple[dict[str, int], Lines]:
    """The number of every shape's line, and the lines; ``vertices`` holds shape_id, seq, lon, lat."""
    v = vertices.sort_values(["shape_id", "seq", "lon", "lat"], kind="stable")
    shapes = {sid: (g["lon"].to_numpy(np.float64), g["lat"].to_numpy(np.float64)) for sid, g in v.groupby("shape_id", sort=False)}
    return {sid: i for i, sid in enumerate(shapes)}, Lines(list(shapes.values()))


def _floats(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.float64)


def _with_places(points: pa.RecordBatch, places: np.ndarray) -> pa.RecordBatch:
    extra = [pa.array(a, mask=np.isnan(a), type=pa.float64()) for a in places]
    return pa.RecordBatch.from_arrays([*points.columns, *extra],
                                      names=[*points.schema.names, *[f.name for f in LOCATE_FIELDS]])


def _kernel(index_bc, shape_col: str, lon_col: str, lat_col: str):
    def run(batches):
        numbers, lines = index_bc.value
        for batch in batches:
            codes, shapes = pd.factorize(batch.column(shape_col).to_pandas())
            line = np.array([*(numbers.get(sid, -1) for sid in shapes), -1])[codes]
            yield _with_places(batch, lines.place(line, _floats(batch.column(lon_col)), _floats(batch.column(lat_col))))
    return run


def _locate_spread(points: DataFrame, shapes: DataFrame, shape_col: str, lon_col: str, lat_col: str) -> DataFrame:
    """Locate points next to the vertices of their shape, whatever the number of shapes."""
    names, lon_at, lat_at = points.columns, points.columns.index(lon_col), points.columns.index(lat_col)
    salt = F.pmod(F.xxhash64(lon_col, lat_col), F.lit(_SALTS)).cast("int")
    vertices = shape_vertices(shapes).select(
        F.col("shape_id").alias("_shape"), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_salt"),
        F.col("seq").alias("_seq"), F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), F.lit(False).alias("_point"))
    dealt = (points.withColumns({"_shape": F.col(shape_col), "_salt": salt, "_point": F.lit(True)})
             .where("_shape is not null").unionByName(vertices, allowMissingColumns=True)
             .repartition("_shape", "_salt").sortWithinPartitions("_shape", "_salt", "_point", "_seq", "_lon", "_lat"))

    def run(batches):
        group, vertices, line = None, [], None
        for batch in batches:
            shape, salts = batch.column("_shape").to_pylist(), batch.column("_salt").to_pylist()
            is_point = batch.column("_point").to_numpy(zero_copy_only=False)
            runs = list(zip(shape, salts, is_point.tolist()))
            cuts = [i for i in range(len(runs)) if i == 0 or runs[i] != runs[i - 1]] + [len(runs)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if runs[start][:2] != group:
                    group, vertices, line = runs[start][:2], [], None
                if not runs[start][2]:
                    vertices.append((_floats(part.column("_lon")), _floats(part.column("_lat"))))
                elif vertices:
                    line = line or Lines([tuple(np.concatenate(x) for x in zip(*vertices))])
                    places = line.place(np.zeros(part.num_rows, int), _floats(part.column(lon_at)), _floats(part.column(lat_at)))
                    yield _with_places(part.select(names), places)

    return dealt.mapInArrow(run, T.StructType(points.schema.fields + LOCATE_FIELDS))


class ShapeIndex:
    """Segment arrays of a shape table, built once and shipped to executors.

    The placeable vertices are read with one scan, checked against a row
    bound first; ``fits`` is false beyond it and callers use the spread strategy.
    """

    def __init__(self, shapes: DataFrame, max_segments: int = DEFAULT_MAX_BROADCAST_SEGMENTS):
        self.shapes = shapes
        verts = shape_vertices(shapes).limit(max_segments + 1).toArrow()
        self.fits = verts.num_rows <= max_segments
        self._bc = None
        if self.fits:
            self._bc = shapes.sparkSession.sparkContext.broadcast(_lines_of_shapes(verts.to_pandas()))

    @property
    def broadcast(self):
        return self._bc


def locate_on_shapes(points: DataFrame, shapes: DataFrame, shape_col: str = "shape_id",
                     lon_col: str = "lon", lat_col: str = "lat", method: str = "auto",
                     max_broadcast_segments: int = DEFAULT_MAX_BROADCAST_SEGMENTS,
                     index: ShapeIndex | None = None) -> DataFrame:
    """Add actual_fraction, closest_lon and closest_lat to points on their shapes.

    ``shapes`` is the typed shapes table. Points whose shape has no points, or
    whose coordinates are null, are dropped; every other row gives one row,
    repeated rows included. ``method`` is 'auto', 'broadcast' or 'spread'; 'auto'
    broadcasts when the segment count is at most ``max_broadcast_segments`` and
    spreads otherwise. A prebuilt ``index`` of the same shapes saves collecting
    the segments again.
    """
    if method not in ("auto", "broadcast", "spread"):
        raise ValueError(f"unknown locate method {method}")
    idx = None if method == "spread" else index or ShapeIndex(shapes, max_broadcast_segments)
    if idx is not None and idx.fits:
        schema = T.StructType(points.schema.fields + LOCATE_FIELDS)
        located = points.mapInArrow(_kernel(idx.broadcast, shape_col, lon_col, lat_col), schema)
    elif method == "broadcast":
        raise ValueError("segment table exceeds the broadcast bound")
    else:
        located = _locate_spread(points, shapes, shape_col, lon_col, lat_col)
    return located.where(F.col("actual_fraction").isNotNull())
