"""What lateness jobs share: the typed schedule, stop places, and lookups built from them."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from headway.operators import lateness as L
from headway.operators.geometry import shape_lengths
from headway.operators.joins import shuffled_if_large
from headway.operators.locate import ShapeIndex
from headway.operators.progress import timed_stop_positions, trip_stop_progress
from headway.plans.store import schedule_store, stored_once
from headway.sources.tables import Dataset


class LatenessInputs:
    """The shared building blocks of every lateness job over one dataset.

    Shape lengths and the places of all stops on their shapes are computed once per schedule and stored; a
    changed schedule file gets new ones. Lookups that several steps of one job read are kept persisted. They scale
    with the schedule, not the history. Given the tables of a published ``snapshot``, its own stop progress is read.
    """

    def __init__(self, spark: SparkSession, root: str, tz: str = L.DEFAULT_TZ, extra_columns: tuple[str, ...] = (),
                 snapshot: dict[str, DataFrame] | None = None):
        self.ds = Dataset(spark, root)
        self.tz = tz
        self.snapshot = snapshot
        s = snapshot or self.ds.schedule
        self.trips, self.shapes, self.stops, self.stop_times = s["trips"], s["shapes"], s["stops"], s["stop_times"]
        self.extra_columns = extra_columns
        self._cache: dict[str, object] = {}

    def _memo(self, key: str, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def index(self) -> ShapeIndex:
        return self._memo("index", lambda: ShapeIndex(self.shapes))

    def _stored(self, name: str, build) -> DataFrame:
        """The table ``name`` as stored for this schedule, built and stored if it isn't there yet."""
        folder = os.path.join(schedule_store(self.ds.spark, self.ds.root), name)
        return self._memo(name, lambda: shuffled_if_large(stored_once(self.ds.spark, folder, build)))

    def lengths(self) -> DataFrame:
        if self.snapshot:
            return self._memo("lengths", lambda: shape_lengths(self.shapes).persist(StorageLevel.MEMORY_AND_DISK))
        return self._stored("shape_lengths", lambda: shape_lengths(self.shapes))

    def located(self) -> DataFrame:
        return L.located_pings(self.ds.pings, self.trips, self.shapes, self.tz, self.extra_columns,
                               index=self.index)

    def placed_stops(self) -> DataFrame:
        return trip_stop_progress(self.stop_times, self.trips, self.stops, self.shapes, index=self.index, lengths=self.lengths())

    def progress(self) -> DataFrame:
        if self.snapshot:
            return self.snapshot["trip_stop_progress"]
        return self._stored("trip_stop_progress", self.placed_stops)

    def timed(self) -> DataFrame:
        return self._memo("timed", lambda: timed_stop_positions(self.progress(), self.stop_times)
                          .persist(StorageLevel.MEMORY_AND_DISK))

    def intervals(self) -> DataFrame:
        return self._memo("intervals", lambda: L.timed_intervals(self.timed()).persist(StorageLevel.MEMORY_AND_DISK))

    def lateness(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return L.ping_lateness(self.located(), tz=self.tz, keep=keep, intervals=self.intervals())
