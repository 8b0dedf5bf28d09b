"""Readers for the stored tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<root>/<name>.parquet``):
the eight landed schedule files as text, ``ingest_log``, the ping history
``vehicle_positions`` and the landed realtime payloads ``feed_polls``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from headway.operators.joins import shuffled_if_large
from headway.sources.schedule import KEYED_FOR_ANALYSIS, SCHEDULE_TABLES, typed_snapshot


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


_SCHEMAS: dict[tuple, object] = {}


def _version(path: str):
    """A local file's identity and change time, or None where it cannot be read locally."""
    try:
        st = os.stat(path)
    except OSError:
        return None
    return (st.st_ino, st.st_mtime_ns, st.st_size)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; the footer schema of an unchanged local file is read once."""
    path = table_path(root, name)
    version = _version(path)
    key = (path, version)
    if version is not None and key in _SCHEMAS:
        return spark.read.schema(_SCHEMAS[key]).parquet(path)
    df = spark.read.parquet(path)
    if version is not None:
        _SCHEMAS[key] = df.schema
    return df


class Dataset:
    """Lazy access to the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schedule: dict[str, DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def schedule(self) -> "_TypedTables":
        """The typed schedule snapshot (aligned, converted and keyed), typed table by table on use."""
        if self._schedule is None:
            self._schedule = _TypedTables(self)
        return self._schedule

    def raw_schedule(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in SCHEDULE_TABLES}

    @property
    def pings(self) -> DataFrame:
        return self.table("vehicle_positions")

    @property
    def ingest_log(self) -> DataFrame:
        return self.table("ingest_log")

    @property
    def feed_polls(self) -> DataFrame:
        return self.table("feed_polls")


class _TypedTables:
    """Mapping of schedule table name to its typed DataFrame, built on first access."""

    def __init__(self, ds: Dataset):
        self._ds = ds
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            raw = self._ds.table(name)
            self._cache[name] = shuffled_if_large(typed_snapshot({name: raw}, KEYED_FOR_ANALYSIS)[name], raw)
        return self._cache[name]

    def keys(self):
        return SCHEDULE_TABLES
