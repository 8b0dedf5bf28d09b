"""GTFS schedule snapshot: declared schema, readers and typing.

A snapshot is eight files. They arrive either as GTFS ``<table>.txt`` CSV files
or already landed as Parquet with every value kept as text. Either way the raw
columns are aligned to the declared schema by trimmed header name (absent
optional columns become null, undeclared ones are reported and dropped) and then
converted to the declared types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.timecols import GTFS_DATE_PATTERN, GTFS_TIME_PATTERN
from headway.sources.files import path_exists

SCHEDULE_TABLES = ("agency", "routes", "stops", "calendar", "calendar_dates", "shapes", "trips", "stop_times")

# Declared columns of each schedule file, in declared order, with their types.
# "time" is a service-day time, stored as a day-time interval.
DECLARED: dict[str, list[tuple[str, str]]] = {
    "agency": [("agency_id", "string"), ("agency_name", "string"), ("agency_url", "string"),
               ("agency_timezone", "string"), ("agency_lang", "string"), ("agency_phone", "string"),
               ("agency_fare_url", "string"), ("agency_email", "string")],
    "routes": [("agency_id", "string"), ("route_id", "string"), ("route_short_name", "string"),
               ("route_long_name", "string"), ("route_type", "int"), ("route_desc", "string"),
               ("route_url", "string"), ("route_color", "string"), ("route_text_color", "string")],
    "stops": [("stop_id", "string"), ("stop_name", "string"), ("stop_lat", "double"), ("stop_lon", "double"),
              ("stop_code", "string"), ("stop_desc", "string"), ("zone_id", "string"), ("stop_url", "string"),
              ("location_type", "smallint"), ("parent_station", "string"), ("wheelchair_boarding", "smallint"),
              ("stop_timezone", "string"), ("platform_code", "string"), ("tts_stop_name", "string")],
    "calendar": [("service_id", "string"), ("monday", "boolean"), ("tuesday", "boolean"),
                 ("wednesday", "boolean"), ("thursday", "boolean"), ("friday", "boolean"),
                 ("saturday", "boolean"), ("sunday", "boolean"), ("start_date", "date"), ("end_date", "date")],
    "calendar_dates": [("service_id", "string"), ("date", "date"), ("exception_type", "smallint")],
    "shapes": [("shape_id", "string"), ("shape_pt_sequence", "int"), ("shape_pt_lat", "double"),
               ("shape_pt_lon", "double"), ("shape_dist_traveled", "double")],
    "trips": [("route_id", "string"), ("trip_id", "string"), ("service_id", "string"),
              ("trip_short_name", "string"), ("trip_headsign", "string"), ("direction_id", "smallint"),
              ("block_id", "string"), ("shape_id", "string"), ("wheelchair_accessible", "smallint"),
              ("drt_advance_book_min", "string"), ("bikes_allowed", "smallint"), ("peak_offpeak", "string"),
              ("boarding_type", "string")],
    "stop_times": [("trip_id", "string"), ("stop_id", "string"), ("arrival_time", "time"),
                   ("departure_time", "time"), ("timepoint", "smallint"), ("stop_sequence", "int"),
                   ("shape_dist_traveled", "double"), ("departure_buffer", "string")],
}

# Columns that must never be null (a declared column missing from the file counts as all null).
REQUIRED: dict[str, list[str]] = {
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone"],
    "routes": ["agency_id", "route_id", "route_type"],
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "calendar": ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                 "sunday", "start_date", "end_date"],
    "calendar_dates": ["service_id", "date", "exception_type"],
    "shapes": ["shape_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"],
    "trips": ["route_id", "trip_id", "service_id"],
    "stop_times": ["trip_id", "stop_id", "stop_sequence"],
}

# Primary keys, single and composite.
KEYS: dict[str, list[str]] = {
    "agency": ["agency_id"],
    "routes": ["route_id"],
    "stops": ["stop_id"],
    "calendar": ["service_id"],
    "calendar_dates": ["service_id", "date"],
    "shapes": ["shape_id", "shape_pt_sequence"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
}

# References checked by a load: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("routes", "agency_id", "agency", "agency_id"),
    ("trips", "route_id", "routes", "route_id"),
    ("stop_times", "trip_id", "trips", "trip_id"),
    ("stop_times", "stop_id", "stops", "stop_id"),
    ("stops", "parent_station", "stops", "stop_id"),
]

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A null marker no GTFS file contains, so that only unquoted empty fields read as null.
UNUSED_NULL_MARKER = "\u0000"


@dataclass(frozen=True)
class ColumnAlignment:
    table_name: str
    column_name: str
    status: str  # 'shared', 'absent' or 'skipped'


def read_landed_snapshot(spark: SparkSession, root: str, tables=SCHEDULE_TABLES) -> dict[str, DataFrame]:
    """Read schedule files landed as Parquet text tables ``<root>/<table>.parquet``."""
    return {t: spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in tables}


def missing_snapshot_files(spark: SparkSession, folder: str, tables=SCHEDULE_TABLES) -> list[str]:
    """Names of the ``<table>.txt`` files absent from a CSV snapshot folder."""
    return [f"{t}.txt" for t in tables if not path_exists(spark, os.path.join(folder, f"{t}.txt"))]


def has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """True if a quoted CSV field spans lines, which leaves a line with an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_snapshot(spark: SparkSession, folder: str, tables=SCHEDULE_TABLES) -> dict[str, DataFrame]:
    """Read a GTFS CSV snapshot folder; every column as text, nothing inferred.

    Each ``<table>.txt`` is one file, or a folder of part files that all begin with the header. Fails first, naming
    every missing one. Quoted fields may hold commas, quotes and newlines; a quoted empty field stays an empty string
    while an unquoted empty field is null. Many tasks share a file unless it has newlines in fields.
    """
    missing = missing_snapshot_files(spark, folder, tables)
    if missing:
        raise FileNotFoundError(f"the snapshot folder {folder} lacks {', '.join(missing)}")
    out = {}
    for t in tables:
        path = os.path.join(folder, f"{t}.txt")
        out[t] = (spark.read.option("header", True).option("escape", '"')
                  .option("multiLine", has_line_breaks_in_fields(spark, path))
                  .option("mode", "FAILFAST").option("inferSchema", False)
                  .option("nullValue", UNUSED_NULL_MARKER)
                  .csv(path))
    return out


def align_columns(raw: DataFrame, table: str) -> tuple[DataFrame, list[ColumnAlignment]]:
    """Match trimmed header names to the declared columns of ``table``.

    Returns the raw text columns in declared order (absent ones null) and the
    per-column report: shared, absent (loaded as null) or skipped (undeclared).
    """
    declared = [c for c, _ in DECLARED[table]]
    present = {}
    for name in raw.columns:
        present.setdefault(name.strip(), name)
    cols, report = [], []
    for c in declared:
        if c in present:
            cols.append(F.col(f"`{present[c]}`").cast("string").alias(c))
            report.append(ColumnAlignment(table, c, "shared"))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
            report.append(ColumnAlignment(table, c, "absent"))
    for trimmed in present:
        if trimmed not in declared:
            report.append(ColumnAlignment(table, trimmed, "skipped"))
    return raw.select(*cols), report


def parse_text(c: Column, type_name: str) -> Column:
    """Convert schedule text to a declared type; null when the text does not convert.

    Surrounding blanks are ignored for typed columns; text columns are kept as written.
    """
    if type_name == "string":
        return c
    t = F.trim(c)
    if type_name in ("int", "smallint", "bigint"):
        return F.when(t.rlike(INT_PATTERN), t.try_cast(type_name))
    if type_name == "double":
        return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))
    if type_name == "boolean":
        return F.when(t == "1", F.lit(True)).when(t == "0", F.lit(False))
    if type_name == "date":
        return F.when(t.rlike(GTFS_DATE_PATTERN), F.try_to_date(t, "yyyyMMdd"))
    if type_name == "time":
        h = F.regexp_extract(t, GTFS_TIME_PATTERN, 1).try_cast("int").cast("bigint")
        m = F.regexp_extract(t, GTFS_TIME_PATTERN, 2).cast("bigint")
        s = F.regexp_extract(t, GTFS_TIME_PATTERN, 3).cast("bigint")
        secs = h * 3600 + m * 60 + s
        return F.when(t.rlike(GTFS_TIME_PATTERN), secs.cast("string").cast("interval second")
                      .cast("interval hour to second"))
    raise ValueError(f"unknown declared type {type_name}")


def type_table(aligned: DataFrame, table: str) -> DataFrame:
    """Typed view of an aligned text table (unconvertible values become null)."""
    return aligned.select(*[parse_text(F.col(c), t).alias(c) for c, t in DECLARED[table]])


# Tables whose analysis joins need one row per primary key.
KEYED_FOR_ANALYSIS = ("agency", "routes", "stops", "calendar", "trips", "stop_times")


def one_row_per_key(typed: DataFrame, table: str) -> DataFrame:
    """Keep one row per primary key: the smallest row in declared column order.

    A validated snapshot has unique, non-null keys and passes unchanged; an
    unvalidated one still gives every key a single, deterministic row, so that
    joins on the key cannot multiply rows. Rows lacking a key part cannot be
    referenced and are left out.
    """
    key = KEYS[table]
    rest = [c for c, _ in DECLARED[table] if c not in key]
    has_key = None
    for c in key:
        has_key = F.col(c).isNotNull() if has_key is None else has_key & F.col(c).isNotNull()
    best = typed.where(has_key).groupBy(*key).agg(F.min(F.struct(*rest)).alias("_r"))
    return best.select(*[F.col(c) if c in key else F.col(f"_r.{c}").alias(c) for c, _ in DECLARED[table]])


def typed_snapshot(raw: dict[str, DataFrame], keyed: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Align and type every schedule table of a raw snapshot.

    Tables named in ``keyed`` are reduced to one row per primary key.
    """
    out = {}
    for t, df in raw.items():
        typed = type_table(align_columns(df, t)[0], t)
        out[t] = one_row_per_key(typed, t) if t in keyed else typed
    return out
