"""Column expressions for GTFS times, service dates and time zones.

All helpers work on raw epoch microseconds, so their results do not depend on
the session time zone. Zones are IANA names such as ``America/Los_Angeles``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# GTFS service-day time: hours of any width, minutes and seconds below 60.
GTFS_TIME_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"
# GTFS calendar date: exactly eight digits, YYYYMMDD.
GTFS_DATE_PATTERN = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gtfs_time_seconds(c: Column | str) -> Column:
    """Seconds after local midnight of the service day for ``H:MM:SS`` or ``HH:MM:SS``.

    Values past 24:00:00 are kept. Surrounding blanks are ignored; anything else is null.
    """
    t = F.trim(_col(c))
    ok = t.rlike(GTFS_TIME_PATTERN)
    h = F.regexp_extract(t, GTFS_TIME_PATTERN, 1).try_cast("bigint")
    m = F.regexp_extract(t, GTFS_TIME_PATTERN, 2).cast("bigint")
    s = F.regexp_extract(t, GTFS_TIME_PATTERN, 3).cast("bigint")
    return F.when(ok, h * 3600 + m * 60 + s)


def seconds_to_interval(c: Column | str) -> Column:
    """Turn whole seconds into a day-time interval (HOUR TO SECOND)."""
    return F.make_dt_interval(secs=_col(c).cast("decimal(18,6)")).cast("interval hour to second")


def interval_seconds(c: Column | str) -> Column:
    """Whole seconds of a day-time interval, as bigint."""
    return _col(c).cast("interval second").cast("bigint")


def gtfs_date(c: Column | str) -> Column:
    """Parse ``YYYYMMDD``; null when empty, not eight digits, or not a real date."""
    t = F.trim(_col(c))
    return F.when(t.rlike(GTFS_DATE_PATTERN), F.try_to_date(t, "yyyyMMdd"))


def feed_date(c: Column | str) -> Column:
    """Parse the realtime ``start_date`` text: null if empty, not 8 characters, or invalid."""
    t = _col(c)
    return F.when((F.length(t) == 8) & t.rlike(GTFS_DATE_PATTERN), F.try_to_date(t, "yyyyMMdd"))


def wall_micros(ts: Column | str, tz: str) -> Column:
    """Local wall-clock time of an instant, as microseconds of a naive UTC clock."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant on the local clock of ``tz``."""
    days = F.floor(wall_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour_of_day(ts: Column | str, tz: str) -> Column:
    """Local clock hour 0..23 of an instant."""
    return F.floor(F.pmod(wall_micros(ts, tz), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def local_hour_start(ts: Column | str, tz: str) -> Column:
    """Instant at which the local clock hour holding ``ts`` began.

    A repeated hour (end of daylight time) yields two distinct instants.
    """
    into_hour = F.pmod(wall_micros(ts, tz), F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(F.unix_micros(_col(ts)) - into_hour)


def local_hour_wall(ts: Column | str, tz: str) -> Column:
    """Local wall time (timestamp_ntz) at which the local hour holding ``ts`` began."""
    w = wall_micros(ts, tz)
    day = F.date_from_unix_date(F.floor(w / F.lit(MICROS_PER_DAY)).cast("int"))
    hour = F.floor(F.pmod(w, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0))


def wall_micros_to_instant(wall: Column, tz: str) -> Column:
    """Instant of a local wall time given as naive microseconds.

    In a repeated hour the later instant (standard time) is taken; a wall time in
    the spring gap moves forward by the gap.
    """
    first = F.to_utc_timestamp(F.timestamp_micros(wall), tz)
    later = first + F.expr("INTERVAL 1 HOUR")
    same_wall = F.unix_micros(F.from_utc_timestamp(later, tz)) == wall
    return F.when(same_wall, later).otherwise(first)


def service_date(start_date: Column | str, received_at: Column | str, tz: str) -> Column:
    """The feed's start date when given, else the local date of receipt."""
    return F.coalesce(_col(start_date), local_date(received_at, tz))


def service_day_wall_micros(service_dt: Column | str, offset_micros: Column) -> Column:
    """Naive wall-clock microseconds of local midnight of ``service_dt`` plus an offset."""
    return F.unix_date(_col(service_dt)).cast("bigint") * F.lit(MICROS_PER_DAY) + offset_micros


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
