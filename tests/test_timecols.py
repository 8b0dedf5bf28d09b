"""Local-clock conversions around daylight-saving changes, independent of the session zone."""

import datetime as dt

from pyspark.sql import functions as F

from headway.functions.timecols import (gtfs_time_seconds, local_date, local_hour_start, service_day_wall_micros,
                                        wall_micros_to_instant)

TZ = "America/Los_Angeles"


def _instant(spark, day, secs):
    df = spark.createDataFrame([(day, secs)], "d date, s bigint")
    return df.select(wall_micros_to_instant(service_day_wall_micros("d", F.col("s") * 1_000_000), TZ).alias("u")) \
        .first().u


def test_wall_time_to_instant(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # repeated hour: the later (standard time) instant
    assert _instant(spark, dt.date(2026, 11, 1), 5400) == dt.datetime(2026, 11, 1, 9, 30)
    # spring gap moves forward
    assert _instant(spark, dt.date(2026, 3, 8), 9000) == dt.datetime(2026, 3, 8, 10, 30)
    # past midnight on the service day
    assert _instant(spark, dt.date(2026, 6, 24), 25 * 3600) == dt.datetime(2026, 6, 25, 8, 0)


def test_gtfs_times_and_hours(spark):
    df = spark.createDataFrame([("5:03:00",), ("25:30:00",), (" 07:05:00 ",), ("7:5:00",), (None,)], "t string")
    assert [r.s for r in df.select(gtfs_time_seconds("t").alias("s")).collect()] == [18180, 91800, 25500, None, None]
    ts = spark.createDataFrame([(dt.datetime(2026, 11, 1, 8, 30),), (dt.datetime(2026, 11, 1, 9, 30),)], "t timestamp")
    rows = ts.select(local_hour_start("t", TZ).alias("h"), local_date("t", TZ).alias("d")).collect()
    assert [r.h for r in rows] == [dt.datetime(2026, 11, 1, 8, 0), dt.datetime(2026, 11, 1, 9, 0)]
    assert {r.d for r in rows} == {dt.date(2026, 11, 1)}
