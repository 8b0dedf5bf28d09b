"""Joins of large tables whose size Spark underestimates."""

import os

from pyspark.sql import functions as F

from headway.operators.joins import broadcast_if_small, dealt_by, shuffled_if_large
from headway.sources.tables import Dataset


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_exploded_rows_are_not_broadcast_unless_few(spark, capsys):
    trips = spark.range(20_000).withColumnRenamed("id", "trip")
    stops = trips.select("trip", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("stop"))
    assert "BroadcastHashJoin" not in _plan(trips.join(shuffled_if_large(stops), "trip"), capsys)
    assert "BroadcastHashJoin" in _plan(trips.join(shuffled_if_large(stops.where("trip < 100")), "trip"), capsys)


def test_large_schedule_tables_are_not_broadcast(spark, tmp_folder, capsys):
    times = spark.range(150_000).select(F.format_string("T%d", F.col("id") % 9000).alias("trip_id"), F.lit("S").alias("stop_id"),
                                        F.col("id").cast("string").alias("stop_sequence"))
    times.write.parquet(os.path.join(tmp_folder, "stop_times.parquet"))
    pings = spark.range(9_000_000).select(F.format_string("T%d", "id").alias("trip_id"))
    stop_times = Dataset(spark, tmp_folder).schedule["stop_times"].select("trip_id", "stop_sequence")
    assert "SortMergeJoin" in _plan(pings.join(stop_times, "trip_id"), capsys)


def test_larger_tables_get_more_partitions_not_larger_ones(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 5000).alias("trip"))
    sizes = [r["count"] for r in dealt_by(rows, "trip", rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2_000_000 and len(sizes) == 11 and max(sizes) < 300_000


def test_lookups_of_many_rows_stay_out_of_the_driver(spark, capsys):
    trips = spark.range(600_000).select(F.format_string("T%d", "id").alias("trip_id"))
    pings = spark.range(9_000_000).select(F.format_string("T%d", "id").alias("trip_id"))
    assert "SortMergeJoin" in _plan(pings.join(broadcast_if_small(trips), "trip_id"), capsys)
    assert "BroadcastHashJoin" in _plan(pings.join(broadcast_if_small(trips.limit(1000)), "trip_id"), capsys)
