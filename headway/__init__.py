"""headway: transit schedule-adherence analytics on Apache Spark.

The package loads GTFS schedule snapshots, decodes GTFS-Realtime vehicle
positions, places stops and vehicles along their route shapes (linear
referencing) and reports how late each vehicle runs against its timetable.
Every operator is a function from DataFrames to a DataFrame, so that Spark
plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
