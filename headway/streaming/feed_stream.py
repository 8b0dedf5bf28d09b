"""Continuous ingest of landed realtime payloads with Structured Streaming.

Each micro-batch is decoded once and appended with the idempotent batch
appends, so a batch replayed after a restart adds nothing twice; the stream's
checkpoint records which files were processed. An undecodable payload becomes
a quarantine row and never stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from headway.plans.ingest import ingest_payloads

POLL_SCHEMA = T.StructType([
    T.StructField("poll_path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])


def landed_poll_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed payload tables (Parquet files of poll_path, received_at, payload)."""
    reader = spark.readStream.schema(POLL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_payload_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw payload files landed in a folder; landing time is the file's modification time."""
    from pyspark.sql import functions as F
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                           T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
    reader = spark.readStream.format("binaryFile").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder)
    return files.select(F.col("path").alias("poll_path"), F.col("modificationTime").alias("received_at"),
                        F.col("content").alias("payload"))


def start_payload_ingest(polls: DataFrame, history_path: str, quarantine_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest stream; ``trigger`` defaults to a 30-second processing-time trigger."""
    spark = polls.sparkSession

    def each(batch: DataFrame, _batch_id: int) -> None:
        ingest_payloads(spark, batch, history_path, quarantine_path)

    writer = polls.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()
