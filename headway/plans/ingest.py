"""Batch ingest of landed realtime payloads into the ping history and the quarantine.

Appends are idempotent: rows whose key is already stored (ping_id for pings,
poll_path and entity_index for rejects) are not written again, so re-running a
batch, or replaying it after a failed write, adds nothing twice. The history is
partitioned by the UTC received date, and the key check reads only the
partitions the batch touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.history import utc_date
from headway.plans.store import dataset_store
from headway.sources.feed import decode_feed_polls, ping_rows, reject_rows
from headway.sources.files import path_exists
from headway.sources.tables import Dataset


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
               partition_col: str | None = None) -> None:
    """Append the rows whose key is not stored at ``path`` yet."""
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)  # an empty batch leaves a folder without files
        if partition_col:
            dates = [r[0] for r in rows.select(partition_col).distinct().collect()]
            stored = stored.where(F.col(partition_col).isin(dates))
        rows = rows.join(stored.select(*key).distinct(), key, "left_anti")
    writer = rows.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def append_pings(spark: SparkSession, pings: DataFrame, history_path: str) -> None:
    """Append ping rows to the history, partitioned by received_date."""
    append_new(spark, pings.withColumn("received_date", utc_date("received_at")), history_path,
               ["ping_id"], "received_date")


def append_rejects(spark: SparkSession, rejects: DataFrame, quarantine_path: str) -> None:
    """Append reject rows to the quarantine (key: poll_path, entity_index)."""
    keyed = rejects.withColumn("_entity", F.coalesce(F.col("entity_index"), F.lit(-1)))
    if path_exists(spark, quarantine_path):
        stored = spark.read.schema(rejects.schema).parquet(quarantine_path).select(
            "poll_path", F.coalesce(F.col("entity_index"), F.lit(-1)).alias("_entity")).distinct()
        keyed = keyed.join(stored, ["poll_path", "_entity"], "left_anti")
    keyed.drop("_entity").write.mode("append").parquet(quarantine_path)


def ingest_payloads(spark: SparkSession, polls: DataFrame, history_path: str, quarantine_path: str) -> None:
    """Decode one batch of landed payloads once and append its pings and rejects."""
    decoded = decode_feed_polls(polls).persist()
    try:
        append_pings(spark, ping_rows(decoded), history_path)
        append_rejects(spark, reject_rows(decoded), quarantine_path)
    finally:
        decoded.unpersist()


def feed_payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Decode the dataset's landed payloads, append them to its ping history, return the ping rows."""
    base = dataset_store(spark, root)
    polls = Dataset(spark, root).feed_polls
    ingest_payloads(spark, polls, os.path.join(base, "ping_history"), os.path.join(base, "feed_quarantine"))
    return ping_rows(decode_feed_polls(polls))


def feed_reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Payloads and vehicle entities the ingest refuses, with a reason."""
    return reject_rows(decode_feed_polls(Dataset(spark, root).feed_polls))
