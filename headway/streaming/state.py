"""Keyed state tables maintained by micro-batches.

A state table is stored as one folder per micro-batch (``batch=<id>``). Batch
``n`` reads the newest version below ``n``, merges its own rows, and writes
version ``n``; a batch replayed after a restart rewrites the same version, so
the result does not depend on failures. Only the newest two versions are read
or kept useful; older ones may be removed by retention.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


#: Stream state in RocksDB: on the executors' disks instead of their heaps, with only the changes saved per batch.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk. One resumed from a checkpoint stays with what it began with."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_version(spark: SparkSession, folder: str, below: int) -> str | None:
    """Path of the newest committed version with batch id < ``below``, or None."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return None
    best = None
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                st.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if n < below and (best is None or n > best):
                best = n
    return os.path.join(folder, f"batch={best}") if best is not None else None


def merge_state(spark: SparkSession, folder: str, batch_id: int, new_rows: DataFrame, merge) -> DataFrame:
    """Write version ``batch_id`` = merge(previous version or nothing, new rows); return it."""
    prev = latest_version(spark, folder, batch_id)
    combined = new_rows if prev is None else spark.read.schema(new_rows.schema).parquet(prev).unionByName(new_rows)
    out = os.path.join(folder, f"batch={batch_id}")
    merge(combined).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def remember(rows: DataFrame, folder: str, batch_id: int, date: str) -> DataFrame:
    """Add the batch's rows to ``folder`` by their column ``date``; return all rows stored there for the dates of this batch.

    The column ``batch`` tells which batch a row came with. Rows of later batches are left out, and a batch replayed after a
    restart adds its rows again, so readers must not count them twice.
    """
    spark = rows.sparkSession
    rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(date, "batch").parquet(folder)
    fs, hpath = _fs(spark, folder)
    added = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, f"{date}=*/batch={batch_id}"))
    schema = T.StructType([*rows.schema.fields, T.StructField("batch", T.LongType())])
    if not added:
        return spark.createDataFrame([], schema)
    dates = [st.getPath().getParent().toString() for st in added]
    stored = spark.read.schema(schema).option("basePath", fs.makeQualified(hpath).toString()).parquet(*dates)
    return stored.where(F.col("batch") <= batch_id)


def publish(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a report's new version beside the last, which its readers may still be reading."""
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def read_current(spark: SparkSession, folder: str) -> DataFrame | None:
    path = latest_version(spark, folder, 1 << 62)
    return spark.read.parquet(path) if path else None


def run_available(stream: DataFrame, each_batch, checkpoint: str) -> None:
    """Process everything available now through ``each_batch(df, batch_id)``, then stop."""
    with state_on_disk(stream.sparkSession):
        q: StreamingQuery = (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True).start())
    q.awaitTermination()
