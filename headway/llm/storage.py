"""Intermediate tables in the folder that all executors share.

A step that several later steps read is written once as Parquet, so a lost
executor costs a re-read and never a recomputation of the whole lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_made: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`; in local mode, where it may be unset, a new temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="headway-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new shared table and return a reader of it."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    _made.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def forget(spark: SparkSession) -> None:
    """Delete the tables that `stored` wrote in this process; call it once their results are saved."""
    jvm = spark.sparkContext._jvm
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
