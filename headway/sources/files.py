"""Looking at files through Spark's file systems, so that every storage Spark reads works."""

from __future__ import annotations

import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    system, found = _located(spark, path)
    return system.exists(found)


def claimed(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it is there already, so that of several jobs only one gets it."""
    system, place = _located(spark, path)
    try:
        return system.createNewFile(place)
    except Py4JJavaError:
        if system.exists(place):
            return False
        raise


def file_version(spark: SparkSession, path: str) -> str | None:
    """Length and change time of a file, or None for a folder, which may grow, and for a missing path."""
    system, found = _located(spark, path)
    if not system.exists(found):
        return None
    status = system.getFileStatus(found)
    return None if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def content_version(spark: SparkSession, *paths: str) -> str:
    """A short name for what lies at the paths now: it changes when any file there is added, replaced or removed."""
    found = []
    for path in paths:
        system, place = _located(spark, path)
        files = system.listFiles(place, True) if system.exists(place) else None
        while files and files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Tables directly below the folder whose writing was completed, in order of their names."""
    system, place = _located(spark, folder)
    statuses = system.listStatus(place) if system.exists(place) else []
    tables = [status.getPath().toString() for status in statuses if status.isDirectory()]
    return sorted(table for table in tables if path_exists(spark, f"{table}/_SUCCESS"))
