"""Where jobs keep what they publish: snapshots, the ping history, quarantine, stream state.

The store lives in a shared folder: the ``spark.headway.store.dir`` setting
when given, else a ``headway`` folder under the cluster's ``spark.checkpoint.dir``.
Only a local session may fall back to its warehouse folder. Each dataset gets its own subfolder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from headway.sources.files import content_version, file_version, finished_tables
from headway.sources.tables import table_path

STORE_CONF = "spark.headway.store.dir"
#: Tables from which stops are placed and lateness is computed.
PLACING_TABLES = ("trips", "shapes", "stops", "stop_times")
#: Raise this when stored results of earlier versions of the library must not be read any more.
RESULTS_VERSION = 2


def store_root(spark: SparkSession) -> str:
    places = [(STORE_CONF, ""), ("spark.checkpoint.dir", "headway")]
    if spark.sparkContext.master.startswith("local["):
        places.append(("spark.sql.warehouse.dir", "headway"))
    for key, suffix in places:
        value = spark.conf.get(key, None)
        if value:
            return os.path.join(value.replace("file:", "", 1) if value.startswith("file:/") else value, suffix) \
                if suffix else value
    raise RuntimeError(f"set {STORE_CONF} or spark.checkpoint.dir to a shared folder")


def dataset_store(spark: SparkSession, root: str) -> str:
    """Store folder of one dataset folder (named after it, plus a short hash of its path)."""
    path = root if "://" in root else os.path.abspath(root)
    tag = hashlib.sha1(path.encode()).hexdigest()[:8]
    return os.path.join(store_root(spark), f"{os.path.basename(os.path.normpath(root))}-{tag}")


def stream_store(spark: SparkSession, root: str, table: str, job: str, uses_schedule: bool = False) -> str:
    """Folder of a stream's output and progress over one stored table.

    A stream that places pings on the schedule starts afresh when the schedule has changed.

    A table kept as one file gets a new folder when the file is replaced, so that old results are never
    returned for it. A table kept as a folder grows by new files, and its streams resume.
    """
    version = file_version(spark, table_path(root, table))
    base = schedule_store(spark, root) if uses_schedule else dataset_store(spark, root)
    return os.path.join(base, job if version is None else f"{job}-{version}")


def schedule_store(spark: SparkSession, root: str) -> str:
    """Folder for what is derived from the dataset's schedule as it is now; a changed schedule gets another one."""
    version = content_version(spark, *(table_path(root, table) for table in PLACING_TABLES))
    return os.path.join(dataset_store(spark, root), f"schedule-{version}-{RESULTS_VERSION}")


def stored_once(spark: SparkSession, folder: str, build) -> DataFrame:
    """The table stored below ``folder``; if there is none, the rows that ``build`` returns are stored first.

    Jobs that start together may each store the same rows; all later ones read the same of these tables.
    """
    tables = finished_tables(spark, folder)
    return spark.read.parquet(tables[0]) if tables else written(build(), folder)


def written(rows: DataFrame, folder: str, partition_col: str | None = None) -> DataFrame:
    """Write the rows to a new table below ``folder`` and return a reader of it; earlier tables there stay."""
    path = os.path.join(folder, uuid.uuid4().hex)
    writer = rows.write.partitionBy(partition_col) if partition_col else rows.write
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def entries(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows of the tables that ``written`` made below ``folder``, such as a log to which several jobs add at once."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)
