"""The whole refresh: publish the schedule, append landed payloads to the history, report lateness per route."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import lateness as L
from headway.operators.reports import lateness_by_route_and_origin
from headway.plans.ingest import ingest_payloads
from headway.plans.inputs import LatenessInputs
from headway.plans.snapshot import SnapshotRejected, load_snapshot, read_snapshot
from headway.plans.store import stream_store
from headway.sources.tables import Dataset

REPORT_SCHEMA = ("route_id string, pings bigint, payload_pings bigint, mean_lateness_sec decimal(18,1), "
                 "median_lateness_sec decimal(18,1), p95_lateness_sec decimal(18,1), min_lateness_sec decimal(18,1), "
                 "max_lateness_sec decimal(18,1)")


def stored_pings(spark: SparkSession, root: str, ingested: str) -> DataFrame:
    """The landed history, each ping id once, with the ping rows decoded from payloads (``from_payload``)."""
    columns = ["ping_id", "received_at", "vehicle_id", "trip_id", "start_date", "vehicle_lon", "vehicle_lat"]
    landed = L.stored_pings_once(Dataset(spark, root).pings, columns).withColumn("from_payload", F.lit(False))
    schema = landed.select(*columns).schema
    decoded = spark.read.schema(schema).parquet(ingested).select(*columns).withColumn("from_payload", F.lit(True))
    return landed.unionByName(decoded)


def adherence_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Route lateness from the published schedule and the stored history, after bringing both up to date.

    A schedule that breaks a rule is logged as failed; the report then uses the snapshot published before, and has no
    rows when there is none. Payloads are appended either way, and none twice.
    """
    ds = Dataset(spark, root)
    store = stream_store(spark, root, "feed_polls", "adherence")
    try:
        load_snapshot(spark, ds.raw_schedule(), store, "adherence-refresh", dt.date.today(), source_url=root)
    except SnapshotRejected:
        pass  # the load log says why
    ingested = os.path.join(store, "ping_history")
    ingest_payloads(spark, ds.feed_polls, ingested, os.path.join(store, "feed_quarantine"))
    snapshot = read_snapshot(spark, store)
    if snapshot is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    inputs = LatenessInputs(spark, root, snapshot=snapshot)
    located = L.located_pings(stored_pings(spark, root, ingested), inputs.trips, inputs.shapes, inputs.tz,
                              ("from_payload",), index=inputs.index, dedupe=False)
    lateness = L.ping_lateness(located, tz=inputs.tz, keep=("from_payload",), intervals=inputs.intervals())
    return lateness_by_route_and_origin(lateness, "from_payload")
