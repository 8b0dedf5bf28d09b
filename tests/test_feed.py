"""Payload decoding: every vehicle entity becomes a ping or a reject, exactly once."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from headway.plans.ingest import ingest_payloads
from headway.sources.feed import decode_feed_polls, feed_message_class, ping_rows, reject_rows
from headway.streaming.feed_stream import landed_poll_table_stream, start_payload_ingest

T0 = dt.datetime(2026, 11, 6, 20, 0, 0, tzinfo=dt.timezone.utc)


def _payload(entities, header_ts=1793995200):
    # Made-up feed messages built for the test, not recorded traffic.
    msg = feed_message_class()()
    msg.header.gtfs_realtime_version = "2.0"
    if header_ts is not None:
        msg.header.timestamp = header_ts
    for e in entities:
        ent = msg.entity.add()
        ent.id = e.get("id", "e")
        if "vehicle" not in e:
            continue
        v = ent.vehicle
        spec = e["vehicle"]
        if "trip" in spec:
            for k, val in spec["trip"].items():
                setattr(v.trip, k, val)
        if "pos" in spec:
            v.position.latitude, v.position.longitude = spec["pos"]
        if "vid" in spec:
            v.vehicle.SetInParent()
            if spec["vid"] is not None:
                v.vehicle.id = spec["vid"]
        if "status" in spec:
            v.current_status = spec["status"]
        if "stop_sequence" in spec:
            v.current_stop_sequence = spec["stop_sequence"]
    return msg.SerializeToString()


def _polls(spark):
    rows = [
        ("a.pb", T0, _payload([
            {"vehicle": {"trip": {"trip_id": "t1", "route_id": "r1", "direction_id": 0, "start_date": "20261106"},
                         "pos": (47.5, -122.25), "vid": "v1", "status": 1}},
            {"id": "alert-only"},
            {"vehicle": {"trip": {"trip_id": "t2", "start_date": "20261340"}, "pos": (47.6, -122.3), "vid": None}},
            {"vehicle": {"trip": {"trip_id": "t3"}, "vid": "v3"}},
            {"vehicle": {"pos": (47.7, -122.4)}},
        ])),
        ("empty.pb", T0 + dt.timedelta(seconds=30), _payload([], header_ts=None)),
        ("junk.pb", T0 + dt.timedelta(seconds=60), b"<html>503</html>"),
        ("a-again.pb", T0 + dt.timedelta(seconds=61), None),
    ]
    rows[3] = ("a-again.pb", rows[3][1], rows[0][2])
    return spark.createDataFrame(rows, "poll_path string, received_at timestamp, payload binary")


def test_pings_and_rejects_account_for_every_vehicle_entity(spark):
    decoded = decode_feed_polls(_polls(spark))
    pings = sorted(ping_rows(decoded).collect(), key=lambda r: r.ping_id)
    rejects = sorted((r.poll_path, r.entity_index, r.reason) for r in reject_rows(decoded).collect())
    assert rejects == sorted([("a.pb", 3, "no_position"), ("a.pb", 4, "no_vehicle"),
                              ("a-again.pb", 3, "no_position"), ("a-again.pb", 4, "no_vehicle"),
                              ("junk.pb", None, "undecodable")])
    assert len(pings) == 4  # two good entities, landed twice
    assert len({p.ping_id for p in pings}) == 4
    first = [p for p in pings if p.trip_id == "t1" and p.received_at.replace(tzinfo=None) == T0.replace(tzinfo=None)][0]
    assert first.vehicle_id == "v1" and first.route_id == "r1" and first.direction_id == 0
    assert first.start_date == dt.date(2026, 11, 6)
    assert first.current_status == "STOPPED_AT"
    assert abs(first.vehicle_lat - 47.5) < 1e-6 and first.geom.lon == first.vehicle_lon
    second = [p for p in pings if p.trip_id == "t2" and p.received_at == first.received_at][0]
    assert second.vehicle_id == "" and second.start_date is None and second.route_id is None
    assert first.ping_id ^ second.ping_id == 2  # entities 0 and 2 of one payload


def test_decoding_is_stable_across_runs(spark):
    a = sorted(tuple(r) for r in ping_rows(decode_feed_polls(_polls(spark))).collect())
    b = sorted(tuple(r) for r in ping_rows(decode_feed_polls(_polls(spark))).collect())
    assert a == b


def test_payloads_landed_at_one_time_are_all_kept_and_a_second_run_adds_nothing(spark, tmp_path):
    polls = _polls(spark).withColumn("received_at", F.lit(T0))
    history, refused = str(tmp_path / "history"), str(tmp_path / "refused")
    for batch in (polls.where("poll_path = 'empty.pb'"), polls.where("poll_path = 'a.pb'"), polls, polls):
        ingest_payloads(spark, batch, history, refused)
    stored = spark.read.parquet(history)
    assert stored.count() == stored.select("ping_id").distinct().count() == 4
    assert {r.ping_id for r in stored.collect()} == {r.ping_id for r in ping_rows(decode_feed_polls(polls)).collect()}
    assert spark.read.parquet(refused).count() == 5


def _out_of_range(spark):
    # Made-up payloads: every number is valid in the message but too large for its column, and one id is not UTF-8.
    big = {"vehicle": {"trip": {"trip_id": "t1", "direction_id": 70_000}, "pos": (47.5, -122.25), "vid": "QQ", "stop_sequence": 3_000_000_000}}
    payloads = [_payload([big, {"vehicle": {"pos": (float("nan"), 1e30), "vid": "v2"}}], header_ts=ts) for ts in (1793995200, 1793995200_000_000, 2 ** 63)]
    rows = [(f"{i}.pb", T0, bytes(p.replace(b"QQ", b"\xffQ"))) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "poll_path string, received_at timestamp, payload binary")


def test_values_too_large_for_their_column_become_null(spark):
    decoded = decode_feed_polls(_out_of_range(spark))
    pings = ping_rows(decoded).collect()
    assert len(pings) == 6 and reject_rows(decoded).count() == 0
    assert sum(p.feed_timestamp is not None for p in pings) == 2
    first = [p for p in pings if p.trip_id == "t1"]
    assert len(first) == 3 and all((p.direction_id, p.current_stop_seq, p.vehicle_id) == (None, None, "\ufffdQ") for p in first)


def test_ingest_stream_goes_on_after_values_out_of_range(spark, tmp_path):
    landed, history = str(tmp_path / "landed"), str(tmp_path / "history")

    def ingest():
        start_payload_ingest(landed_poll_table_stream(spark, landed), history, str(tmp_path / "refused"), str(tmp_path / "progress"),
                             trigger={"availableNow": True}).awaitTermination()
        return spark.read.parquet(history).count()

    _out_of_range(spark).write.parquet(landed)
    assert ingest() == 6
    _polls(spark).write.mode("append").parquet(landed)
    assert ingest() == 10


def test_decoded_rows_are_passed_on_before_all_payloads_are_read():
    from headway.sources import feed
    cls = feed.feed_message_class()
    message = cls()
    message.header.gtfs_realtime_version = "2.0"
    for i in range(1000):  # vehicles made up for this test
        entity = message.entity.add(id=str(i))
        entity.vehicle.vehicle.id = f"bus {i}"
        entity.vehicle.position.latitude, entity.vehicle.position.longitude = 47.0, -122.0
    at = pa.array([0] * 20, pa.timestamp("us", tz="UTC"))
    polls = pa.RecordBatch.from_arrays([pa.array([f"poll {i}" for i in range(20)]), at, pa.array([message.SerializeToString()] * 20)],
                                       names=["poll_path", "received_at", "payload"])
    sizes = [b.num_rows for b in feed._decode_batches([polls])]
    assert sum(sizes) == 20_000 and max(sizes) < feed.ROWS_AT_ONCE + 1000


def test_payloads_of_one_file_are_decoded_by_many_tasks(spark):
    # Made-up feed messages: 450 polls that all lie in one partition.
    polls = spark.createDataFrame([(f"p{i}", T0, _payload([{"vehicle": {"pos": (47.5, -122.5), "vid": "v"}}])) for i in range(450)],
                                  "poll_path string, received_at timestamp, payload binary").coalesce(1)
    tasks = decode_feed_polls(polls).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 450
    assert len(tasks) == 5 and max(r["count"] for r in tasks) < 200
