"""GTFS-Realtime vehicle-position payloads: decode landed feed messages into ping rows.

Only the message fields the ping history stores are declared, in a descriptor
built at run time from the public GTFS-Realtime field numbers (proto2, so field
presence is kept). Payloads are decoded in Arrow batches inside the tasks that
read them; nothing passes through the Spark driver.

Every vehicle entity is accounted for exactly once: it becomes a ping row, or a
reject row with a reason ('no_position' or 'no_vehicle'). A payload that does
not decode as a feed message is one reject row ('undecodable').
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.timecols import feed_date

# Field numbers of the GTFS-Realtime messages used here (public specification).
_FIELDS = {
    "FeedMessage": [("header", 1, "FeedHeader", "required"), ("entity", 2, "FeedEntity", "repeated")],
    "FeedHeader": [("gtfs_realtime_version", 1, "string", "required"), ("timestamp", 3, "uint64", "optional")],
    "FeedEntity": [("id", 1, "string", "optional"), ("vehicle", 4, "VehiclePosition", "optional")],
    "VehiclePosition": [("trip", 1, "TripDescriptor", "optional"), ("position", 2, "Position", "optional"),
                        ("current_stop_sequence", 3, "uint32", "optional"),
                        ("current_status", 4, "VehicleStopStatus", "optional"),
                        ("timestamp", 5, "uint64", "optional"), ("stop_id", 7, "string", "optional"),
                        ("vehicle", 8, "VehicleDescriptor", "optional")],
    "TripDescriptor": [("trip_id", 1, "string", "optional"), ("start_date", 3, "string", "optional"),
                       ("route_id", 5, "string", "optional"), ("direction_id", 6, "uint32", "optional")],
    "VehicleDescriptor": [("id", 1, "string", "optional")],
    "Position": [("latitude", 1, "float", "optional"), ("longitude", 2, "float", "optional"),
                 ("bearing", 3, "float", "optional"), ("speed", 5, "float", "optional")],
}
# Vehicle stop status names by enum number.
STOP_STATUS = {0: "INCOMING_AT", 1: "STOPPED_AT", 2: "IN_TRANSIT_TO"}

_FEED_CLASS = None


def feed_message_class():
    """The FeedMessage class, built once per Python process from the declared fields."""
    global _FEED_CLASS
    if _FEED_CLASS is not None:
        return _FEED_CLASS
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FileDescriptorProto(name="headway_feed.proto", package="headway.rt", syntax="proto2")
    enum = fd.enum_type.add(name="VehicleStopStatus")
    for num, name in STOP_STATUS.items():
        enum.value.add(name=name, number=num)
    scalar = {"string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
              "uint64": descriptor_pb2.FieldDescriptorProto.TYPE_UINT64,
              "uint32": descriptor_pb2.FieldDescriptorProto.TYPE_UINT32,
              "float": descriptor_pb2.FieldDescriptorProto.TYPE_FLOAT}
    labels = {"optional": descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL,
              "required": descriptor_pb2.FieldDescriptorProto.LABEL_REQUIRED,
              "repeated": descriptor_pb2.FieldDescriptorProto.LABEL_REPEATED}
    for msg, fields in _FIELDS.items():
        m = fd.message_type.add(name=msg)
        for name, num, typ, label in fields:
            f = m.field.add(name=name, number=num, label=labels[label])
            if typ in scalar:
                f.type = scalar[typ]
            elif typ == "VehicleStopStatus":
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_ENUM
                f.type_name = ".headway.rt.VehicleStopStatus"
            else:
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE
                f.type_name = f".headway.rt.{typ}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    _FEED_CLASS = message_factory.GetMessageClass(pool.FindMessageTypeByName("headway.rt.FeedMessage"))
    return _FEED_CLASS


DECODED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("poll_path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("entity_index", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("feed_ts", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("direction_id", T.LongType()),
    T.StructField("start_date_text", T.StringType()),
    T.StructField("vehicle_lat", T.DoubleType()),
    T.StructField("vehicle_lon", T.DoubleType()),
    T.StructField("bearing", T.FloatType()),
    T.StructField("speed", T.FloatType()),
    T.StructField("current_status", T.StringType()),
    T.StructField("current_stop_seq", T.LongType()),
    T.StructField("stop_id", T.StringType()),
])


#: Largest values that the ping columns hold. Messages can carry larger ones, which become null.
LAST_SECOND = 253_402_300_799    # end of the year 9999
SMALLINT_MAX, INT_MAX = (1 << 15) - 1, (1 << 31) - 1


def _field(message, name: str, largest: int | None = None):
    """A field's value, or None where it is absent or above ``largest``; text that is not UTF-8 keeps its readable part."""
    if message is None or not message.HasField(name):
        return None
    value = getattr(message, name)
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    return value if largest is None or value <= largest else None


def decode_payload(poll_path: str, received_at, payload: bytes) -> list[dict]:
    """Ping and reject rows of one landed payload (see the module description)."""
    cls = feed_message_class()
    msg = cls()
    try:
        msg.ParseFromString(bytes(payload))
    except Exception:
        return [{"kind": "reject", "poll_path": poll_path, "received_at": received_at, "entity_index": None,
                 "reason": "undecodable"}]
    feed_ts = _field(msg.header, "timestamp", LAST_SECOND)
    out = []
    for i, ent in enumerate(msg.entity):
        if not ent.HasField("vehicle"):
            continue
        v = ent.vehicle
        base = {"poll_path": poll_path, "received_at": received_at, "entity_index": i}
        if not (v.HasField("position") and v.position.HasField("latitude") and v.position.HasField("longitude")):
            out.append({**base, "kind": "reject", "reason": "no_position"})
            continue
        if not v.HasField("vehicle"):
            out.append({**base, "kind": "reject", "reason": "no_vehicle"})
            continue
        trip = v.trip if v.HasField("trip") else None
        pos = v.position
        out.append({
            **base, "kind": "ping", "feed_ts": feed_ts,
            "vehicle_id": _field(v.vehicle, "id") or "",
            "trip_id": _field(trip, "trip_id"), "route_id": _field(trip, "route_id"),
            "direction_id": _field(trip, "direction_id", SMALLINT_MAX),
            "start_date_text": _field(trip, "start_date"),
            "vehicle_lat": pos.latitude, "vehicle_lon": pos.longitude,
            "bearing": _field(pos, "bearing"), "speed": _field(pos, "speed"),
            "current_status": STOP_STATUS.get(_field(v, "current_status")),
            "current_stop_seq": _field(v, "current_stop_sequence", INT_MAX), "stop_id": _field(v, "stop_id"),
        })
    return out


_ARROW_TYPES = {"string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC"), "int": pa.int32(),
                "bigint": pa.int64(), "double": pa.float64(), "float": pa.float32()}


def _arrow_schema() -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in DECODED_SCHEMA.fields])


#: Payloads in a partition that is decoded, about; a batch of them goes to Python whole, and large feeds take hundreds of kilobytes each.
PAYLOADS_PER_PARTITION = 100
#: Decoded rows after which a task passes them on, however many payloads are still to come.
ROWS_AT_ONCE = 5_000


def _decode_batches(batches):
    schema = _arrow_schema()
    for batch in batches:
        rows = []
        for poll in zip(*(batch.column(name) for name in ("poll_path", "received_at", "payload"))):
            rows.extend(decode_payload(*(value.as_py() for value in poll)))
            if len(rows) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def decode_feed_polls(polls: DataFrame) -> DataFrame:
    """Decode landed payloads (poll_path, received_at, payload) into ping and reject rows.

    ``kind`` is 'ping' or 'reject'; reject rows carry entity_index and reason. Payloads of a stored table are dealt out first: a
    file is often read by a single task, which would decode all of it.
    """
    polls = polls.select("poll_path", "received_at", "payload")
    if not polls.isStreaming:
        polls = polls.repartition(polls.count() // PAYLOADS_PER_PARTITION + 1, "poll_path")
    return polls.mapInArrow(_decode_batches, DECODED_SCHEMA)


def ping_rows(decoded: DataFrame) -> DataFrame:
    """Ping history rows of decoded payloads, with replay-stable ping ids.

    ping_id is the hash of the payload's path, exclusive-ored with the entity's
    index: distinct within a payload, and distinct across payloads that share a
    landing time. received_at is the landing time and feed_timestamp the header
    time in whole seconds.
    """
    p = decoded.where(F.col("kind") == "ping")
    return p.select(
        F.xxhash64("poll_path").bitwiseXOR(F.col("entity_index").cast("bigint")).alias("ping_id"),
        "received_at",
        F.timestamp_seconds("feed_ts").alias("feed_timestamp"),
        "vehicle_id", "trip_id", "route_id",
        F.col("direction_id").cast("smallint").alias("direction_id"),
        feed_date("start_date_text").alias("start_date"),
        "vehicle_lat", "vehicle_lon", "bearing", "speed", "current_status",
        F.col("current_stop_seq").cast("int").alias("current_stop_seq"),
        "stop_id",
        F.struct(F.col("vehicle_lon").alias("lon"), F.col("vehicle_lat").alias("lat")).alias("geom"))


def reject_rows(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: poll_path, received_at, entity_index (null for a whole payload), reason."""
    return decoded.where(F.col("kind") == "reject").select("poll_path", "received_at", "entity_index", "reason")
