"""Decoding GTFS-Realtime polls (protobuf) into nested rows, flattened by Spark.

Spark has no protobuf reader without an extra jar, so each task decodes its
payloads with the protobuf runtime inside ``mapInArrow``: one output row per
poll file with the header, the entity count and nested arrays of trip updates
and vehicle positions.  Every later step (filtering entities, exploding stop
updates, joining the ledger) runs as ordinary Spark expressions.

The message classes are built from a descriptor of the public GTFS-Realtime
format (proto2, so unset fields read as their defaults: '' for strings, 0 for
numbers), once per Python worker.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run the decoder without needing feedwatch installed: its code
# travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field layout of the public GTFS-Realtime format used here, as
# message -> [(number, name, label, type, type name)].  Labels: 1 optional,
# 2 required, 3 repeated.  Types: 2 float, 3 int64, 4 uint64, 5 int32, 8 bool,
# 9 string, 11 message, 13 uint32, 14 enum, 1 double.
_MESSAGES = {
    "FeedMessage": [(1, "header", 2, 11, "FeedHeader"), (2, "entity", 3, 11, "FeedEntity")],
    "FeedHeader": [(1, "gtfs_realtime_version", 2, 9, None), (2, "incrementality", 1, 14, "Incrementality"),
                   (3, "timestamp", 1, 4, None)],
    "FeedEntity": [(1, "id", 2, 9, None), (2, "is_deleted", 1, 8, None),
                   (3, "trip_update", 1, 11, "TripUpdate"), (4, "vehicle", 1, 11, "VehiclePosition"),
                   (5, "alert", 1, 11, "Alert")],
    "TripUpdate": [(1, "trip", 2, 11, "TripDescriptor"), (2, "stop_time_update", 3, 11, "StopTimeUpdate"),
                   (3, "vehicle", 1, 11, "VehicleDescriptor"), (4, "timestamp", 1, 4, None),
                   (5, "delay", 1, 5, None)],
    "StopTimeUpdate": [(1, "stop_sequence", 1, 13, None), (2, "arrival", 1, 11, "StopTimeEvent"),
                       (3, "departure", 1, 11, "StopTimeEvent"), (4, "stop_id", 1, 9, None)],
    "StopTimeEvent": [(1, "delay", 1, 5, None), (2, "time", 1, 3, None), (3, "uncertainty", 1, 5, None)],
    "TripDescriptor": [(1, "trip_id", 1, 9, None), (2, "start_time", 1, 9, None),
                       (3, "start_date", 1, 9, None), (4, "schedule_relationship", 1, 5, None),
                       (5, "route_id", 1, 9, None), (6, "direction_id", 1, 13, None)],
    "VehicleDescriptor": [(1, "id", 1, 9, None), (2, "label", 1, 9, None), (3, "license_plate", 1, 9, None)],
    "VehiclePosition": [(1, "trip", 1, 11, "TripDescriptor"), (2, "position", 1, 11, "Position"),
                        (3, "current_stop_sequence", 1, 13, None), (5, "timestamp", 1, 4, None),
                        (7, "stop_id", 1, 9, None), (8, "vehicle", 1, 11, "VehicleDescriptor")],
    "Position": [(1, "latitude", 2, 2, None), (2, "longitude", 2, 2, None), (3, "bearing", 1, 2, None),
                 (4, "odometer", 1, 1, None), (5, "speed", 1, 2, None)],
    "Alert": [(1, "active_period", 3, 11, "TimeRange"), (5, "informed_entity", 3, 11, "EntitySelector"),
              (6, "cause", 1, 5, None), (7, "effect", 1, 5, None), (8, "url", 1, 11, "TranslatedString"),
              (10, "header_text", 1, 11, "TranslatedString"), (11, "description_text", 1, 11, "TranslatedString")],
    "TimeRange": [(1, "start", 1, 4, None), (2, "end", 1, 4, None)],
    "EntitySelector": [(1, "agency_id", 1, 9, None), (2, "route_id", 1, 9, None), (3, "route_type", 1, 5, None),
                       (4, "trip", 1, 11, "TripDescriptor"), (5, "stop_id", 1, 9, None)],
    "TranslatedString": [(1, "translation", 3, 11, "Translation")],
    "Translation": [(1, "text", 2, 9, None), (2, "language", 1, 9, None)],
}
# Enum values of the format.
_ENUMS = {
    "Incrementality": [("FULL_DATASET", 0), ("DIFFERENTIAL", 1)],
}
# Cause and effect of an alert that states none: unknown.
UNKNOWN_CAUSE, UNKNOWN_EFFECT = 1, 8
_PACKAGE = "feedwatch.gtfs_realtime"
# So many entities of a feed are turned into columns at a time.
ENTITIES_TOGETHER = 1000


# Built message classes are cached on a process-local module object, never in
# a global of this module: the decoder is pickled by value and must not carry
# a protobuf class with it.
_CACHE_MODULE = "_feedwatch_gtfs_realtime_classes"


def feed_message_class():
    """The FeedMessage class, built from the descriptor above once per process."""
    import types
    cache = sys.modules.get(_CACHE_MODULE)
    if cache is not None:
        return cache.FeedMessage
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    proto = descriptor_pb2.FileDescriptorProto(name="feedwatch_gtfs_realtime.proto",
                                               package=_PACKAGE, syntax="proto2")
    for enum_name, values in _ENUMS.items():
        e = proto.enum_type.add(name=enum_name)
        for value_name, number in values:
            e.value.add(name=value_name, number=number)
    for msg_name, fields in _MESSAGES.items():
        m = proto.message_type.add(name=msg_name)
        for number, name, label, ftype, type_name in fields:
            f = m.field.add(name=name, number=number, label=label, type=ftype)
            if type_name:
                f.type_name = f".{_PACKAGE}.{type_name}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.FeedMessage"))
    cache = types.ModuleType(_CACHE_MODULE)
    cache.FeedMessage = cls
    sys.modules[_CACHE_MODULE] = cache
    return cls


_TRIP_FIELDS = [("trip_id", pa.string()), ("route_id", pa.string()), ("start_time", pa.string()),
                ("start_date", pa.string()), ("schedule_relationship", pa.string())]
_STOP_UPDATE = pa.struct([("ordinal", pa.int32()), ("update_position", pa.int32()), ("stop_sequence", pa.int32()),
                          ("stop_id", pa.string()), ("arrival_delay_seconds", pa.int32()),
                          ("arrival_time_utc", pa.int64()), ("departure_delay_seconds", pa.int32()),
                          ("departure_time_utc", pa.int64())])
_TRIP_UPDATE = pa.struct([("entity_position", pa.int32()), ("entity_id", pa.string()), *_TRIP_FIELDS,
                          ("vehicle_id", pa.string()), ("stop_time_updates", pa.list_(_STOP_UPDATE))])
_VEHICLE = pa.struct([("entity_position", pa.int32()), ("entity_id", pa.string()), *_TRIP_FIELDS,
                      ("vehicle_id", pa.string()), ("latitude", pa.float64()),
                      ("longitude", pa.float64()), ("timestamp_utc", pa.int64())])
DECODED_FIELDS = [("decode_error", pa.string()), ("feed_timestamp", pa.int64()),
                  ("entity_count", pa.int32()), ("trip_updates", pa.list_(_TRIP_UPDATE)),
                  ("vehicles", pa.list_(_VEHICLE))]
DECODED_DDL = (
    "decode_error string, feed_timestamp bigint, entity_count int, "
    "trip_updates array<struct<entity_position:int, entity_id:string, trip_id:string, "
    "route_id:string, start_time:string, start_date:string, schedule_relationship:string, "
    "vehicle_id:string, stop_time_updates:array<struct<ordinal:int, update_position:int, "
    "stop_sequence:int, "
    "stop_id:string, arrival_delay_seconds:int, arrival_time_utc:bigint, "
    "departure_delay_seconds:int, departure_time_utc:bigint>>>>, "
    "vehicles array<struct<entity_position:int, entity_id:string, trip_id:string, "
    "route_id:string, start_time:string, start_date:string, schedule_relationship:string, "
    "vehicle_id:string, latitude:double, longitude:double, timestamp_utc:bigint>>")

_ALERT = pa.struct([("entity_position", pa.int32()), ("earlier_rows", pa.int64()), ("entity_id", pa.string()),
                    ("cause", pa.string()), ("effect", pa.string()), ("header_text", pa.string()),
                    ("description_text", pa.string()), ("url", pa.string()),
                    ("periods", pa.list_(pa.struct([("active_start_utc", pa.int64()),
                                                    ("active_end_utc", pa.int64())]))),
                    ("informed", pa.list_(pa.struct([("route_id", pa.string()), ("stop_id", pa.string()),
                                                     ("trip_id", pa.string()), ("names_trip", pa.bool_())])))])
ALERT_FIELDS = [("decode_error", pa.string()), ("row_count", pa.int64()), ("alerts", pa.list_(_ALERT))]
ALERT_DDL = (
    "decode_error string, row_count bigint, alerts array<struct<entity_position:int, earlier_rows:bigint, "
    "entity_id:string, cause:string, effect:string, header_text:string, description_text:string, url:string, "
    "periods:array<struct<active_start_utc:bigint, active_end_utc:bigint>>, "
    "informed:array<struct<route_id:string, stop_id:string, trip_id:string, names_trip:boolean>>>>")


def _structs(kind: pa.StructType, columns: list) -> pa.StructArray:
    """Structs of type ``kind`` from a list of values for each of its fields."""
    return pa.StructArray.from_arrays([pa.array(values, field.type) for values, field in zip(columns, kind)],
                                      fields=list(kind))


def _lists(values: pa.Array, sizes: list[int]) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(accumulate(sizes, initial=0), pa.int32()), values)


def _trips(trips: list) -> list[list]:
    """Values of the trip fields, field by field."""
    return [[t.trip_id for t in trips], [t.route_id for t in trips], [t.start_time for t in trips],
            [t.start_date for t in trips], [str(int(t.schedule_relationship)) for t in trips]]


def _events(stops: list, name: str) -> list[list]:
    """Delays and times of each stop's arrival or departure, None where it has none."""
    events = [getattr(s, name) if s.HasField(name) else None for s in stops]
    return [[None if e is None else e.delay for e in events], [None if e is None else e.time for e in events]]


def decode_feed(data: bytes, feed_values=None, fields: list | None = None) -> dict[str, pa.Array]:
    """Decode one FeedMessage payload into an array of one row per field; errors are returned, not raised.

    ``feed_values`` turns the message into the values ``fields``: by default those of trips and vehicles.

    Text that is not UTF-8 and numbers beyond their column's type are errors of
    the payload too.
    """
    from google.protobuf.message import DecodeError

    try:
        feed = feed_message_class()()
        feed.ParseFromString(data)
        decoded = (feed_values or _trip_feed_values)(feed)
        return {name: value if isinstance(value := decoded[name], pa.Array) else pa.array([value], kind)
                for name, kind in fields or DECODED_FIELDS}
    except (DecodeError, ValueError, RuntimeError, OverflowError, pa.ArrowException) as exc:
        return {"decode_error": pa.array([f"not a GTFS-Realtime FeedMessage: {exc}"])}


def _trip_feed_values(feed) -> dict:
    """Trip updates and vehicles of a feed.

    They are turned into columns some entities at a time, because the Python objects
    of a feed's stop-time updates take many times the room of its columns.
    """
    parts, ordinal = [], 1
    for first in range(0, max(len(feed.entity), 1), ENTITIES_TOGETHER):
        trips, vehicles, stops = _entity_values(feed.entity[first:first + ENTITIES_TOGETHER], first + 1, ordinal)
        parts.append((trips, vehicles))
        ordinal += stops
    trips, vehicles = (pa.concat_arrays(column) for column in zip(*parts))
    return {"decode_error": None, "feed_timestamp": feed.header.timestamp, "entity_count": len(feed.entity),
            "trip_updates": _lists(trips, [len(trips)]), "vehicles": _lists(vehicles, [len(vehicles)])}


def _entity_values(entities: list, position: int, ordinal: int) -> tuple[pa.Array, pa.Array, int]:
    """Trip updates, vehicles and the number of stop-time updates of entities.

    ``position`` and ``ordinal`` are the places of the first entity and the first stop-time update in the feed.
    """
    placed = list(enumerate(entities, start=position))
    trips = [(pos, e.id, e.trip_update) for pos, e in placed if e.HasField("trip_update")]
    vehicles = [(pos, e.id, e.vehicle) for pos, e in placed if e.HasField("vehicle")]
    sizes = [len(t.stop_time_update) for _, _, t in trips]
    stops = [s for _, _, t in trips for s in t.stop_time_update]
    stop_updates = _structs(_STOP_UPDATE, [
        range(ordinal, ordinal + len(stops)), [i for n in sizes for i in range(1, n + 1)],
        [s.stop_sequence for s in stops], [s.stop_id for s in stops],
        *_events(stops, "arrival"), *_events(stops, "departure")])
    trip_updates = pa.StructArray.from_arrays(
        [*_structs(pa.struct(list(_TRIP_UPDATE)[:-1]), [
            [pos for pos, _, _ in trips], [i for _, i, _ in trips], *_trips([t.trip for _, _, t in trips]),
            [t.vehicle.id for _, _, t in trips]]).flatten(), _lists(stop_updates, sizes)], fields=list(_TRIP_UPDATE))
    positions = _structs(_VEHICLE, [
        [pos for pos, _, _ in vehicles], [i for _, i, _ in vehicles], *_trips([v.trip for _, _, v in vehicles]),
        [v.vehicle.id for _, _, v in vehicles], [v.position.latitude for _, _, v in vehicles],
        [v.position.longitude for _, _, v in vehicles], [v.timestamp for _, _, v in vehicles]])
    return trip_updates, positions, len(stops)


def _first_text(translated) -> str:
    return translated.translation[0].text if translated.translation else ""


def _alert_values(feed) -> dict:
    """The alerts of a feed; a missing list of periods or informed entities stays empty, but counts as one row."""
    alerts, rows = [], 0
    for pos, entity in enumerate(feed.entity, start=1):
        if entity.HasField("alert"):
            a = entity.alert
            alerts.append({
                "entity_position": pos, "earlier_rows": rows, "entity_id": entity.id,
                "cause": str(a.cause if a.HasField("cause") else UNKNOWN_CAUSE),
                "effect": str(a.effect if a.HasField("effect") else UNKNOWN_EFFECT),
                "header_text": _first_text(a.header_text), "description_text": _first_text(a.description_text),
                "url": _first_text(a.url),
                "periods": [{"active_start_utc": p.start, "active_end_utc": p.end} for p in a.active_period],
                "informed": [{"route_id": i.route_id, "stop_id": i.stop_id, "trip_id": i.trip.trip_id,
                              "names_trip": i.HasField("trip")} for i in a.informed_entity]})
            rows += max(len(a.active_period), 1) * max(len(a.informed_entity), 1)
    return {"decode_error": None, "row_count": rows, "alerts": alerts}


def _decoder(keys: list[str], feed_values, fields: list):
    """Decodes Arrow batches of payloads; each poll leaves as a batch of its own, so that a task holds one at a time."""
    names = [*keys, *(name for name, _ in fields)]

    def decode_polls(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i, payload in enumerate(batch.column("payload")):
            data = payload.as_py()
            decoded = decode_feed(data, feed_values, fields) if data else {"decode_error": pa.array(["no payload"])}
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).slice(i, 1) for k in keys),
                 *(decoded.pop(name) if name in decoded else pa.nulls(1, kind) for name, kind in fields)], names=names)

    # A batch is let go before the next one is read.
    return lambda batches: chain.from_iterable(map(decode_polls, batches))


def decode_gtfs_payloads(payloads: DataFrame) -> DataFrame:
    """Per poll file: its payload columns (bytes dropped) plus decode_error,
    feed_timestamp, entity_count and nested trip_updates and vehicles.

    Payload bytes enter Python once per file; the key columns pass through the
    same Arrow batch, so no join or shuffle is needed to put them back.
    """
    return _decoded(payloads, _trip_feed_values, DECODED_FIELDS, DECODED_DDL)


def decode_alert_payloads(payloads: DataFrame) -> DataFrame:
    """Per alert poll file: its payload columns (bytes dropped) plus decode_error, row_count and nested alerts."""
    return _decoded(payloads, _alert_values, ALERT_FIELDS, ALERT_DDL)


def _decoded(payloads: DataFrame, feed_values, fields: list, ddl: str) -> DataFrame:
    keys = [c for c in payloads.columns if c != "payload"]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        for f in payloads.schema.fields if f.name in keys)
    return payloads.mapInArrow(_decoder(keys, feed_values, fields), f"{key_ddl}, {ddl}")


def record_count(decoded: DataFrame) -> F.Column:
    """Stop-time updates of a decoded poll: the rows it flattens to."""
    return F.aggregate(F.transform("trip_updates", lambda t: F.size(t["stop_time_updates"])),
                       F.lit(0), lambda acc, n: acc + n)


_NESTED = ("decode_error", "feed_timestamp", "entity_count", "trip_updates", "vehicles",
           "fetch_error")


def trip_update_rows(decoded: DataFrame) -> DataFrame:
    """One row per stop-time update of each trip update of readable polls (copies separately)."""
    keys = [c for c in decoded.columns if c not in _NESTED]
    ok = decoded.filter(F.col("decode_error").isNull())
    trips = ok.select(*keys, F.explode("trip_updates").alias("tu"))
    stops = trips.select(*keys, "tu", F.explode("tu.stop_time_updates").alias("su"))
    return stops.select(
        *keys, F.col("su.ordinal").alias("ordinal"),
        F.col("tu.entity_position").alias("entity_position"),
        F.col("su.update_position").alias("update_position"),
        *[F.col(f"tu.{c}").alias(c) for c in ("entity_id", "trip_id", "route_id", "start_time",
                                               "start_date", "schedule_relationship",
                                               "vehicle_id")],
        *[F.col(f"su.{c}").alias(c) for c in ("stop_sequence", "stop_id", "arrival_delay_seconds",
                                               "arrival_time_utc", "departure_delay_seconds",
                                               "departure_time_utc")])


def trip_reports(decoded: DataFrame) -> DataFrame:
    """One row per trip update of readable polls, also of trips without stop-time updates."""
    return (decoded.filter(F.col("decode_error").isNull()).select("batch_time", F.inline("trip_updates"))
            .drop("stop_time_updates"))


def vehicle_rows(decoded: DataFrame) -> DataFrame:
    """One row per vehicle-position entity of readable polls."""
    keys = [c for c in decoded.columns if c not in _NESTED]
    ok = decoded.filter(F.col("decode_error").isNull())
    return ok.select(*keys, F.inline("vehicles"))


def feed_header_rows(decoded: DataFrame) -> DataFrame:
    """Header timestamp and entity count of each readable poll file."""
    return (decoded.filter(F.col("decode_error").isNull())
            .select("raw_file_path", "batch_time", "feed_timestamp", "entity_count"))


def alert_rows(decoded: DataFrame) -> DataFrame:
    """One row per pair of active period and informed entity of each alert of readable polls.

    Without periods the times are NULL; without informed entities the ids are ''.
    ``ordinal`` numbers a poll's rows, and ``names_trip`` tells entities that name a trip.
    """
    keys = [c for c in decoded.columns if c not in ("decode_error", "row_count", "alerts", "fetch_error")]
    alerts = (decoded.filter(F.col("decode_error").isNull()).select(*keys, F.explode("alerts").alias("a"))
              .select(*keys, "a", F.posexplode_outer("a.periods").alias("_period", "p"))
              .select(*keys, "a", "_period", "p", F.posexplode_outer("a.informed").alias("_informed", "i")))
    period, informed = (F.coalesce(c, F.lit(0)) for c in ("_period", "_informed"))
    ordinal = F.col("a.earlier_rows") + period * F.greatest(F.size("a.informed"), F.lit(1)) + informed + 1
    return alerts.select(
        *keys, ordinal.alias("ordinal"), F.col("a.entity_position").alias("entity_position"),
        (period + 1).alias("period_position"), (informed + 1).alias("informed_position"),
        *[F.col(f"a.{c}").alias(c) for c in ("entity_id", "cause", "effect")],
        "p.active_start_utc", "p.active_end_utc",
        *[F.coalesce(f"i.{c}", F.lit("")).alias(c) for c in ("route_id", "stop_id", "trip_id")],
        *[F.col(f"a.{c}").alias(c) for c in ("header_text", "description_text", "url")],
        F.coalesce("i.names_trip", F.lit(False)).alias("names_trip"))
