"""GTFS-Realtime TripUpdates payloads: decode to rows, encode from rows.

Message classes are built from a descriptor of the
fields the engine reads (proto2, field numbers of the public GTFS-Realtime
specification), so no generated bindings are needed on executors; only the
`protobuf` package. Presence is kept: a field absent from the payload
decodes to None, never to 0 or ''.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable
from typing import Any

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_PACKAGE = "transit_realtime"
_INT32_MAX = 2**31 - 1
# Latest epoch second a timestamp can hold (9999-12-31 23:59:59 UTC).
_EPOCH_MAX = 253402300799

# Subset of the GTFS-Realtime schema: (field, number, type, label, message type).
_MESSAGES = {
    "FeedMessage": [
        ("header", 1, "message", "required", "FeedHeader"),
        ("entity", 2, "message", "repeated", "FeedEntity"),
    ],
    "FeedHeader": [
        ("gtfs_realtime_version", 1, "string", "required", None),
        ("timestamp", 3, "uint64", "optional", None),
    ],
    "FeedEntity": [
        ("id", 1, "string", "required", None),
        ("trip_update", 3, "message", "optional", "TripUpdate"),
    ],
    "TripUpdate": [
        ("trip", 1, "message", "required", "TripDescriptor"),
        ("stop_time_update", 2, "message", "repeated", "StopTimeUpdate"),
        ("vehicle", 3, "message", "optional", "VehicleDescriptor"),
    ],
    "TripDescriptor": [
        ("trip_id", 1, "string", "optional", None),
        ("start_date", 3, "string", "optional", None),
        ("route_id", 5, "string", "optional", None),
        ("direction_id", 6, "uint32", "optional", None),
    ],
    "VehicleDescriptor": [
        ("id", 1, "string", "optional", None),
        ("label", 2, "string", "optional", None),
    ],
    "StopTimeUpdate": [
        ("stop_sequence", 1, "uint32", "optional", None),
        ("arrival", 2, "message", "optional", "StopTimeEvent"),
        ("departure", 3, "message", "optional", "StopTimeEvent"),
        ("stop_id", 4, "string", "optional", None),
    ],
    "StopTimeEvent": [
        ("delay", 1, "int32", "optional", None),
        ("time", 2, "int64", "optional", None),
    ],
}


def message_classes() -> dict[str, Any]:
    """Message classes by name, built from the descriptor above."""
    F = descriptor_pb2.FieldDescriptorProto
    types = {"message": F.TYPE_MESSAGE, "string": F.TYPE_STRING, "uint64": F.TYPE_UINT64,
             "uint32": F.TYPE_UINT32, "int32": F.TYPE_INT32, "int64": F.TYPE_INT64}
    labels = {"required": F.LABEL_REQUIRED, "optional": F.LABEL_OPTIONAL,
              "repeated": F.LABEL_REPEATED}
    proto = descriptor_pb2.FileDescriptorProto(
        name="headway_gtfs_realtime.proto", package=_PACKAGE, syntax="proto2")
    for name, fields in _MESSAGES.items():
        message = proto.message_type.add(name=name)
        for field, number, kind, label, type_name in fields:
            f = message.field.add(name=field, number=number, type=types[kind], label=labels[label])
            if type_name:
                f.type_name = f".{_PACKAGE}.{type_name}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    return {name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.{name}"))
            for name in _MESSAGES}


def _opt(message, field: str):
    return getattr(message, field) if message.HasField(field) else None


def _checked(value, limit: int, what: str):
    if value is not None and value > limit:
        raise ValueError(f"{what} out of range: {value}")
    return value


def _event(message, field: str):
    if not message.HasField(field):
        return None
    e = getattr(message, field)
    time = _opt(e, "time")
    if time is not None and abs(time) > _EPOCH_MAX:
        raise ValueError(f"{field} time out of range: {time}")
    return {"delay": _opt(e, "delay"), "time": time}


def _trip_update(tu) -> dict:
    trip = tu.trip
    vehicle = tu.vehicle if tu.HasField("vehicle") else None
    return {
        "trip": None if not tu.HasField("trip") else {
            "trip_id": _opt(trip, "trip_id"),
            "route_id": _opt(trip, "route_id"),
            "start_date": _opt(trip, "start_date"),
            "direction_id": _checked(_opt(trip, "direction_id"), _INT32_MAX, "direction_id"),
        },
        "vehicle": None if vehicle is None else {
            "id": _opt(vehicle, "id"), "label": _opt(vehicle, "label")},
        "stop_time_update": [
            {"stop_sequence": _checked(_opt(u, "stop_sequence"), _INT32_MAX, "stop_sequence"),
             "stop_id": _opt(u, "stop_id"),
             "arrival": _event(u, "arrival"),
             "departure": _event(u, "departure")}
            for u in tu.stop_time_update
        ],
    }


def make_decoder() -> Callable[[bytes | None], dict]:
    """A decode function with its message classes built once."""
    feed_message = message_classes()["FeedMessage"]

    def decode(payload: bytes | None) -> dict:
        return _decode(feed_message, payload)

    return decode


def decode_payload(payload: bytes | None) -> dict:
    """Decode one landed file; see make_decoder for repeated use."""
    return make_decoder()(payload)


def _decode(feed_message, payload: bytes | None) -> dict:
    """Decode one landed file: gzip, then a FeedMessage.

    Returns header fields, entities in feed order and `decode_error`, which
    holds the failure text when the bytes are not gzip, not a FeedMessage,
    or carry a value outside the engine's integer ranges. A failed file
    yields no entities; it never raises.
    """
    try:
        if not payload:  # an empty response has a gzip header; no bytes at all are a broken write
            raise ValueError("empty file")
        message = feed_message()
        message.ParseFromString(gzip.decompress(payload))
        header = message.header
        entities = [
            {"entity_index": i, "entity_id": _opt(e, "id"),
             "trip_update": _trip_update(e.trip_update) if e.HasField("trip_update") else None}
            for i, e in enumerate(message.entity)
        ]
        return {
            "gtfs_realtime_version": _opt(header, "gtfs_realtime_version"),
            "header_timestamp": _checked(_opt(header, "timestamp"), _EPOCH_MAX, "timestamp"),
            "decode_error": None,
            "entity": entities,
        }
    except Exception as exc:  # any malformed payload becomes an error record
        return {"gtfs_realtime_version": None, "header_timestamp": None,
                "decode_error": str(exc) or type(exc).__name__, "entity": None}


def _set_event(target, value: dict | None) -> None:
    if value is None:
        return
    target.SetInParent()
    for field in ("delay", "time"):
        if value.get(field) is not None:
            setattr(target, field, value[field])


def encode_snapshot(header_timestamp: int | None, entities: list[dict],
                    version: str = "2.0", compress: bool = True) -> bytes:
    """Encode a snapshot in the shape decode_payload returns (entity dicts
    with `entity_id` and `trip_update`); absent (None) fields stay absent."""
    message = message_classes()["FeedMessage"]()
    message.header.gtfs_realtime_version = version
    if header_timestamp is not None:
        message.header.timestamp = header_timestamp
    for ent in entities:
        e = message.entity.add()
        if ent.get("entity_id") is not None:
            e.id = ent["entity_id"]
        tu = ent.get("trip_update")
        if tu is None:
            continue
        e.trip_update.SetInParent()
        trip = tu.get("trip") or {}
        e.trip_update.trip.SetInParent()
        for field in ("trip_id", "route_id", "start_date", "direction_id"):
            if trip.get(field) is not None:
                setattr(e.trip_update.trip, field, trip[field])
        vehicle = tu.get("vehicle")
        if vehicle is not None:
            e.trip_update.vehicle.SetInParent()
            for field in ("id", "label"):
                if vehicle.get(field) is not None:
                    setattr(e.trip_update.vehicle, field, vehicle[field])
        for u in tu.get("stop_time_update") or []:
            s = e.trip_update.stop_time_update.add()
            if u.get("stop_sequence") is not None:
                s.stop_sequence = u["stop_sequence"]
            if u.get("stop_id") is not None:
                s.stop_id = u["stop_id"]
            _set_event(s.arrival, u.get("arrival"))
            _set_event(s.departure, u.get("departure"))
    # Partial: a required field left absent (such as an entity id) stays absent.
    raw = message.SerializePartialToString()
    return gzip.compress(raw) if compress else raw
