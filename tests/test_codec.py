"""Raw payloads: an exact round trip of the decoded tables through protobuf
and gzip, and corrupt payloads turned into error rows."""

import gzip
from collections import defaultdict

from headway.sources.gtfs_realtime import decode_payload, encode_snapshot
from headway.sources.raw_files import decode_snapshots
from tests.compare import data_dir


def _as_dict(row):
    return row.asDict(recursive=True) if row is not None else None


def test_round_trip_keeps_presence(spark):
    root = data_dir("odd")
    polls = spark.read.parquet(f"{root}/feed_polls.parquet").where("decode_error IS NULL") \
        .dropDuplicates(["snapshot_id"]).collect()
    entities = spark.read.parquet(f"{root}/feed_entities.parquet") \
        .dropDuplicates(["snapshot_id", "entity_index"]).collect()
    by_snapshot = defaultdict(list)
    for e in entities:
        by_snapshot[e.snapshot_id].append(e)
    files, expected = [], {}
    for p in polls:
        ents = sorted(by_snapshot[p.snapshot_id], key=lambda e: e.entity_index)
        payload = encode_snapshot(p.header_timestamp, [
            {"entity_id": e.entity_id, "trip_update": _as_dict(e.trip_update)} for e in ents])
        files.append((p.file_path, bytearray(payload)))
        expected[p.file_path] = (p.header_timestamp,
                                 [(e.entity_id, _as_dict(e.trip_update)) for e in ents])
    frame = spark.createDataFrame(files, "path string, payload binary")
    decoded = decode_snapshots(frame).collect()
    assert len(decoded) == len(expected)
    for row in decoded:
        header, ents = expected[row.file_path]
        assert row.decode_error is None
        assert row.header_timestamp == header
        got = [(e.entity_id, _as_dict(e.trip_update)) for e in row.entity]
        assert got == ents
        assert [e.entity_index for e in row.entity] == list(range(len(ents)))


def test_corrupt_payloads_become_error_rows(spark):
    good = encode_snapshot(1710000000, [])
    # Made-up damaged files: HTML, truncated gzip, gzip of non-protobuf bytes,
    # plain protobuf without gzip.
    bad = {
        "f/20240311/trip_updates_20240311_000100.pb.gz": b"<html>error</html>",
        "f/20240311/trip_updates_20240311_000200.pb.gz": good[: len(good) // 2],
        "f/20240311/trip_updates_20240311_000300.pb.gz": gzip.compress(b"\xff\xff\xff\xff"),
        "f/20240311/trip_updates_20240311_000400.pb.gz": encode_snapshot(1, [], compress=False),
    }
    rows = [("f/20240311/trip_updates_20240311_000000.pb.gz", bytearray(good))] + \
        [(k, bytearray(v)) for k, v in bad.items()]
    decoded = {r.file_path: r for r in decode_snapshots(
        spark.createDataFrame(rows, "path string, payload binary")).collect()}
    assert decoded[rows[0][0]].decode_error is None
    assert decoded[rows[0][0]].observed_epoch == 1710115200
    for path in bad:
        assert decoded[path].decode_error, path
        assert decoded[path].entity is None


def test_absent_fields_decode_to_null():
    payload = encode_snapshot(None, [{"entity_id": "a", "trip_update": {
        "trip": {"trip_id": None, "route_id": "1", "start_date": "20240311", "direction_id": 0},
        "vehicle": None,
        "stop_time_update": [{"stop_sequence": 0, "stop_id": "S", "arrival": {"delay": 0, "time": None},
                              "departure": None}]}}])
    row = decode_payload(payload)
    assert row["header_timestamp"] is None
    tu = row["entity"][0]["trip_update"]
    assert tu["trip"]["trip_id"] is None and tu["trip"]["direction_id"] == 0
    assert tu["vehicle"] is None
    u = tu["stop_time_update"][0]
    assert u["stop_sequence"] == 0 and u["arrival"] == {"delay": 0, "time": None}
    assert u["departure"] is None


def test_out_of_range_time_fails_only_its_snapshot():
    # Made-up arrival time far beyond any representable timestamp.
    payload = encode_snapshot(1710000000, [{"entity_id": "a", "trip_update": {
        "trip": {"trip_id": "T", "route_id": "1", "start_date": "20240311", "direction_id": None},
        "vehicle": None,
        "stop_time_update": [{"stop_sequence": 1, "stop_id": "S",
                              "arrival": {"delay": None, "time": 10**15}, "departure": None}]}}])
    row = decode_payload(payload)
    assert row["decode_error"] and row["entity"] is None
