"""Small made-up feed snapshots for the tests, in the shape of the decoded
snapshot tables (feed_polls and feed_entities)."""

from __future__ import annotations

import datetime as dt

from headway.schemas import TRIP_UPDATE
from pyspark.sql import types as T

POLLS = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("feed_id", T.StringType()),
    T.StructField("file_path", T.StringType()), T.StructField("observed_epoch", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("gtfs_realtime_version", T.StringType()),
    T.StructField("header_timestamp", T.LongType()), T.StructField("decode_error", T.StringType()),
])
ENTITIES = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("entity_index", T.IntegerType()),
    T.StructField("entity_id", T.StringType()), T.StructField("trip_update", TRIP_UPDATE),
])


def epoch(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())


def path_for(observed: int, feed: str = "feed-t") -> str:
    t = dt.datetime.fromtimestamp(observed, dt.timezone.utc)
    return f"{feed}/{t:%Y%m%d}/trip_updates_{t:%Y%m%d_%H%M%S}.pb.gz"


def stop(seq, stop_id, arr_delay=None, arr_time=None, dep_delay=None, dep_time=None,
         arrival=True, departure=True):
    arr = {"delay": arr_delay, "time": arr_time} if arrival and (
        arr_delay is not None or arr_time is not None) else None
    dep = {"delay": dep_delay, "time": dep_time} if departure and (
        dep_delay is not None or dep_time is not None) else None
    return {"stop_sequence": seq, "stop_id": stop_id, "arrival": arr, "departure": dep}


def trip(trip_id, route_id, start_date, stops, vehicle=None, direction=None):
    return {"trip": {"trip_id": trip_id, "route_id": route_id, "start_date": start_date,
                     "direction_id": direction},
            "vehicle": vehicle, "stop_time_update": stops}


def frames(spark, snapshots):
    """snapshots: list of (snapshot_id, observed_epoch, header_epoch, [trip_update or None])."""
    polls, entities = [], []
    for sid, observed, header, updates in snapshots:
        polls.append((sid, "feed-t", path_for(observed), observed,
                      dt.datetime.fromtimestamp(observed, dt.timezone.utc), "2.0", header, None))
        for i, tu in enumerate(updates):
            entities.append((sid, i, f"e{i}", tu))
    return spark.createDataFrame(polls, POLLS), spark.createDataFrame(entities, ENTITIES)
