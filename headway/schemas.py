"""Explicit schemas of the feed, the fact table, rollups, poll log and timetable."""

from __future__ import annotations

from pyspark.sql import types as T

# One prediction for a stop: signed delay in seconds and/or an epoch time.
STOP_TIME_EVENT = T.StructType([
    T.StructField("delay", T.IntegerType()),
    T.StructField("time", T.LongType()),
])

STOP_TIME_UPDATE = T.StructType([
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("arrival", STOP_TIME_EVENT),
    T.StructField("departure", STOP_TIME_EVENT),
])

TRIP_UPDATE = T.StructType([
    T.StructField("trip", T.StructType([
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("direction_id", T.IntegerType()),
    ])),
    T.StructField("vehicle", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("label", T.StringType()),
    ])),
    T.StructField("stop_time_update", T.ArrayType(STOP_TIME_UPDATE)),
])

FEED_ENTITY = T.StructType([
    T.StructField("entity_index", T.IntegerType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("trip_update", TRIP_UPDATE),
])

# A decoded snapshot as one row: header fields plus its entities in feed order.
# Raw payload decoding produces this shape; absent fields are null.
DECODED_SNAPSHOT = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("observed_epoch", T.LongType()),
    T.StructField("landed_micros", T.LongType()),
    T.StructField("gtfs_realtime_version", T.StringType()),
    T.StructField("header_timestamp", T.LongType()),
    T.StructField("decode_error", T.StringType()),
    T.StructField("entity", T.ArrayType(FEED_ENTITY)),
])

# Stop-level delay events: one row per stop update of a valid trip.
DELAY_EVENT_COLUMNS = [
    "snapshot_id", "file_path", "observed_epoch", "entity_index", "update_index",
    "observed_at", "trip_id", "stop_id", "stop_sequence", "service_date", "route_id",
    "direction_id", "vehicle_id", "arrival_delay", "departure_delay",
    "predicted_arrival", "predicted_departure", "feed_timestamp", "hour_of_day",
    "day_of_week", "is_on_time",
]

# Key of a stop visit; the fact table holds one row per key.
STOP_VISIT_KEY = ["trip_id", "stop_id", "stop_sequence", "service_date"]

# Further columns of a fact row that must have a value.
FACT_REQUIRED = ["observed_at", "route_id", "feed_timestamp", "hour_of_day", "day_of_week"]

# Order that picks the latest prediction of a stop visit (greatest wins).
LATEST_ORDER = ["observed_epoch", "file_path", "entity_index", "update_index"]

STOP_DELAY_EVENTS = T.StructType([
    T.StructField("trip_id", T.StringType(), False),
    T.StructField("stop_id", T.StringType(), False),
    T.StructField("stop_sequence", T.IntegerType(), False),
    T.StructField("service_date", T.DateType(), False),
    T.StructField("observed_at", T.TimestampNTZType(), False),
    T.StructField("observed_epoch", T.LongType(), False),
    T.StructField("file_path", T.StringType(), False),
    T.StructField("entity_index", T.IntegerType(), False),
    T.StructField("update_index", T.IntegerType(), False),
    T.StructField("route_id", T.StringType(), False),
    T.StructField("direction_id", T.ByteType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("arrival_delay", T.IntegerType()),
    T.StructField("departure_delay", T.IntegerType()),
    T.StructField("predicted_arrival", T.TimestampNTZType()),
    T.StructField("predicted_departure", T.TimestampNTZType()),
    T.StructField("feed_timestamp", T.TimestampNTZType(), False),
    T.StructField("hour_of_day", T.ByteType(), False),
    T.StructField("day_of_week", T.ByteType(), False),
    T.StructField("is_on_time", T.BooleanType()),
])
FACT_COLUMNS = [f.name for f in STOP_DELAY_EVENTS.fields]

# Stop updates left out of the facts, each with its reason.
REJECTED_UPDATES = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("entity_index", T.IntegerType(), False),
    T.StructField("update_index", T.IntegerType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.IntegerType()),
])
REJECTED_KEY = ["snapshot_id", "entity_index", "update_index"]

# What rollups are made from: how many facts of one fact file have these values.
# `kind` is "delay" (with hour, delay and on-time flag) or what `id` names.
ROUTE_COUNTS = T.StructType([
    T.StructField("service_date", T.DateType(), False),
    T.StructField("route_id", T.StringType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("hour_of_day", T.ByteType()),
    T.StructField("arrival_delay", T.IntegerType()),
    T.StructField("is_on_time", T.BooleanType()),
    T.StructField("id", T.StringType()),
    T.StructField("facts", T.LongType(), False),
])

DAILY_ROUTE_SUMMARY = T.StructType([
    T.StructField("service_date", T.DateType(), False),
    T.StructField("route_id", T.StringType(), False),
    T.StructField("total_observations", T.IntegerType(), False),
    T.StructField("on_time_count", T.IntegerType(), False),
    T.StructField("early_count", T.IntegerType(), False),
    T.StructField("late_count", T.IntegerType(), False),
    T.StructField("avg_delay_seconds", T.FloatType()),
    T.StructField("median_delay_seconds", T.FloatType()),
    T.StructField("p95_delay_seconds", T.FloatType()),
    T.StructField("max_delay_seconds", T.IntegerType()),
    T.StructField("min_delay_seconds", T.IntegerType()),
    T.StructField("on_time_percentage", T.FloatType(), False),
    T.StructField("unique_trips", T.IntegerType()),
    T.StructField("unique_vehicles", T.IntegerType()),
    T.StructField("unique_stops", T.IntegerType()),
])
DAILY_COLUMNS = [f.name for f in DAILY_ROUTE_SUMMARY.fields]

HOURLY_ROUTE_SUMMARY = T.StructType([
    T.StructField("service_date", T.DateType(), False),
    T.StructField("route_id", T.StringType(), False),
    T.StructField("hour_of_day", T.ByteType(), False),
    T.StructField("total_observations", T.IntegerType(), False),
    T.StructField("on_time_count", T.IntegerType(), False),
    T.StructField("avg_delay_seconds", T.FloatType()),
    T.StructField("on_time_percentage", T.FloatType(), False),
])
HOURLY_COLUMNS = [f.name for f in HOURLY_ROUTE_SUMMARY.fields]

ROUTE_OTP_COLUMNS = [
    "route_id", "total_observations", "on_time_count", "on_time_percentage",
    "avg_delay_seconds", "median_delay_seconds", "p95_delay_seconds",
]

POLL_LOG = T.StructType([
    T.StructField("poll_id", T.IntegerType(), False),
    T.StructField("file_path", T.StringType(), False),
    T.StructField("polled_at", T.TimestampNTZType(), False),
    T.StructField("trip_updates_count", T.IntegerType()),
    T.StructField("fetch_duration_ms", T.IntegerType()),
    T.StructField("process_duration_ms", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("trip_feed_timestamp", T.TimestampNTZType()),
])
POLL_LOG_COLUMNS = [f.name for f in POLL_LOG.fields]

# Typed timetable tables, in the order the loader reports them.
GTFS_ROUTES = T.StructType([
    T.StructField("route_id", T.StringType(), False),
    T.StructField("route_short_name", T.StringType()),
    T.StructField("route_long_name", T.StringType()),
    T.StructField("route_type", T.IntegerType()),
])
GTFS_STOPS = T.StructType([
    T.StructField("stop_id", T.StringType(), False),
    T.StructField("stop_name", T.StringType()),
    T.StructField("stop_lat", T.DoubleType()),
    T.StructField("stop_lon", T.DoubleType()),
])
GTFS_TRIPS = T.StructType([
    T.StructField("trip_id", T.StringType(), False),
    T.StructField("route_id", T.StringType()),
    T.StructField("service_id", T.StringType()),
    T.StructField("trip_headsign", T.StringType()),
    T.StructField("direction_id", T.ByteType()),
])
GTFS_STOP_TIMES = T.StructType([
    T.StructField("trip_id", T.StringType(), False),
    T.StructField("stop_sequence", T.IntegerType(), False),
    T.StructField("stop_id", T.StringType(), False),
    T.StructField("arrival_time", T.StringType()),
    T.StructField("departure_time", T.StringType()),
])
GTFS_CALENDAR = T.StructType(
    [T.StructField("service_id", T.StringType(), False)]
    + [T.StructField(day, T.BooleanType()) for day in
       ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")]
    + [T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())]
)
GTFS_CALENDAR_DATES = T.StructType([
    T.StructField("service_id", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("exception_type", T.IntegerType()),
])
