"""headway: transit on-time performance analytics on Apache Spark.

GTFS-Realtime TripUpdates snapshots are flattened into stop-level delay
events, reduced to the latest prediction per stop visit, and rolled up into
daily, hourly and date-range on-time performance per route. Static GTFS
timetables load into typed tables, and a poll log records feed health.

Everything runs as Spark DataFrame / SQL jobs; the only Python that runs on
executors is the protobuf decode of raw snapshot payloads.
"""

from headway.config import Thresholds

__all__ = ["Thresholds"]
