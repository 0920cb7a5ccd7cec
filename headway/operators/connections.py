"""Planned connections between routes, and those that riders missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.schedule import clock_seconds

MAX_WAIT_SECONDS = 900
_VISIT = ["trip_id", "service_date", "stop_sequence"]


def _seconds(clock: str) -> Column:
    """A timetable's time of a service date, in seconds since 1970 UTC."""
    return F.unix_date("service_date").cast("bigint") * 86400 + clock_seconds(F.col(clock))


def planned_connections(stop_times: DataFrame, trips: DataFrame, services: DataFrame, max_wait: int = MAX_WAIT_SECONDS) -> DataFrame:
    """For each scheduled arrival and each direction of another route, its first
    departure from the same stop within `max_wait` seconds.

    `services` tells which service_id runs on which service_date. A trip's first
    stop has no arrival and its last no departure. Of departures at one time
    the smallest trip_id, service_date and stop_sequence counts. Columns:
    stop_id, from_route_id, to_route_id, to_direction_id, and `arrival` and
    `departure` with the trip_id, service_date and stop_sequence of both visits.
    """
    trip = Window.partitionBy("trip_id")
    stops = stop_times.dropDuplicates(["trip_id", "stop_sequence"]).withColumns(
        {"first": F.min("stop_sequence").over(trip), "last": F.max("stop_sequence").over(trip)})
    visits = (stops.join(trips.select("trip_id", "route_id", "direction_id", "service_id"), "trip_id").join(services, "service_id")
              .withColumns({"arrives": _seconds("arrival_time"), "departs": _seconds("departure_time")}))
    arrivals = visits.where("arrives IS NOT NULL AND stop_sequence > first").select(
        "stop_id", F.col("route_id").alias("from_route_id"), F.struct(*_VISIT).alias("arrival"), "arrives")
    # One departure per stop, direction and second.
    departures = visits.where("departs IS NOT NULL AND stop_sequence < last").groupBy(
        "stop_id", F.col("route_id").alias("to_route_id"), F.col("direction_id").alias("to_direction_id"), "departs").agg(
        F.min(F.struct(*_VISIT)).alias("departure"))
    # Times meet by stop and slot of `max_wait` seconds; a wait spans two slots at most.
    slot = lambda c: F.floor(F.col(c) / max_wait)
    near = arrivals.withColumn("slot", F.explode(F.array(slot("arrives"), slot("arrives") + 1))).join(
        departures.withColumn("slot", slot("departs")), ["stop_id", "slot"])
    wait = F.col("departs") - F.col("arrives")
    return (near.where(wait.between(0, max_wait) & (F.col("to_route_id") != F.col("from_route_id")))
            .groupBy("stop_id", "from_route_id", "arrival", "to_route_id", "to_direction_id")
            .agg(F.min(F.struct("departs", "departure")).alias("next"))
            .select("stop_id", "from_route_id", "to_route_id", "to_direction_id", "arrival", F.col("next.departure").alias("departure")))


def missed_connections(facts: DataFrame, connections: DataFrame) -> DataFrame:
    """Per stop, route and direction changed to: planned, observed and missed connections.

    A connection is observed if the facts have the arrival of the one visit
    and the departure of the other, and missed if the departure came first.
    """
    def seen(visit: str, event: str) -> DataFrame:
        return facts.where(F.col(event).isNotNull()).select(F.struct(*_VISIT).alias(visit), "stop_id", event)

    both = (connections.join(seen("arrival", "predicted_arrival"), ["arrival", "stop_id"], "left")
            .join(seen("departure", "predicted_departure"), ["departure", "stop_id"], "left"))
    observed = F.count_if(F.col("predicted_arrival").isNotNull() & F.col("predicted_departure").isNotNull())
    missed = F.count_if(F.col("predicted_departure") < F.col("predicted_arrival"))
    return both.groupBy("stop_id", "from_route_id", "to_route_id", "to_direction_id").agg(
        F.count("*").alias("connections"), observed.alias("observed_connections"), missed.alias("missed_connections"),
        F.try_divide(F.lit(100.0) * missed, observed.cast("double")).alias("missed_percentage"))
