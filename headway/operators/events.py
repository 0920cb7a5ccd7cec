"""Snapshots to stop-level delay events, and the latest prediction per stop visit.

The flatten is shuffle-free apart from de-duplicating repeated snapshots:
trips are validated before their stop updates are exploded, and every
derived column is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.config import DEFAULT_TIME_ZONE, Thresholds
from headway.functions import (
    day_of_week,
    effective_delay,
    epoch_to_wall,
    hour_of_day,
    is_on_time,
    parse_service_date,
    resolve_vehicle,
)
from headway.schemas import DELAY_EVENT_COLUMNS, FACT_COLUMNS, LATEST_ORDER, REJECTED_KEY, STOP_VISIT_KEY

# Columns of a snapshot carried onto each of its entities.
SNAPSHOT_CONTEXT = ["snapshot_id", "file_path", "observed_epoch", "header_timestamp"]


def usable_snapshots(polls: DataFrame) -> DataFrame:
    """Decoded snapshots without a decode error, each snapshot once."""
    return (polls.where(F.col("decode_error").isNull())
            .dropDuplicates(["snapshot_id"]))


def valid_trip(trip_update: Column) -> Column:
    """A trip counts when it has a real eight-digit start date and a non-empty route."""
    trip = trip_update.getField("trip")
    route = trip.getField("route_id")
    return (trip_update.isNotNull()
            & parse_service_date(trip.getField("start_date")).isNotNull()
            & route.isNotNull() & (route != F.lit("")))


def valid_stop(update: Column) -> Column:
    """A stop update counts when it names a stop and has a sequence (0 is valid)."""
    stop_id = update.getField("stop_id")
    return (stop_id.isNotNull() & (stop_id != F.lit(""))
            & update.getField("stop_sequence").isNotNull())


def snapshot_entities(polls: DataFrame, entities: DataFrame, distinct: bool = True) -> DataFrame:
    """Entities of usable snapshots that carry a valid trip, with their
    snapshot's context columns.

    Invalid trips are dropped before the join. Repeated snapshots (decoded
    twice) repeat their entity rows exactly; with `distinct` one copy per
    (snapshot_id, entity_index) is kept, which costs a shuffle of the nested
    rows. Keep-latest does not need it: exact copies tie and are identical,
    so the fact path passes distinct=False and skips that shuffle.
    """
    trips = (entities.where(valid_trip(F.col("trip_update")))
             .select("snapshot_id", "entity_index", "trip_update"))
    context = usable_snapshots(polls).select(*SNAPSHOT_CONTEXT)
    joined = trips.join(context, "snapshot_id")
    return joined.dropDuplicates(["snapshot_id", "entity_index"]) if distinct else joined


def decoded_entities(decoded: DataFrame) -> DataFrame:
    """Entity rows of snapshots decoded from raw payloads (one row per file,
    as decode_snapshots returns them), in the same shape as
    snapshot_entities. Files that failed to decode yield nothing."""
    rows = decoded.where(F.col("decode_error").isNull()).select(
        F.lit(None).cast("bigint").alias("snapshot_id"), "file_path", "observed_epoch",
        "header_timestamp", F.explode("entity").alias("e"))
    return (rows.select("snapshot_id", "file_path", "observed_epoch", "header_timestamp",
                        F.col("e.entity_index").alias("entity_index"),
                        F.col("e.trip_update").alias("trip_update"))
            .where(valid_trip(F.col("trip_update"))))


# Fields of a stop update by the column that they are read into.
_UPDATE_FIELDS = {"stop_sequence": "stop_sequence", "stop_id": "stop_id",
                  "arrival_delay": "arrival.delay", "arrival_time": "arrival.time",
                  "departure_delay": "departure.delay", "departure_time": "departure.time"}


def _stop_updates(entity_rows: DataFrame, by_trip: bool = False) -> DataFrame:
    """One row per valid stop update, with the fields of its trip and snapshot.

    With `by_trip`, the updates of a trip and service date are brought together
    in one partition. They are shuffled as arrays of plain values, which take
    far less room than a row per update.
    """
    tu = F.col("trip_update")
    trip = tu.getField("trip")
    trips = entity_rows.select(
        *SNAPSHOT_CONTEXT, "entity_index",
        F.coalesce(trip.getField("trip_id"), F.lit("")).alias("trip_id"),
        trip.getField("route_id").alias("route_id"),
        parse_service_date(trip.getField("start_date")).alias("service_date"),
        trip.getField("direction_id").try_cast("tinyint").alias("direction_id"),
        resolve_vehicle(tu.getField("vehicle")).alias("vehicle_id"),
        *(F.col(f"trip_update.stop_time_update.{field}").alias(c) for c, field in _UPDATE_FIELDS.items()))
    if by_trip:
        # A fixed number of partitions: joined by their size in the shuffle, they
        # would be too large to sort in memory once there is a row per update.
        n = int(entity_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        trips = trips.repartition(n, "trip_id", "service_date")
    columns = [c for c in trips.columns if c not in _UPDATE_FIELDS]
    return (trips.select(*columns, F.posexplode(F.arrays_zip(*_UPDATE_FIELDS)).alias("update_index", "u"))
            .where(valid_stop(F.col("u"))).select(*columns, "update_index", "u.*"))


def _as_events(updates: DataFrame, thresholds: Thresholds, time_zone: str) -> DataFrame:
    """Delay events (DELAY_EVENT_COLUMNS) of stop updates."""
    wall = lambda epoch: epoch_to_wall(epoch, time_zone)
    observed_at = wall(F.col("observed_epoch"))
    predicted_arrival = wall(F.col("arrival_time"))
    on_time = is_on_time(effective_delay(F.col("arrival_delay"), F.col("departure_delay")), thresholds.early, thresholds.late)
    return updates.select(
        "*", observed_at.alias("observed_at"), predicted_arrival.alias("predicted_arrival"),
        wall(F.col("departure_time")).alias("predicted_departure"),
        wall(F.coalesce(F.col("header_timestamp"), F.lit(0).cast("bigint"))).alias("feed_timestamp"),
        hour_of_day(predicted_arrival, observed_at).alias("hour_of_day"),
        day_of_week(observed_at).alias("day_of_week"), on_time.alias("is_on_time"),
    ).select(*DELAY_EVENT_COLUMNS)


def flatten_events(entity_rows: DataFrame, thresholds: Thresholds = Thresholds(),
                   time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """One delay event per valid stop update of each valid trip.

    Input: snapshot context columns, entity_index and trip_update. Output
    columns are DELAY_EVENT_COLUMNS. Wall-clock times are in `time_zone`; a
    missing header time reads as epoch 0.
    """
    return _as_events(_stop_updates(entity_rows), thresholds, time_zone)


def latest_events(entity_rows: DataFrame, thresholds: Thresholds = Thresholds(),
                  time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """keep_latest over the events of entity rows.

    Updates are sorted only where their visit is complete, and before columns
    are derived from them. Sorting all events where they are read would
    spill most of them.
    """
    latest = _latest(_stop_updates(entity_rows, by_trip=True))
    return _as_events(latest, thresholds, time_zone).select(*FACT_COLUMNS)


def delay_events(polls: DataFrame, entities: DataFrame, thresholds: Thresholds = Thresholds(),
                 time_zone: str = DEFAULT_TIME_ZONE, distinct: bool = True) -> DataFrame:
    """Stop-level delay events of decoded snapshots, before de-duplication
    by stop visit. Key: (snapshot_id, entity_index, update_index); with
    distinct=False, copies from repeated snapshots are left in."""
    return flatten_events(snapshot_entities(polls, entities, distinct), thresholds, time_zone)


def rejected_updates(polls: DataFrame, entities: DataFrame) -> DataFrame:
    """Stop updates of usable snapshots that yield no delay event, with the
    first reason that applies; feed values are copied as they came.
    `observed_on` is the day of the snapshot.

    Only rejected updates are shuffled, to keep one copy of those that a
    repeated snapshot repeats.
    """
    trip = F.col("trip_update.trip")
    updates = entities.where(F.col("trip_update").isNotNull()).select(
        "snapshot_id", "entity_index", trip.alias("trip"),
        F.posexplode("trip_update.stop_time_update").alias("update_index", "u"))
    missing = lambda c: F.coalesce(F.col(c), F.lit("")) == F.lit("")
    reason = (F.when(parse_service_date(F.col("trip.start_date")).isNull(), "start_date")
              .when(missing("trip.route_id"), "route_id")
              .when(missing("u.stop_id"), "stop_id")
              .when(F.col("u.stop_sequence").isNull(), "stop_sequence"))
    rejected = updates.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "snapshot_id", "entity_index", "update_index", "reason", "trip.trip_id", "trip.route_id",
        "trip.start_date", "u.stop_id", "u.stop_sequence")
    day = F.to_date(F.timestamp_seconds(F.min("observed_epoch"))).alias("observed_on")
    usable = polls.where(F.col("decode_error").isNull()).groupBy("snapshot_id").agg(day)
    return rejected.join(usable, "snapshot_id").dropDuplicates(REJECTED_KEY)


def latest_stop_visits(polls: DataFrame, entities: DataFrame, thresholds: Thresholds = Thresholds(),
                       time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """The fact rows of decoded snapshots: keep_latest over their events."""
    return latest_events(snapshot_entities(polls, entities, distinct=False), thresholds, time_zone)


def keep_latest(events: DataFrame, *partition: str) -> DataFrame:
    """One row per stop visit: the event with the greatest
    (observed_epoch, file_path, entity_index, update_index), copied whole.

    The order is a total order over distinct events, so the result does not
    depend on how snapshots were batched or replayed. row_number() = 1 is
    planned with a partial group limit before the shuffle, so a hot visit is
    reduced map-side. Columns in `partition`, which must follow from the
    visit, are kept; rows already partitioned by them aren't shuffled again.
    """
    return _latest(events.select(*FACT_COLUMNS, *partition), *partition)


def _latest(rows: DataFrame, *partition: str) -> DataFrame:
    order = [F.col(c).desc() for c in LATEST_ORDER]
    w = Window.partitionBy(*partition, *STOP_VISIT_KEY).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
