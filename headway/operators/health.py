"""Feed health: stale snapshots, events per poll, the poll log and daily health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.config import MAX_FEED_AGE_SECONDS, MAX_GAP_SECONDS
from headway.functions import epoch_day, epoch_to_wall
from headway.operators.events import valid_stop, valid_trip
from headway.operators.numbering import number_rows
from headway.schemas import POLL_LOG_COLUMNS


def flag_stale_snapshots(polls: DataFrame, max_age: int = MAX_FEED_AGE_SECONDS) -> DataFrame:
    """Every decoded snapshot once, with its header age and a stale flag.

    Age is poll time minus header time (negative when the header is in the
    future). Stale means strictly older than `max_age`; a snapshot without a
    header time is not stale. Nothing is dropped.
    """
    age = F.col("observed_epoch") - F.col("header_timestamp")
    return (polls.where(F.col("decode_error").isNull())
            .dropDuplicates(["snapshot_id"])
            .select("snapshot_id", "feed_id", "observed_epoch", "header_timestamp",
                    age.alias("age_seconds"),
                    F.coalesce(age > F.lit(max_age), F.lit(False)).alias("is_stale")))


def _valid_stop_count(trip_update: Column) -> Column:
    """Stop updates of one entity that become delay events."""
    updates = trip_update.getField("stop_time_update")
    return F.when(valid_trip(trip_update),
                  F.coalesce(F.size(F.filter(updates, valid_stop)), F.lit(0))).otherwise(0)


def events_per_snapshot(entities: DataFrame) -> DataFrame:
    """Delay events each snapshot yields (before keep-latest), counted from the
    entity arrays without exploding them. Only (snapshot, entity, count) is
    shuffled; copies of an entity from a repeated snapshot count once."""
    per_entity = (entities.select("snapshot_id", "entity_index",
                                  _valid_stop_count(F.col("trip_update")).alias("n"))
                  .groupBy("snapshot_id", "entity_index").agg(F.max("n").alias("n")))
    return per_entity.groupBy("snapshot_id").agg(F.sum("n").alias("events"))


def snapshot_event_counts(polls: DataFrame, entities: DataFrame) -> DataFrame:
    """Each snapshot once (failed ones included) with its event count: 0 for an
    empty snapshot, null when decoding failed."""
    snaps = polls.dropDuplicates(["snapshot_id"])
    counts = events_per_snapshot(entities)
    return (snaps.join(counts, "snapshot_id", "left")
            .withColumn("events", F.when(F.col("decode_error").isNull(),
                                         F.coalesce(F.col("events"), F.lit(0)))))


def poll_records(snapshots: DataFrame, process_ms: Column | None = None) -> DataFrame:
    """Poll log rows, without ids, from snapshots carrying `events`.

    Feed time reads a missing header as epoch 0. Counts, feed time and
    process time are null for a snapshot that failed to decode; fetching
    happens outside Spark, so fetch time is null. A snapshot without a poll
    time counts as polled when it landed, if `landed_micros` tells.
    """
    ok = F.col("decode_error").isNull()
    header = F.coalesce(F.col("header_timestamp"), F.lit(0).cast("bigint"))
    process = process_ms if process_ms is not None else F.lit(None)
    polled_at = epoch_to_wall(F.col("observed_epoch"))
    if "landed_micros" in snapshots.columns:
        landed = F.timestamp_add("MICROSECOND", F.col("landed_micros"), epoch_to_wall(F.lit(0)))
        polled_at = F.coalesce(polled_at, landed)
    return snapshots.select(
        "file_path", polled_at.alias("polled_at"),
        F.when(ok, F.col("events")).cast("int").alias("trip_updates_count"),
        F.lit(None).cast("int").alias("fetch_duration_ms"),
        F.when(ok, process).cast("int").alias("process_duration_ms"),
        F.col("decode_error").alias("error_message"),
        F.when(ok, epoch_to_wall(header)).alias("trip_feed_timestamp"),
    )


def number_polls(records: DataFrame, first: Column | int = 1) -> DataFrame:
    """Give poll records ids first, first + 1, ... by poll time, then file path."""
    numbered = number_rows(records, ["polled_at", "file_path"], "poll_id", first)
    return numbered.select(*POLL_LOG_COLUMNS)


def poll_log(polls: DataFrame, entities: DataFrame, process_ms: Column | None = None) -> DataFrame:
    """The feed health log of decoded snapshots: one row per snapshot,
    numbered 1..n in poll order."""
    return number_polls(poll_records(snapshot_event_counts(polls, entities), process_ms))


def feed_health_daily(polls: DataFrame, entities: DataFrame,
                      max_age: int = MAX_FEED_AGE_SECONDS) -> DataFrame:
    """Per feed and UTC day: snapshots, failures, stale and headerless
    snapshots, and valid events."""
    snaps = snapshot_event_counts(polls, entities)
    ok = F.col("decode_error").isNull()
    age = F.col("observed_epoch") - F.col("header_timestamp")
    return (snaps.groupBy("feed_id", epoch_day(F.col("observed_epoch")).alias("day"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count_if(~ok).alias("failed_snapshots"),
                 F.count_if(ok & (age > F.lit(max_age))).alias("stale_snapshots"),
                 F.count_if(ok & F.col("header_timestamp").isNull()).alias("no_header_snapshots"),
                 F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events")))


def decoded_snapshot_counts(decoded: DataFrame) -> DataFrame:
    """Snapshots decoded from raw files (one row per file) with their event
    counts, in the shape of snapshot_event_counts, computed per row from the
    entity array without a shuffle."""
    from headway.sources.raw_files import decoded_polls

    per_entity = F.transform(F.col("entity"),
                             lambda e: _valid_stop_count(e.getField("trip_update")))
    events = F.aggregate(per_entity, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    counted = decoded.withColumn(
        "events", F.when(F.col("decode_error").isNull(),
                         F.coalesce(events, F.lit(0).cast("bigint"))))
    return decoded_polls(counted, "landed_micros", "events")


def feed_outages(snapshots: DataFrame, max_gap: int = MAX_GAP_SECONDS, max_age: int = MAX_FEED_AGE_SECONDS) -> DataFrame:
    """Spells of more than `max_gap` seconds in which a feed gave no usable snapshot.

    A snapshot is usable if it was decoded and isn't stale. A spell lies
    between two successive usable snapshots, or between one and the first or
    last poll of the feed. `unusable_snapshots` are those polled meanwhile, both
    ends included; none means that nothing was polled. A spell is open if no
    usable snapshot has ended it. `snapshots` has feed_id, observed_epoch,
    header_timestamp and decode_error, each snapshot once; those without a
    poll time are left out. Polls of one second are reduced to one row
    before a feed's polls are put in order.
    """
    age = F.col("observed_epoch") - F.col("header_timestamp")
    usable = F.col("decode_error").isNull() & ~F.coalesce(age > F.lit(max_age), F.lit(False))
    times = (snapshots.where("observed_epoch IS NOT NULL").groupBy("feed_id", F.col("observed_epoch").alias("at"))
             .agg(F.bool_or(usable).alias("usable"), F.count_if(~usable).alias("unusable")))
    feed = Window.partitionBy("feed_id")
    order = feed.orderBy("at")
    ends = (times.withColumns({"so_far": F.sum("unusable").over(order), "first": F.min("at").over(feed), "last": F.max("at").over(feed),
                               "last_usable": F.max(F.when(F.col("usable"), F.col("at"))).over(feed)})
            .where("usable OR at = first OR at = last"))
    begin = F.lag(F.struct("at", (F.col("so_far") - F.col("unusable")).alias("before"))).over(order)
    seconds = F.col("at") - F.col("begin.at")
    return ends.withColumn("begin", begin).where(seconds > max_gap).select(
        "feed_id", epoch_to_wall(F.col("begin.at")).alias("started_at"), epoch_to_wall(F.col("at")).alias("ended_at"),
        seconds.alias("outage_seconds"), (F.col("so_far") - F.col("begin.before")).alias("unusable_snapshots"),
        F.coalesce(F.col("last_usable") < F.col("at"), F.lit(True)).alias("is_open"))
