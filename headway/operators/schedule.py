"""Facts compared with the timetable: missing delays, missing and extra trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import Thresholds
from headway.functions import effective_delay, is_on_time, wall_seconds
from headway.operators.rollups import in_date_range
from headway.schemas import STOP_VISIT_KEY
from headway.sources.timetable import WEEKDAYS


def clock_seconds(text: Column) -> Column:
    """Seconds of a timetable's HH:MM:SS, whose hours may pass 23; null for any other text."""
    part = lambda i: F.split(text, ":")[i].cast("int")
    return F.when(text.rlike(r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"), part(0) * 3600 + part(1) * 60 + part(2))


def fill_arrival_delays(facts: DataFrame, stop_times: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Every fact with its arrival delay, worked out from the timetable where the feed has none.

    The feed's delay wins. Otherwise a predicted arrival is compared with the
    scheduled one of the same trip, sequence and stop. delay_source says which
    of the two was used. Predicted times and the timetable are read as UTC.
    """
    visit = ["trip_id", "stop_sequence", "stop_id"]
    # One row per visit, grouped by the join's own key, which costs no shuffle of its own.
    scheduled = stop_times.groupBy(*visit).agg(F.min(clock_seconds(F.col("arrival_time"))).alias("scheduled"))
    worked_out = (wall_seconds(F.col("predicted_arrival"))
                  - F.unix_date("service_date").cast("bigint") * 86400 - F.col("scheduled")).try_cast("int")
    delay = F.coalesce("arrival_delay", worked_out)
    source = F.when(F.col("arrival_delay").isNotNull(), "feed").when(worked_out.isNotNull(), "timetable")
    return facts.join(scheduled, visit, "left").select(
        *STOP_VISIT_KEY, "route_id", delay.alias("arrival_delay"), source.alias("delay_source"),
        is_on_time(effective_delay(delay, F.col("departure_delay")), thresholds.early, thresholds.late).alias("is_on_time"))


def running_services(calendar: DataFrame, exceptions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """service_id and service_date of every service that runs within [start, end].

    A service runs on the weekdays of its calendar, without the dates an
    exception of type 2 removes, and on those that one of type 1 adds.
    """
    days = F.sequence(F.greatest("start_date", F.lit(start)), F.least("end_date", F.lit(end)), F.expr("INTERVAL 1 DAY"))
    weekly = (calendar.where((F.col("start_date") <= F.col("end_date"))
                             & (F.col("start_date") <= F.lit(end)) & (F.col("end_date") >= F.lit(start)))
              .select("service_id", F.array(*WEEKDAYS).alias("runs"), F.explode(days).alias("service_date"))
              .where(F.col("runs")[F.weekday("service_date")]).select("service_id", "service_date"))
    changed = exceptions.withColumnRenamed("date", "service_date").where(in_date_range(start, end))
    of_type = lambda kind: changed.where(F.col("exception_type") == kind).select("service_id", "service_date")
    return (weekly.join(of_type(2), ["service_id", "service_date"], "left_anti")
            .unionByName(of_type(1)).distinct())


def service_delivery_daily(facts: DataFrame, trips: DataFrame, calendar: DataFrame, exceptions: DataFrame,
                           start: dt.date, end: dt.date) -> DataFrame:
    """Scheduled, observed and extra trips per service date and route within [start, end].

    A scheduled trip counts for its timetable route and is observed if any
    fact names it on that date. Other trips with facts are extra, for the
    route their facts name.
    """
    trip = ["service_date", "trip_id"]
    scheduled = (trips.join(running_services(calendar, exceptions, start, end), "service_id")
                 .select(*trip, "route_id"))
    seen = facts.where((F.col("trip_id") != "") & in_date_range(start, end)).select(*trip, "route_id").distinct()
    planned = (scheduled.join(seen.select(*trip).distinct().withColumn("seen", F.lit(1)), trip, "left")
               .select("service_date", "route_id", F.lit(1).alias("scheduled"), F.coalesce("seen", F.lit(0)).alias("observed"),
                       F.lit(0).alias("extra")))
    unplanned = (seen.join(scheduled.select(*trip), trip, "left_anti")
                 .select("service_date", "route_id", F.lit(0).alias("scheduled"), F.lit(0).alias("observed"),
                         F.lit(1).alias("extra")))
    totals = planned.unionByName(unplanned).groupBy("service_date", "route_id").agg(
        F.sum("scheduled").alias("scheduled_trips"), F.sum("observed").alias("observed_trips"),
        F.sum("extra").alias("extra_trips"))
    return totals.withColumn("observed_percentage", F.try_divide(
        F.lit(100.0) * F.col("observed_trips"), F.col("scheduled_trips").cast("double")))
