"""How long riders wait, compared with what the timetable promises."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import wall_seconds
from headway.operators.rollups import in_date_range
from headway.operators.schedule import clock_seconds

_PLACE = ["service_date", "route_id", "direction_id", "stop_id"]


def excess_wait_daily(facts: DataFrame, stop_times: DataFrame, trips: DataFrame, services: DataFrame,
                      start: dt.date, end: dt.date) -> DataFrame:
    """Per service date, route, direction and stop: visits and mean waits, observed and scheduled.

    Riders who come at random wait sum(g * g) / (2 * sum(g)) seconds on average,
    with g the gaps between neighbouring visits. A wait is null with fewer
    than two visits or no time between them, the scheduled one also if a
    scheduled visit has no time. Observed visits count for their trip's
    timetable route and direction, or their own if the timetable lacks the
    trip. `services` tells which service_id runs on which service_date.
    """
    planned = trips.select("trip_id", F.struct("route_id", "direction_id").alias("planned"), "service_id")
    scheduled = stop_times.join(planned, "trip_id").join(services.where(in_date_range(start, end)), "service_id").select(
        "service_date", "planned.*", "stop_id", F.lit(False).alias("observed"),
        clock_seconds(F.coalesce("arrival_time", "departure_time")).cast("bigint").alias("at"))
    own = F.coalesce("planned", F.struct("route_id", "direction_id"))
    observed = (facts.where((F.col("trip_id") != "") & in_date_range(start, end))
                .select("*", wall_seconds(F.coalesce("predicted_arrival", "predicted_departure")).alias("at")).where("at IS NOT NULL")
                .join(planned.drop("service_id"), "trip_id", "left")
                .select("service_date", own.alias("of"), "stop_id", F.lit(True).alias("observed"), "at")
                .select("service_date", "of.*", "stop_id", "observed", "at"))
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*_PLACE, "observed").orderBy("at"))
    visits = scheduled.unionByName(observed).withColumn("gap", gap)

    def wait(kind: Column) -> Column:
        of_kind = F.when(kind, F.col("gap"))
        return F.try_divide(F.sum(of_kind * of_kind).cast("double"), 2.0 * F.sum(of_kind))

    seen, due = F.col("observed"), ~F.col("observed")
    complete = F.count_if(due & F.col("at").isNull()) == 0
    return visits.groupBy(*_PLACE).agg(
        F.count_if(seen).alias("observed_visits"), F.count_if(due).alias("scheduled_visits"),
        wait(seen).alias("observed_wait_seconds"), F.when(complete, wait(due)).alias("scheduled_wait_seconds"),
    ).withColumn("excess_wait_seconds", F.col("observed_wait_seconds") - F.col("scheduled_wait_seconds"))
