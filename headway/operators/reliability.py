"""Where vehicles lose time, and how far predictions were off.

Both start from one shuffle by trip or by stop visit; what follows is
pre-aggregated before it is shuffled by route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import wall_seconds
from headway.operators.rollups import with_arrival_delay
from headway.schemas import LATEST_ORDER, STOP_VISIT_KEY


def segment_delay_gain(facts: DataFrame) -> DataFrame:
    """Delay gained between neighbouring stops, per route and pair of stops.

    Facts without an arrival delay or a trip id are left out, so a segment
    runs between neighbouring stops that have a usable fact. A positive gain
    is time lost.
    """
    along = Window.partitionBy("trip_id", "service_date").orderBy("stop_sequence", "stop_id")
    segments = (with_arrival_delay(facts).where(F.col("trip_id") != "")
                .select("route_id", F.col("stop_id").alias("to_stop_id"), F.col("arrival_delay").cast("bigint").alias("delay"),
                        F.lag(F.struct("stop_id", "arrival_delay")).over(along).alias("before"))
                .where(F.col("before").isNotNull()))
    gain = F.col("delay") - F.col("before.arrival_delay")
    return (segments.groupBy("route_id", F.col("before.stop_id").alias("from_stop_id"), "to_stop_id")
            .agg(F.count(F.lit(1)).alias("segments"), F.avg(gain).alias("avg_gain_seconds"),
                 F.percentile(gain, 0.5).alias("median_gain_seconds")))


def prediction_accuracy(events: DataFrame) -> DataFrame:
    """Error of earlier arrival predictions, per route and whole minutes ahead.

    `events` are delay events in UTC, copies of snapshots removed. The last
    prediction of a stop visit is taken as its outcome; visits whose last
    prediction has no arrival time are left out. An error is positive when the
    vehicle came earlier than predicted.
    """
    visit = Window.partitionBy(*STOP_VISIT_KEY)
    last = F.max(F.struct(*LATEST_ORDER, "predicted_arrival")).over(visit)
    earlier = (events.select(*STOP_VISIT_KEY, *LATEST_ORDER, "route_id", "observed_at", "predicted_arrival")
               .withColumn("last", last).where(F.col("observed_epoch") < F.col("last.observed_epoch")))
    outcome = wall_seconds(F.col("last.predicted_arrival"))
    measured = earlier.select(
        "route_id", (outcome - wall_seconds(F.col("observed_at"))).alias("ahead"),
        (wall_seconds(F.col("predicted_arrival")) - outcome).alias("error"))
    return (measured.where("ahead >= 0 and error is not null")
            .groupBy("route_id", F.floor(F.col("ahead") / 60).alias("minutes_ahead"))
            .agg(F.count(F.lit(1)).alias("predictions"), F.avg("error").alias("avg_error_seconds"),
                 F.avg(F.abs("error")).alias("avg_absolute_error_seconds")))
