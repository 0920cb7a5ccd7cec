"""On-time performance rollups over the stop delay fact table.

Exact statistics use Spark's `percentile` (a value-to-count map per group,
merged map-side, so a hot route is pre-aggregated before the shuffle).
Distinct trips, vehicles and stops are first made unique in an aggregation of
their own, which spreads a hot route over tasks and can spill. The
approximate variants bound memory per group with a quantile summary and an
HLL sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import Thresholds
from headway.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, ROUTE_OTP_COLUMNS

# Default lgConfigK of the distinct-count sketch: 2^14 buckets, about 0.8%
# relative standard error, 16 KiB per group.
HLL_LG_K = 14
# Accuracy of the approximate quantile summary: rank error below n / 10000.
QUANTILE_ACCURACY = 10000


def _percentage(on_time: Column, total: Column) -> Column:
    """100 * on_time / total, in that order, in double precision."""
    return F.lit(100.0) * on_time.cast("double") / total.cast("double")


def with_arrival_delay(facts: DataFrame) -> DataFrame:
    """Facts that carry an arrival delay: the scope of the daily and hourly rollups."""
    return facts.where(F.col("arrival_delay").isNotNull())


_COVERAGE = {"trips": "trip_id", "vehicles": "vehicle_id", "stops": "stop_id"}


def distinct_coverage(facts: DataFrame) -> DataFrame:
    """Per service date and route: distinct trips, vehicles and stops among facts
    with an arrival delay. Null ids don't count, empty ones do.

    Ids are made unique by (date, route, kind, id) and then counted, so no
    task holds all ids of a route.
    """
    ids = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in _COVERAGE.items()))
    unique = (with_arrival_delay(facts).select("service_date", "route_id", F.explode(ids).alias("seen"))
              .select("service_date", "route_id", "seen.kind", "seen.id").where("id IS NOT NULL").distinct())
    return unique.groupBy("service_date", "route_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in _COVERAGE))


def daily_route_summary(facts: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Per service date and route: counts, delay statistics, on-time
    percentage and distinct trips, vehicles and stops.

    `facts` is read twice, so it should be stored."""
    delay = F.col("arrival_delay")
    g = with_arrival_delay(facts).groupBy("service_date", "route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_on_time")).alias("on_time"),
        F.count_if(delay < F.lit(thresholds.early)).alias("early"),
        F.count_if(delay > F.lit(thresholds.late)).alias("late"),
        F.avg(delay).alias("mean"),
        F.percentile(delay, [0.5, 0.95]).alias("q"),
        F.max(delay).alias("max_delay"),
        F.min(delay).alias("min_delay"),
    )
    counted = g.join(distinct_coverage(facts), ["service_date", "route_id"], "left")
    return _daily_shape(counted.fillna(0, list(_COVERAGE)))


def route_counts(facts: DataFrame, source: Column) -> DataFrame:
    """What daily and hourly rollups need of facts with an arrival delay, as
    counts (ROUTE_COUNTS). Counts of several sources add up, so a source that
    doesn't change is counted once."""
    nothing = F.lit(None)
    delay = F.struct(F.lit("delay").alias("kind"), F.col("hour_of_day").cast("tinyint").alias("hour_of_day"), F.col("arrival_delay"),
                     F.col("is_on_time"), nothing.cast("string").alias("id"))
    ids = [F.struct(F.lit(kind).alias("kind"), nothing.cast("tinyint").alias("hour_of_day"), nothing.cast("int").alias("arrival_delay"),
                    nothing.cast("boolean").alias("is_on_time"), F.col(c).alias("id")) for kind, c in _COVERAGE.items()]
    seen = with_arrival_delay(facts).select("service_date", "route_id", source.alias("source"), F.explode(F.array(delay, *ids)).alias("v"))
    return (seen.select("service_date", "route_id", "source", "v.*").where("kind = 'delay' OR id IS NOT NULL")
            .groupBy("service_date", "route_id", "source", "kind", "hour_of_day", "arrival_delay", "is_on_time", "id")
            .agg(F.count(F.lit(1)).alias("facts")))


def daily_from_counts(counts: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """daily_route_summary of the facts that were counted."""
    delay, n = F.col("arrival_delay"), F.col("facts")
    facts_where = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    measures = counts.where("kind = 'delay'").groupBy("service_date", "route_id").agg(
        F.sum(n).alias("n"),
        facts_where(F.col("is_on_time")).alias("on_time"),
        facts_where(delay < F.lit(thresholds.early)).alias("early"),
        facts_where(delay > F.lit(thresholds.late)).alias("late"),
        (F.sum(delay * n) / F.sum(n)).alias("mean"),
        F.percentile(delay, [0.5, 0.95], n).alias("q"),
        F.max(delay).alias("max_delay"),
        F.min(delay).alias("min_delay"),
    )
    ids = counts.where("kind != 'delay'").select("service_date", "route_id", "kind", "id").distinct()
    coverage = ids.groupBy("service_date", "route_id").agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in _COVERAGE))
    return _daily_shape(measures.join(coverage, ["service_date", "route_id"], "left").fillna(0, list(_COVERAGE)))


def hourly_from_counts(counts: DataFrame) -> DataFrame:
    """hourly_route_summary of the facts that were counted."""
    n = F.col("facts")
    return _hourly_shape(counts.where("kind = 'delay'").groupBy("service_date", "route_id", "hour_of_day").agg(
        F.sum(n).alias("n"), F.coalesce(F.sum(F.when(F.col("is_on_time"), n)), F.lit(0)).alias("on_time"),
        (F.sum(F.col("arrival_delay") * n) / F.sum(n)).alias("mean")))


def stop_otp_daily(facts: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Per service date and stop, over all routes: counts, delay statistics
    and on-time percentage of facts with an arrival delay."""
    delay = F.col("arrival_delay")
    total = F.count(F.lit(1))
    quantile = lambda q: F.percentile(delay, q).cast("float")
    return with_arrival_delay(facts).groupBy("service_date", "stop_id").agg(
        total.cast("int").alias("total_observations"),
        F.count_if(F.col("is_on_time")).cast("int").alias("on_time_count"),
        F.count_if(delay < F.lit(thresholds.early)).cast("int").alias("early_count"),
        F.count_if(delay > F.lit(thresholds.late)).cast("int").alias("late_count"),
        F.avg(delay).cast("float").alias("avg_delay_seconds"),
        quantile(0.5).alias("median_delay_seconds"), quantile(0.95).alias("p95_delay_seconds"),
        _percentage(F.count_if(F.col("is_on_time")), total).cast("float").alias("on_time_percentage"))


def _daily_shape(g: DataFrame) -> DataFrame:
    return g.select(
        "service_date", "route_id",
        F.col("n").cast("int").alias("total_observations"),
        F.col("on_time").cast("int").alias("on_time_count"),
        F.col("early").cast("int").alias("early_count"),
        F.col("late").cast("int").alias("late_count"),
        F.col("mean").cast("float").alias("avg_delay_seconds"),
        F.col("q")[0].cast("float").alias("median_delay_seconds"),
        F.col("q")[1].cast("float").alias("p95_delay_seconds"),
        F.col("max_delay").cast("int").alias("max_delay_seconds"),
        F.col("min_delay").cast("int").alias("min_delay_seconds"),
        _percentage(F.col("on_time"), F.col("n")).cast("float").alias("on_time_percentage"),
        F.col("trips").cast("int").alias("unique_trips"),
        F.col("vehicles").cast("int").alias("unique_vehicles"),
        F.col("stops").cast("int").alias("unique_stops"),
    ).select(*DAILY_COLUMNS)


def _sketch_distinct(c: str) -> Column:
    # Strings are hashed first: the sketch would skip '' and '' is an id here.
    hashed = F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c)))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_K))


def approx_daily_route_summary(facts: DataFrame,
                               thresholds: Thresholds = Thresholds()) -> DataFrame:
    """daily_route_summary with bounded memory per group: median and p95
    from a quantile summary (values of the group, rank error below n/10000)
    and distinct counts from HLL sketches (exact for small sets)."""
    delay = F.col("arrival_delay")
    g = with_arrival_delay(facts).groupBy("service_date", "route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_on_time")).alias("on_time"),
        F.count_if(delay < F.lit(thresholds.early)).alias("early"),
        F.count_if(delay > F.lit(thresholds.late)).alias("late"),
        F.avg(delay).alias("mean"),
        F.percentile_approx(delay, [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
        F.max(delay).alias("max_delay"),
        F.min(delay).alias("min_delay"),
        _sketch_distinct("trip_id").alias("trips"),
        _sketch_distinct("vehicle_id").alias("vehicles"),
        _sketch_distinct("stop_id").alias("stops"),
    )
    return _daily_shape(g)


def hourly_route_summary(facts: DataFrame) -> DataFrame:
    """Per service date, route and stored hour of day; hours without rows get none."""
    g = with_arrival_delay(facts).groupBy("service_date", "route_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_on_time")).alias("on_time"),
        F.avg("arrival_delay").alias("mean"),
    )
    return _hourly_shape(g)


def _hourly_shape(g: DataFrame) -> DataFrame:
    return g.select(
        "service_date", "route_id", F.col("hour_of_day").cast("tinyint").alias("hour_of_day"),
        F.col("n").cast("int").alias("total_observations"),
        F.col("on_time").cast("int").alias("on_time_count"),
        F.col("mean").cast("float").alias("avg_delay_seconds"),
        _percentage(F.col("on_time"), F.col("n")).cast("float").alias("on_time_percentage"),
    ).select(*HOURLY_COLUMNS)


def _as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Date part of a bound; any time of day is discarded."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def in_date_range(start, end) -> Column:
    """service_date within [start, end], both inclusive."""
    return F.col("service_date").between(F.lit(_as_date(start)), F.lit(_as_date(end)))


def _otp_measures(approx: bool) -> list[Column]:
    delay = F.col("arrival_delay")
    if approx:
        q = F.percentile_approx(delay, [0.5, 0.95], QUANTILE_ACCURACY).cast("array<double>")
    else:
        q = F.percentile(delay, [0.5, 0.95])
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_on_time")).alias("on_time"),
        F.avg(delay).alias("mean"),
        q.alias("q"),
    ]


def _otp_shape(g: DataFrame, route: Column) -> DataFrame:
    n = F.col("n")
    return g.select(
        route.alias("route_id"),
        n.cast("bigint").alias("total_observations"),
        F.coalesce(F.col("on_time"), F.lit(0)).cast("bigint").alias("on_time_count"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("on_time").cast("double"),
                                n.cast("double")), F.lit(0.0)).alias("on_time_percentage"),
        F.col("mean").cast("double").alias("avg_delay_seconds"),
        F.col("q")[0].cast("double").alias("median_delay_seconds"),
        F.col("q")[1].cast("double").alias("p95_delay_seconds"),
    ).select(*ROUTE_OTP_COLUMNS)


def route_otp(facts: DataFrame, route_id: str, start, end) -> DataFrame:
    """On-time performance of one route over an inclusive date range, counting
    every fact row (rows without an arrival delay count in the denominator).
    Always one row: no match gives 0, 0, 0.0 and null statistics."""
    scope = facts.where((F.col("route_id") == F.lit(route_id)) & in_date_range(start, end))
    return _otp_shape(scope.agg(*_otp_measures(approx=False)), F.lit(route_id))


def route_otp_all_routes(facts: DataFrame, start, end, approx: bool = False) -> DataFrame:
    """route_otp for every route with facts in the range, in one aggregation."""
    scope = facts.where(in_date_range(start, end))
    g = scope.groupBy("route_id").agg(*_otp_measures(approx))
    return _otp_shape(g, F.col("route_id"))
