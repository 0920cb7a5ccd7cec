"""Approximate rollups stay within their stated error against the exact ones;
distributed numbering is consecutive across many partitions."""

import math

from pyspark.sql import functions as F

from headway.operators import rollups
from headway.operators.numbering import number_rows
from headway.plans import queries as q
from tests.compare import data_dir


def _rank_ok(values, value, quantile):
    """value is one of the values and its rank is within max(1, 0.01 n) of q (n - 1)."""
    ordered = sorted(values)
    n = len(ordered)
    target = quantile * (n - 1)
    ranks = [i for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n)


def test_approx_daily_within_bounds(spark):
    root = data_dir("sf0.01")
    facts = q.latest_stop_visits(spark, root).cache()
    exact = {(r.service_date, r.route_id): r for r in rollups.daily_route_summary(facts).collect()}
    approx = {(r.service_date, r.route_id): r for r in rollups.approx_daily_route_summary(facts).collect()}
    assert exact.keys() == approx.keys()
    delays = {}
    for r in facts.where("arrival_delay IS NOT NULL").select(
            "service_date", "route_id", "arrival_delay").collect():
        delays.setdefault((r.service_date, r.route_id), []).append(r.arrival_delay)
    for key, a in approx.items():
        e = exact[key]
        for col in ("total_observations", "on_time_count", "early_count", "late_count",
                    "avg_delay_seconds", "max_delay_seconds", "min_delay_seconds",
                    "on_time_percentage"):
            assert getattr(a, col) == getattr(e, col), (key, col)
        assert _rank_ok(delays[key], a.median_delay_seconds, 0.5)
        assert _rank_ok(delays[key], a.p95_delay_seconds, 0.95)
        for col in ("unique_trips", "unique_vehicles", "unique_stops"):
            ex, ap = getattr(e, col), getattr(a, col)
            if ex < 20:
                assert ap == ex, (key, col)
            else:
                assert math.isclose(ap, ex, rel_tol=0.05), (key, col)


def test_approx_route_otp_within_bounds(spark):
    root = data_dir("sf0.01")
    exact = {r.route_id: r for r in q.route_otp_all_routes(spark, root).collect()}
    approx = {r.route_id: r for r in q.approx_route_otp_all_routes(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for route, a in approx.items():
        e = exact[route]
        assert (a.total_observations, a.on_time_count) == (e.total_observations, e.on_time_count)
        assert a.avg_delay_seconds == e.avg_delay_seconds
        assert (a.median_delay_seconds is None) == (e.median_delay_seconds is None)


def test_numbering_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("path"))
    numbered = number_rows(df, ["k", "path"], "n", first=11, partitions=13).collect()
    pairs = sorted((r.k, r.n) for r in numbered)
    assert [n for _, n in pairs] == list(range(11, 5011))
