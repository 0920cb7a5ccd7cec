"""A hand-made two-snapshot feed whose expected results were worked out from
the delay rules: thresholds -60 / 300 s, inclusive; UTC."""

import datetime as dt

import pytest

from headway.operators import events as ev
from headway.operators import health, rollups
from tests.fixtures import epoch, frames, stop, trip

T0 = epoch("2024-01-15T08:00:00")
T1 = epoch("2024-01-15T08:01:00")


def at(hhmm):
    return epoch(f"2024-01-15T{hhmm}:00")


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up snapshots for the test.
    first = [
        trip("T1", "R1", "20240115", [
            stop(0, "S1", -61, at("08:05")), stop(1, "S2", -60, at("08:10")),
            stop(2, "S3", 0, at("08:15"), dep_delay=999), stop(3, "S4", 300, at("09:00")),
            stop(4, "S5", 100, at("09:05"))], vehicle={"id": "V1", "label": None}),
        trip("T2", "R1", "20240115", [
            stop(1, "S1", dep_delay=30), stop(2, "S2", arr_time=at("10:05")),
            stop(3, "", 5), stop(None, "S4", 5)], vehicle={"id": None, "label": "L2"}),
        trip("T3", None, "20240115", [stop(1, "S1", 5)]),
        trip("T4", "R1", "20240230", [stop(1, "S1", 5)]),
        trip("T5", "R1", None, [stop(1, "S1", 5)]),
        None,
    ]
    second = [
        trip("T1", "R1", "20240115", [stop(4, "S5", 301, at("09:08"))]),
        trip(None, "R2", "20240114", [stop(1, "S9", 10)], vehicle={"id": "", "label": "L6"}),
    ]
    return frames(spark, [(1, T0, T0 - 20, first), (2, T1, T1 - 20, second)])


def test_events_and_facts(feed):
    polls, entities = feed
    events = ev.delay_events(polls, entities)
    per_poll = {r["snapshot_id"]: r["count"] for r in events.groupBy("snapshot_id").count().collect()}
    assert per_poll == {1: 7, 2: 2}
    facts = {(r.trip_id, r.stop_id): r for r in ev.keep_latest(events).collect()}
    assert len(facts) == 8
    assert facts[("T1", "S5")].arrival_delay == 301 and facts[("T1", "S5")].vehicle_id is None
    assert facts[("T1", "S3")].is_on_time is True
    assert facts[("T2", "S1")].vehicle_id == "L2" and facts[("T2", "S1")].hour_of_day == 8
    assert facts[("T2", "S2")].is_on_time is None and facts[("T2", "S2")].hour_of_day == 10
    blank = facts[("", "S9")]
    assert blank.vehicle_id == "" and blank.day_of_week == 0
    assert blank.service_date == dt.date(2024, 1, 14)


def test_rollups(feed):
    polls, entities = feed
    facts = ev.keep_latest(ev.delay_events(polls, entities))
    daily = {(str(r.service_date), r.route_id): r for r in rollups.daily_route_summary(facts).collect()}
    r2 = daily[("2024-01-14", "R2")]
    assert (r2.total_observations, r2.on_time_count, r2.on_time_percentage, r2.unique_vehicles) == \
        (1, 1, 100.0, 1)
    r1 = daily[("2024-01-15", "R1")]
    assert (r1.total_observations, r1.on_time_count, r1.early_count, r1.late_count) == (5, 3, 1, 1)
    assert (r1.avg_delay_seconds, r1.median_delay_seconds) == (96.0, 0.0)
    assert r1.p95_delay_seconds == pytest.approx(300.8, abs=1e-4)
    assert (r1.max_delay_seconds, r1.min_delay_seconds, r1.on_time_percentage) == (301, -61, 60.0)
    assert (r1.unique_trips, r1.unique_vehicles, r1.unique_stops) == (1, 1, 5)

    hourly = {(str(r.service_date), r.route_id, r.hour_of_day): r
              for r in rollups.hourly_route_summary(facts).collect()}
    assert set(hourly) == {("2024-01-14", "R2", 8), ("2024-01-15", "R1", 8), ("2024-01-15", "R1", 9)}
    h8 = hourly[("2024-01-15", "R1", 8)]
    assert (h8.total_observations, h8.on_time_count) == (3, 2)
    assert h8.avg_delay_seconds == pytest.approx(-40.3333, abs=1e-3)
    assert h8.on_time_percentage == pytest.approx(66.6667, abs=1e-3)
    h9 = hourly[("2024-01-15", "R1", 9)]
    assert (h9.total_observations, h9.on_time_count, h9.avg_delay_seconds, h9.on_time_percentage) \
        == (2, 1, 300.5, 50.0)


def test_route_otp_counts_every_row(feed):
    polls, entities = feed
    facts = ev.keep_latest(ev.delay_events(polls, entities))
    r = rollups.route_otp(facts, "R1", dt.datetime(2024, 1, 15, 13, 0), "2024-01-15").first()
    assert (r.total_observations, r.on_time_count) == (7, 4)
    assert r.on_time_percentage == pytest.approx(57.142857, abs=1e-5)
    assert (r.avg_delay_seconds, r.median_delay_seconds) == (96.0, 0.0)
    assert r.p95_delay_seconds == pytest.approx(300.8, abs=1e-6)
    none = rollups.route_otp(facts, "nope", "2024-01-01", "2024-12-31").first()
    assert tuple(none) == ("nope", 0, 0, 0.0, None, None, None)


def test_staleness_and_poll_log(spark):
    # Made-up headers aged 300 s, 301 s and absent.
    polls, entities = frames(spark, [(1, T0, T0 - 300, []), (2, T1, T1 - 301, []),
                                     (3, T1 + 60, None, [])])
    flags = {r.snapshot_id: r.is_stale for r in health.flag_stale_snapshots(polls).collect()}
    assert flags == {1: False, 2: True, 3: False}
    log = {r.poll_id: r for r in health.poll_log(polls, entities).collect()}
    assert sorted(log) == [1, 2, 3]
    assert log[3].trip_feed_timestamp == dt.datetime(1970, 1, 1)
    assert all(r.trip_updates_count == 0 for r in log.values())


def test_later_poll_wins_over_header_time_and_local_clock(spark):
    # Made-up: the same stop visit observed at both 01:30 local times of the
    # night daylight saving ends in Bermuda; the later epoch must win.
    a, b = 1730608200, 1730611800
    polls, entities = frames(spark, [
        (1, a, a, [trip("T", "R", "20241103", [stop(1, "S", 10)])]),
        (2, b, a - 999, [trip("T", "R", "20241103", [stop(1, "S", 20)])]),
    ])
    events = ev.delay_events(polls, entities, time_zone="Atlantic/Bermuda")
    walls = {r.observed_at for r in events.collect()}
    assert walls == {dt.datetime(2024, 11, 3, 1, 30)}
    (only,) = ev.keep_latest(events).collect()
    assert only.arrival_delay == 20 and only.observed_epoch == b
