"""Failures that must not lose data: bad timetable lines, odd file names, writes from another session."""

import datetime as dt
import gzip
import os

from headway.operators.rollups import stop_otp_daily
from headway.plans import jobs
from headway.plans.warehouse import Warehouse
from headway.sources.gtfs_realtime import encode_snapshot
from headway.sources.raw_files import decode_snapshots, snapshot_scan
from tests.fixtures import epoch, frames, stop, trip

# Made-up feeds and timetables throughout.


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def test_bad_line_or_number_keeps_the_old_table(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    write(scratch, "routes.txt", "route_id,route_short_name,route_long_name,route_type\n1,A,Long,3\n2,B,Long,3\n")
    write(scratch, "stops.txt", "stop_id,stop_name,stop_lat,stop_lon\ns1,One,1.5,-2\n")
    jobs.load_timetable(wh, scratch)
    write(scratch, "routes.txt", "route_id,route_short_name,route_long_name,route_type\n3,C,Long,3\n4,D\n")
    write(scratch, "calendar_dates.txt", "service_id,date,exception_type\nx,20240304,1\n")
    for bad in ("NaN", "1.5d", "Infinity"):
        write(scratch, "stops.txt", f"stop_id,stop_name,stop_lat,stop_lon\ns2,Two,{bad},-2\n")
        report, skipped = jobs.load_timetable(wh, scratch)
        assert {r.table_name for r in report.collect()} == {"gtfs_calendar_dates"}
        assert {"gtfs_routes", "gtfs_stops"} <= set(skipped)
    assert sorted(r.route_id for r in wh.table("gtfs_routes").collect()) == ["1", "2"]
    assert [r.stop_id for r in wh.table("gtfs_stops").collect()] == ["s1"]


def facts_of(spark, days):
    from headway.operators.events import latest_stop_visits

    t = epoch("2024-03-05T10:00:00")
    return latest_stop_visits(*frames(spark, [
        (i, t + i, t, [trip(f"t{d}", "1", d, [stop(1, "s1", arr_delay=10 * i), stop(2, "s2", arr_delay=400)])])
        for i, d in enumerate(days)]))


def test_replacing_a_date_from_another_session_keeps_the_others(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.upsert_facts(facts_of(spark, ["20240304", "20240305", "20240306"]))
    wh.replace_facts(facts_of(spark.newSession(), ["20240305"]), [dt.date(2024, 3, 5)])
    assert {r.service_date.day for r in wh.facts().collect()} == {4, 5, 6}


def test_odd_file_names_and_empty_files(spark, scratch):
    payload = encode_snapshot(epoch("2024-03-11T00:00:00"), [])
    files = {"feed 2/20240311/trip_updates_20240311_000100.pb.gz": payload,
             "feed-1/20240311/trip_updates_20240311_006100.pb.gz": payload,
             "feed-1/20240311/trip_updates_20240311_000200.pb.gz": b"",
             "feed-1/20240311/trip_updates_20240311_000300.pb.gz": gzip.compress(b"")}
    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
    scanned = snapshot_scan(spark, scratch)
    assert {r.path: bytes(r.payload) for r in scanned.collect()} == files
    errors = {r.file_path: r.decode_error for r in decode_snapshots(scanned, distinct=False).collect()}
    assert [n for n in files if errors[n]] == list(files)[1:3]


def test_ingest_counts_repeated_snapshots_once(spark, scratch):
    t = epoch("2024-03-05T10:00:00")
    polls, entities = frames(spark, [(1, t, t, [trip("a", "1", "20240305", [stop(1, "s1", arr_delay=5)])])])
    report = jobs.ingest(Warehouse(spark, f"{scratch}/wh"), polls.union(polls), entities.union(entities))
    assert (report["events"], report["snapshots"]) == (1, 1)


def test_stop_otp_by_hand(spark):
    rows = {(r.service_date.day, r.stop_id): r for r in stop_otp_daily(facts_of(spark, ["20240304", "20240305"])).collect()}
    assert len(rows) == 4
    one, two = rows[4, "s1"], rows[4, "s2"]
    assert (one.total_observations, one.on_time_count, one.on_time_percentage) == (1, 1, 100.0)
    assert (two.late_count, two.early_count, two.median_delay_seconds, two.on_time_percentage) == (1, 0, 400.0, 0.0)


def test_yesterday_is_a_utc_date():
    assert jobs.yesterday(dt.datetime.fromisoformat("2024-03-05T23:30:00-05:00")) == dt.date(2024, 3, 5)
